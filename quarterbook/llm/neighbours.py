"""Approximate Euclidean nearest neighbour search over sharded collision-counting indexes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from quarterbook.llm.collision_index import CollisionIndex
from quarterbook.llm.documents import materialize_lookup
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import top_per_group
from quarterbook.scratch import materialize
from quarterbook.session import get_shuffle_partitions

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, distance double"


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid = vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)
    deduplicated = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated.withColumn("dimensions", size("vector")))


def _count_partitions(df: DataFrame, partition_size: int, count_col: str) -> DataFrame:
    return df.groupBy("dimensions").agg(
        ceil(count("*") / partition_size).alias(count_col)
    )


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("id"), count_col)


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    recall: float = 0.97,
    num_projections: int = 128,
    shard_size: int = 8192,
    block_size: int = 2048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest vectors, or all of them if there are fewer than ``k``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``distance`` in double
    precision; ties go to the smaller id. For any data distribution, a true neighbour is found with
    probability at least ``recall``. A higher ``num_projections`` leaves fewer candidates to verify.

    The corpus is hash-partitioned by id into shards of about ``shard_size`` vectors and the queries
    into blocks of about ``block_size``, so duplicate vectors do not cause skew. A task indexes one
    shard at a time and searches it for one block of queries.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the lexicographically smallest vector.
    """
    if min(k, num_projections, shard_size, block_size) < 1 or not 0 < recall < 1:
        raise ValueError(
            "Counts must be at least 1, and recall must lie between 0 and 1"
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if block.num_rows and shard.num_rows:
            shard_ids = shard["id"].to_numpy()
            index = CollisionIndex(
                shard_ids, _to_matrix(shard), num_projections, recall, seed
            )
            for query_id, query in zip(block["id"].to_pylist(), _to_matrix(block)):
                ids, distances = index.search(
                    query, k, query_id if exclude_self else None
                )
                hits.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "distance"]
        )

    query_df, corpus_df = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, corpus)
    )
    partition_counts = materialize_lookup(
        _count_partitions(query_df, block_size, "blocks").join(
            _count_partitions(corpus_df, shard_size, "shards"), "dimensions"
        )
    )
    tile_keys = ["dimensions", "block", "shard"]

    def partition_by_tile(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        tiled = join_skewed(df, partition_counts, ["dimensions"]).select(
            "dimensions", block.alias("block"), shard.alias("shard"), "id", "vector"
        )
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    blocks = partition_by_tile(
        query_df, _hash_partition_id("blocks"), _explode_partition_ids("shards")
    ).groupBy(*tile_keys)
    shards = partition_by_tile(
        corpus_df, _explode_partition_ids("blocks"), _hash_partition_id("shards")
    ).groupBy(*tile_keys)
    candidates = blocks.cogroup(shards).applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)
    nearest = top_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)
    return nearest.select(
        "query_id", col("position").alias("rank"), "vec_id", "distance"
    )
