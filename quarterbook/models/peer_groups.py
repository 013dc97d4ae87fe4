"""Cluster insurers by their cost distribution across accounts, regardless of size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    length,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from quarterbook.functions.accounts import COSTS_PREFIX, account_code
from quarterbook.functions.numbers import safe_divide
from quarterbook.operators.cleaning import clean_lines
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import rank_rows
from quarterbook.schemas import KEY
from quarterbook.scratch import checkpoint

ACCOUNT_LENGTH = 4


def spending_shares(ledger: DataFrame) -> DataFrame:
    """Compute the ``share`` of each cost ``account`` in an insurer's positive amounts."""
    costs = ledger.withColumn("account", account_code()).filter(
        col("account").startswith(COSTS_PREFIX) & (length("account") == ACCOUNT_LENGTH)
    )
    lines = clean_lines(costs).filter(col("amount") > 0)
    accounts = checkpoint(
        lines.groupBy(KEY, "account").agg(F.sum("amount").alias("spent"))
    )
    totals = accounts.groupBy(KEY).agg(F.sum("spent").alias("total"))
    share = safe_divide(col("spent"), col("total")).alias("share")
    return join_skewed(accounts, totals, [KEY]).select(KEY, "account", share)


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON, since Spark has no built-in function to construct one."""
    fields = {"type": lit(0), "size": size, "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build each insurer's ``features`` vector, with one dimension per distinct account."""
    dimensions = rank_rows(shares.select("account").distinct(), ["account"])
    # Round so that proportional amounts produce identical vectors.
    entry = struct(
        (col("position") - 1).alias("index"), F.round("share", 12).alias("value")
    )
    entries = (
        join_skewed(shares, dimensions, ["account"])
        .groupBy(KEY, "group_size")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    vector = _sparse_vector(
        col("group_size"), col("entries.index"), col("entries.value")
    )
    return entries.select(KEY, vector.alias("features"))


def _distances_to_centroids(shares: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each profile to the exact centroid of its ``cluster``.

    Each insurer is joined only to the accounts it uses. Unused accounts contribute the rest of the
    centroid's squared norm, computed in decimals so that it is exactly zero if there are none.
    """
    sums = checkpoint(
        shares.groupBy("cluster", "account").agg(F.sum("share").alias("sum"))
    )
    square = (col("sum") ** 2).cast("decimal(38,20)")
    # Each profile sums to one, so the sum of a cluster's shares equals its member count.
    clusters = sums.groupBy("cluster").agg(
        F.round(F.sum("sum")).alias("members"), F.sum(square).alias("all_squares")
    )
    joined = join_skewed(
        shares, join_skewed(sums, clusters, ["cluster"]), ["cluster", "account"]
    )
    used_sq = F.sum((col("share") - col("sum") / col("members")) ** 2)
    unused_sq = (F.max("all_squares") - F.sum(square)).cast("double") / F.max(
        "members"
    ) ** 2
    return joined.groupBy(KEY, "cluster").agg(
        sqrt(used_sq + unused_sq).alias("distance")
    )


def cluster_profiles(
    ledger: DataFrame, max_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each insurer a k-means ``cluster`` and its ``distance`` from the centroid.

    The number of clusters is capped at the number of distinct profiles.
    """
    shares = checkpoint(spending_shares(ledger))
    profiles = checkpoint(_build_feature_vectors(shares))
    num_clusters = profiles.select("features").distinct().limit(max_clusters).count()
    if num_clusters > 1:
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=1e-3, solver="row", predictionCol="cluster"
        )
        assigned = kmeans.fit(profiles).transform(profiles)
    else:
        assigned = profiles.withColumn("cluster", lit(0))
    return _distances_to_centroids(
        join_skewed(shares, assigned.select(KEY, "cluster"), [KEY])
    )
