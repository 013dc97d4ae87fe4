"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, long chains halve in length on each iteration, and no task needs all of a node's edges.
Edges are also contracted within each partition between iterations to speed up convergence.

An edge always points from a ``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import checkpoint

MAX_EDGES_IN_MEMORY = 1_000_000


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into an array-backed union-find forest with fully compressed paths."""
    while not np.array_equal(roots[src], roots[dst]):
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node to the smallest node reachable through the given edges."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    node_ids = endpoints.unique().sort()
    nodes, parents = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    roots = union_edges(np.arange(len(node_ids)), nodes, parents)
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids.take(non_roots), "parent": node_ids.take(roots[non_roots])}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's children to its smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_skewed(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_skewed(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    node_status = with_self_loops.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    The smallest node of each component is omitted from the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        edges = checkpoint(edges.mapInArrow(_contract_partition, edges.schema))
        if _is_star_forest(edges):
            return edges.distinct().withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))
