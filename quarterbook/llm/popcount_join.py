"""Exact Hamming-distance self-join of 64-bit fingerprints using a segment-popcount embedding.

Each fingerprint is mapped to a point whose coordinates are the popcounts of its segments. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

Points within Manhattan distance ``k`` differ in at most ``k`` coordinates. With the coordinates
partitioned into ``g`` groups, they therefore share a unit cell in one of the grids that omit ``k``
groups. Candidate pairs in a cell are filtered by Manhattan distance, then verified by Hamming
distance.

Pairs are never materialized. Each task returns only enough edges to connect its matches, and
skewed cells are split into tiles of bounded size that are distributed across tasks.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quarterbook.llm.documents import materialize_lookup
from quarterbook.operators.components import union_edges
from quarterbook.operators.joins import join_skewed

# Popcounts of wider segments concentrate around their mean and are far less selective.
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1
_SEGMENT_COLLISION_PROBABILITY = (
    math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
)

# Shuffling a point takes about as long as this many comparisons.
_SHUFFLE_COST = 500


def embed_popcounts(fingerprint_col: str) -> Column:
    """Encode each segment's popcount in unary at that segment's bit offset.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    counts = {
        shift: f"bit_count(shiftrightunsigned({fingerprint_col}, {shift}) & {_SEGMENT_MASK})"
        for shift in range(0, 64, SEGMENT_BITS)
    }
    unary = (
        f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
        for shift, count in counts.items()
    )
    return expr(" | ".join(unary))


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one signed bitmask per grid that selects the grid's coordinates from a point.

    More groups produce more grids with sparser cells. The group count minimizes the expected cost
    for ``num_points`` points; it affects only performance, as any count finds all matches.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {SEGMENTS - 1}")

    def estimate_cost_per_point(num_groups: int) -> float:
        collisions = num_points * _SEGMENT_COLLISION_PROBABILITY ** (
            SEGMENTS * (1 - max_distance / num_groups)
        )
        return math.comb(num_groups, max_distance) * (_SHUFFLE_COST + collisions)

    num_groups = min(range(max_distance + 1, SEGMENTS + 1), key=estimate_cost_per_point)
    segment_masks = [_SEGMENT_MASK << shift for shift in range(0, 64, SEGMENT_BITS)]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    masks = [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(cells: DataFrame, block_size: int) -> DataFrame:
    """Split skewed cells into blocks with one ``tile`` per block pair. Other cells get one tile."""
    sizes = cells.groupBy("cell").count().filter(col("count") > 2 * block_size)
    skewed = materialize_lookup(
        sizes.withColumn("blocks", ceil(col("count") / block_size))
    )
    num_blocks = coalesce("blocks", lit(1))
    block_pairs = (
        join_skewed(cells, skewed, ["cell"], "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter("own != other OR blocks IS NULL")
    )
    tile = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(tile.alias("tile"), "point", "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input on tile boundaries, yielding its three columns as (3, n) arrays."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_tile_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _find_tile_edges(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Find spanning edges by comparing all row pairs within each tile, vectorized across tiles.

    Tiles are sorted by descending size, so those that still have pairs ``step`` rows apart form a
    prefix. Pairs that cross a tile boundary are harmless, since every edge is verified.
    """
    _, sizes = np.unique(rows[0], return_counts=True)
    tile_sizes = np.repeat(sizes, sizes)
    order = np.argsort(-tile_sizes, kind="stable")
    points, bits = (column[order].view(np.uint64) for column in rows[1:])
    rows_in_larger_tiles = len(order) - np.cumsum(np.bincount(tile_sizes))
    roots = np.arange(len(order))
    for step in range(1, sizes.max()):
        prefix_end = rows_in_larger_tiles[step]
        manhattan = np.bitwise_count(
            points[: prefix_end - step] ^ points[step:prefix_end]
        )
        matches = np.flatnonzero(manhattan <= max_distance)
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + step]) <= max_distance
        ]
        roots = union_edges(roots, matches, matches + step)
    fingerprints = bits.view(np.int64)
    non_root = np.flatnonzero(fingerprints != fingerprints[roots])
    return pa.record_batch(
        {"one": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the graph of pairs within ``max_distance``.

    The edges yield exactly the same connected components as the full set of pairs.
    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column.
    Each tile holds at most about ``2 * block_size`` of them.
    """
    masks = lit(grid_masks(fingerprints.count(), max_distance)).cast("array<bigint>")
    cells = (
        fingerprints.select(
            "fingerprint", embed_popcounts("fingerprint").alias("point")
        )
        .withColumn("grid", explode(masks))
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("grid"))))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_tile_edges(rows, max_distance) for rows in _rebatch_by_tile(batches)
        )

    tiles = (
        _assign_tiles(cells, block_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(find_edges, "one bigint, other bigint")
