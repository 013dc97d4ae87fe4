"""Equi-join helpers for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quarterbook.scratch import materialize
from quarterbook.session import get_shuffle_partitions

BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 256

_KEY_BIT = "_key_bit"


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows.

    Broadcasting avoids shuffling the other side of the join. Larger inputs get no hint. Pass
    ``row_count`` if it is already known to skip the scan.
    """
    num_rows = df.count() if row_count is None else row_count
    return broadcast(df) if num_rows <= BROADCAST_ROWS else df


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if materialized ``df`` exceeds ``BROADCAST_ROWS``, ignoring file size."""
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df


def join_skewed(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that hot keys in ``df`` can be split across tasks.

    Spark broadcasts ``other`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating on the same key before or after the
    join prevents this. Adding one bit of the key's hash to the join keys forces dedicated shuffles.
    """
    key_bit = xxhash64(*on) < 0
    left = df.withColumn(_KEY_BIT, key_bit)
    right = other.withColumn(_KEY_BIT, key_bit)
    return left.join(right, [*on, _KEY_BIT], how).drop(_KEY_BIT)


def join_many_to_many(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Run a salted inner join for keys that are frequent on both sides. ``df`` is read twice.

    AQE detects skew from input sizes, so it misses keys with a large fan-out. Each key's rows in
    ``df`` are hashed into a number of salt buckets proportional to their count, and matching rows
    in ``other`` are replicated to every bucket so the buckets can be joined in parallel.

    Neither side is broadcast, because Spark's size estimate ignores the rows added by ``explode``.
    """
    salt_counts = df.groupBy(on).agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    hot_keys = broadcast_if_small(materialize(salt_counts.filter(col("_salts") > 1)))
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left, right = (
        join_skewed(side, hot_keys, [on], "left")
        .select(*side.columns, salt.alias("_salt"))
        .repartition(get_shuffle_partitions(df.sparkSession), on, "_salt")
        for side, salt in ((df, row_salt), (other, all_salts))
    )
    return left.join(right.hint("merge"), [on, "_salt"]).drop("_salt")
