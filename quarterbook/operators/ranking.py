"""Deduplication, top-N, ranking and running totals without sending a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *other_columns)).alias("first")
    )
    return first_rows.select(*keys, "first.*").select(df.columns)


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark also applies the limit before the shuffle."""
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def _range_partition_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Range partition and sort, adding the partition ID (``_slice``) and row index (``_offset``).

    Partition bounds are sampled, so the result is checkpointed to keep them stable across reads.
    """
    offset = monotonically_increasing_id() % (1 << _ROW_BITS)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_offset": offset})
    )


def _partition_prefix_sums(
    partitioned: DataFrame, agg_expr: Column
) -> tuple[Column, Column]:
    """Sum ``agg_expr`` over preceding partitions and overall. Collects one value per partition."""
    partition_totals = dict(partitioned.groupBy("_slice").agg(agg_expr).collect())
    ordered_totals = (
        partition_totals.get(i) or 0
        for i in range(max(partition_totals, default=0) + 1)
    )
    prefix_sums = list(accumulate(ordered_totals, initial=0))
    return get(lit(prefix_sums), col("_slice")), lit(prefix_sums[-1])


def rank_rows(
    df: DataFrame, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``position`` and ``group_size``, globally or per group.

    Equivalent to ``row_number()``, but scales to any group size because a group can span multiple
    partitions of one global sort. ``order_by`` must uniquely order the rows within each group.
    """
    partitioned = _range_partition_rows(df, [*group_by, *order_by])
    if not group_by:
        preceding_rows, total = _partition_prefix_sums(partitioned, count("*"))
        position = (preceding_rows + col("_offset") + 1).alias("position")
        return partitioned.select(
            *df.columns, position, total.cast("bigint").alias("group_size")
        )

    partial_stats = materialize(
        partitioned.groupBy("_slice", *group_by).agg(
            F.min("_offset").alias("_offset"), count("*").alias("_rows")
        )
    )
    preceding_rows, _ = _partition_prefix_sums(partial_stats, F.sum("_rows"))
    global_offset = preceding_rows + col("_offset")
    group_stats = partial_stats.groupBy(*group_by).agg(
        F.min(global_offset).alias("_start"), F.sum("_rows").alias("group_size")
    )
    position = (global_offset - col("_start") + 1).alias("position")
    return join_skewed(partitioned, group_stats, group_by).select(
        *df.columns, position, "group_size"
    )


def running_total(df: DataFrame, order_by: Order, value_column: str) -> DataFrame:
    """Add ``position`` and the ``running_total`` and ``grand_total`` of ``value_column``."""
    partitioned = _range_partition_rows(df, order_by)
    preceding_rows, _ = _partition_prefix_sums(partitioned, count("*"))
    preceding_sum, grand_total = _partition_prefix_sums(
        partitioned, F.sum(value_column)
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *df.columns,
        (preceding_rows + col("_offset") + 1).alias("position"),
        (preceding_sum + F.sum(value_column).over(running_window)).alias(
            "running_total"
        ),
        grand_total.alias("grand_total"),
    )
