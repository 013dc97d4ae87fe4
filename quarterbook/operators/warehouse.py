"""Operators that build and query the star schema's insurer dimension and expense fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from quarterbook.functions.numbers import sum_money
from quarterbook.functions.periods import Period, period_index, quarter_of, year_of
from quarterbook.operators.cleaning import (
    canonicalize_keys,
    filter_expense_lines,
    parse_amounts,
    union_periods,
)
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import first_per_key
from quarterbook.schemas import ATTRIBUTES, KEY, PERIOD_COLUMNS, STATEMENT_KEY
from quarterbook.scratch import materialize
from quarterbook.session import get_shuffle_partitions, num_partitions_for_rows

_ID_BUCKETS = 1 << 20
_RUN_BITS = 8
_COPIES_PER_TASK = 1 << 16


def build_dimension(enriched: DataFrame) -> DataFrame:
    """Build one dimension row per key with expense lines, using its first registry row."""
    entries = enriched.groupBy(KEY, *ATTRIBUTES).agg(
        F.min("registry_row").alias("registry_row")
    )
    return first_per_key(entries, [KEY], ["registry_row"]).drop("registry_row")


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Add a deterministic ``line_id`` that is independent of row order and partitioning.

    The id hashes a line's values and its index among duplicates. ``lines`` is scanned once into
    materialized counts. Heavily duplicated lines are re-expanded across tasks to avoid skew.
    """
    line_counts = materialize(lines.groupBy(*lines.columns).count())
    last_index = col("count") - 1
    chunk_start = col("first")
    chunks = line_counts.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_TASK)))
    )
    is_skewed = col("count") > _COPIES_PER_TASK
    repartitioned = chunks.filter(is_skewed).repartition(
        get_shuffle_partitions(lines.sparkSession), *chunks.columns
    )
    indices = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_TASK - 1, last_index)
    )
    exploded = (
        chunks.filter(~is_skewed)
        .union(repartitioned)
        .withColumn("number", explode(indices))
    )
    return exploded.select(
        *lines.columns, xxhash64(*lines.columns, "number").alias("line_id")
    )


def build_fact(
    lines: DataFrame,
    above: int = 0,
    at_most: int | None = None,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Assign each expense line a deterministic surrogate ``id`` greater than ``above``.

    Short runs of adjacent lines are hashed into buckets; an id encodes the bucket and the row
    number within it. Ids have gaps, but need only one balanced shuffle and no global sort. Each
    partition is sorted by period and insurer, so lookups can skip most pages of a stored file.

    A task buffers its rows in several sorts at once, so the partition count scales with the row
    count. Pass an upper bound as ``at_most`` to avoid counting. Existing rows in ``kept`` retain
    their ids and are unioned here, since adding them later would force another sort on write.
    """
    spark = lines.sparkSession
    num_partitions = num_partitions_for_rows(
        lines.count() if at_most is None else at_most
    )
    line_id_prefix = shiftright("line_id", _RUN_BITS)
    bucketed = lines.withColumn("bucket", pmod(xxhash64(line_id_prefix), _ID_BUCKETS))
    if num_partitions > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        bucketed = bucketed.repartition(num_partitions, "bucket")
    bucket_window = Window.partitionBy("bucket").orderBy(
        "line_id", *STATEMENT_KEY, "amount"
    )
    row_number = F.row_number().over(bucket_window).cast("bigint")
    new_id = (row_number - 1) * _ID_BUCKETS + col("bucket") + above + 1
    fact = bucketed.select(new_id.alias("id"), *STATEMENT_KEY, "amount")
    if kept is not None:
        fact = fact.unionByName(kept)
    return fact.sortWithinPartitions(*PERIOD_COLUMNS, KEY)


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of ``rows`` in each named ``stage``."""
    return union_periods(
        *(
            df.agg(lit(stage).alias("stage"), count("*").alias("rows"))
            for stage, df in stages.items()
        )
    )


def join_fact_dimension(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Join expense lines to insurer attributes, dropping lines with no matching insurer."""
    return join_skewed(expenses, insurers, [KEY])


def totals_by(expenses: DataFrame, *group_columns: str) -> DataFrame:
    """Count the ``lines`` and non-null ``amounts`` in each group and compute their ``total``.

    Reports aggregate before joining the dimension, so map-side aggregation reduces even the
    largest insurer to a few rows per task before the shuffle.
    """
    return expenses.groupBy(*group_columns).agg(
        count("*").alias("lines"),
        count("amount").alias("amounts"),
        sum_money("amount").alias("total"),
    )


def quarterly_totals(expenses: DataFrame) -> DataFrame:
    """Aggregate expenses with :func:`totals_by` to at most one row per insurer and quarter."""
    return totals_by(expenses, *STATEMENT_KEY)


def expense_subtotals(ledger: DataFrame, *group_columns: str) -> DataFrame:
    """Apply :func:`totals_by` to a raw ledger, returning one row per raw key variant and group.

    Aggregating first means each key variant is parsed once rather than once per line.
    """
    return canonicalize_keys(
        totals_by(parse_amounts(filter_expense_lines(ledger)), KEY, *group_columns)
    )


def merge_totals(subtotals: DataFrame, *group_columns: str) -> DataFrame:
    """Roll up the output of :func:`totals_by` to a coarser grain."""
    return subtotals.groupBy(*group_columns).agg(
        F.sum("lines").alias("lines"),
        F.sum("amounts").alias("amounts"),
        sum_money("total").alias("total"),
    )


def collect_periods(df: DataFrame) -> list[Period]:
    """Collect a table's distinct quarters, to limit reads or writes to those partitions."""
    return sorted(
        tuple(period) for period in df.select(*PERIOD_COLUMNS).distinct().collect()
    )


def filter_latest_period(expenses: DataFrame, grain: str = "quarter") -> DataFrame:
    """Return the rows in the table's latest ``quarter`` or latest ``year``.

    The period is collected first, so the filter is a literal that can prune the scan.
    """
    if grain not in PERIOD_COLUMNS:
        raise ValueError(f"The grain must be one of {PERIOD_COLUMNS}, not {grain!r}")
    latest_period = F.max(period_index())
    year, quarter = expenses.agg(
        year_of(latest_period), quarter_of(latest_period)
    ).first()
    year_expenses = expenses.filter(col("year") == year)
    return (
        year_expenses
        if grain == "year"
        else year_expenses.filter(col("quarter") == quarter)
    )
