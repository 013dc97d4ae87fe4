"""Streaming jobs over raw ledger lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from quarterbook.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from quarterbook.functions.periods import (
    EXPECTED_FILING_LAG,
    filing_lag,
    in_periods,
    utc_date,
)
from quarterbook.operators.cleaning import canonicalize_keys
from quarterbook.operators.joins import broadcast_if_small
from quarterbook.operators.ranking import top_per_group
from quarterbook.operators.statements import LANDING, landing_totals
from quarterbook.operators.warehouse import (
    expense_subtotals,
    merge_totals,
    collect_periods,
)
from quarterbook.schemas import (
    KEY,
    LINE_TEXT_COLUMNS,
    PERIOD_COLUMNS,
    STATEMENT_KEY,
    TOTAL_TYPE,
    UNKNOWN_DEFAULTS,
)
from quarterbook.scratch import materialized_and_counted, resolve_output_dir
from quarterbook.sources.stored import StoredTable
from quarterbook.sources.tables import read_table, stream_table, write_parquet
from quarterbook.streaming.runner import run_stream

_ARRIVALS_SCHEMA = "landed_on date, lines bigint, late_lines bigint, max_lag int"
_STATEMENTS_SCHEMA = (
    "registry_id string, year int, quarter int, landed_at timestamp, lines bigint, "
    f"total {TOTAL_TYPE}, batch_id bigint"
)
_STATE_TOTALS_SCHEMA = (
    f"year int, quarter int, state string, lines bigint, amounts bigint, total {TOTAL_TYPE}, "
    "line_mean double, batch_id bigint"
)
_DISTINCT_LINES_SCHEMA = (
    "registry_id string, year int, quarter int, account string, description string, "
    "opening_amount string, amount string, digest binary, batch_id bigint"
)


def daily_arrivals(ledger: DataFrame) -> DataFrame:
    """Compute the line count, late line count and maximum lag in quarters per UTC arrival date."""
    lag = filing_lag(col("landed_on"))
    return (
        ledger.withColumn("landed_on", utc_date(col("landed_at")))
        .groupBy("landed_on")
        .agg(
            count("*").alias("lines"),
            count_if(lag > EXPECTED_FILING_LAG).alias("late_lines"),
            F.max(lag).cast("int").alias("max_lag"),
        )
    )


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of total and late-arriving lines in ``daily_arrivals``.

    The streaming state holds one row per day and is written in full on every batch (complete mode).
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, output_root, "daily_arrivals", _ARRIVALS_SCHEMA)
    daily_metrics = daily_arrivals(
        stream_table(spark, data_dir, "ledger_lines", files_per_batch)
    )

    def write_batch(metrics: DataFrame, _: int) -> None:
        table.overwrite(metrics.repartition(1))

    run_stream(
        daily_metrics,
        write_batch,
        f"{output_root}/_{table.name}.progress",
        every,
        "complete",
    )
    return table.read()


def _upsert_statements(stored: DataFrame, landings: DataFrame) -> DataFrame:
    """Merge batch totals that have not been applied yet and keep each statement's latest version."""
    unapplied = landings.join(stored, [*STATEMENT_KEY, "batch_id"], "left_anti")
    merged = (
        stored.unionByName(unapplied)
        .groupBy(*LANDING)
        .agg(
            F.sum("lines").alias("lines"),
            sum_or_zero("total").alias("total"),
            F.max("batch_id").alias("batch_id"),
        )
    )
    latest = F.max(struct("landed_at", "lines", "total", "batch_id")).alias("last")
    return merged.groupBy(*STATEMENT_KEY).agg(latest).select(*STATEMENT_KEY, "last.*")


def stream_current_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each insurer's quarterly total into ``current_statements`` as corrections arrive.

    The table, with one row per statement, is the only state. Each row stores the ID of the last
    batch that updated it, which makes batch retries idempotent.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, output_root, "current_statements", _STATEMENTS_SCHEMA, PERIOD_COLUMNS
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        landings = landing_totals(lines).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        table.merge(landings, STATEMENT_KEY, _upsert_statements)

    source_stream = stream_table(spark, data_dir, "ledger_lines", files_per_batch)
    projected = source_stream.select(*LANDING, "description", "amount")
    run_stream(projected, write_batch, f"{output_root}/_{table.name}.progress", every)
    return table.read().drop("batch_id")


def add_to_state_totals(
    totals: DataFrame, ledger: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Add raw lines to totals by state and quarter, pre-aggregating per insurer before the join."""
    enriched = expense_subtotals(ledger, *PERIOD_COLUMNS).join(insurers, KEY, "left")
    combined = totals.unionByName(
        enriched.fillna({"state": UNKNOWN_DEFAULTS["state"]}), allowMissingColumns=True
    )
    mean = coalesce(safe_divide(col("total"), col("amounts")), lit(0.0))
    merged = merge_totals(combined, *PERIOD_COLUMNS, "state")
    return merged.withColumns({"total": coalesce_zero("total"), "line_mean": mean})


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain quarterly ``state_totals``, looking up each line's state in the insurer dimension.

    The totals store the ID of the last applied batch, which makes batch retries idempotent.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, output_root, "state_totals", _STATE_TOTALS_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        stored = table.read()
        if stored.filter(col("batch_id") >= batch_id).isEmpty():
            totals = add_to_state_totals(
                stored, lines, read_table(spark, data_dir, "insurers")
            )
            table.replace(totals.withColumn("batch_id", lit(batch_id).cast("bigint")))

    source_stream = stream_table(spark, data_dir, "ledger_lines", files_per_batch)
    projected = source_stream.select(*STATEMENT_KEY, "description", "amount")
    run_stream(projected, write_batch, f"{output_root}/_{table.name}.progress", every)
    return table.read().drop("amounts", "batch_id")


def _line_digest() -> Column:
    """Hash a line with SHA-256, prefixing field lengths to disambiguate nulls and field boundaries."""
    fields = [col(name).cast("string") for name in (*STATEMENT_KEY, *LINE_TEXT_COLUMNS)]
    lengths = [coalesce(octet_length(field), lit(-1)) for field in fields]
    return unhex(sha2(concat_ws(" ", *lengths, *fields), 256))


def _deduplicate_by_period(lines: DataFrame) -> DataFrame:
    """Deduplicate lines using a sort that a write partitioned by period can reuse.

    With ``distinct()``, that write would make each task buffer its lines a second time. The key is
    cast to bigint for the sort, which uses less memory than a string.
    """
    with_numeric_key = lines.withColumn(KEY, col(KEY).cast("bigint"))
    deduplicated = top_per_group(
        with_numeric_key, [*PERIOD_COLUMNS, KEY, *LINE_TEXT_COLUMNS], [KEY], 1
    ).drop("position")
    return deduplicated.withColumn(KEY, col(KEY).cast("string"))


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming lines to ``distinct_lines``, deduplicating against the full history.

    Streaming state would grow without bound, and the table already stores every line with its
    SHA-256 digest. Each batch scans only the digest column for its own quarters, and only matches
    are shuffled. Each batch writes to its own partition, which is overwritten on retry.
    The first batch, by default the entire backlog, skips the lookup and is written directly.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark,
        output_root,
        "distinct_lines",
        _DISTINCT_LINES_SCHEMA,
        ["batch_id", *PERIOD_COLUMNS],
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        normalized = canonicalize_keys(lines)
        partition_path = f"{table.path}/batch_id={batch_id}"
        if batch_id == 0:
            backlog = _deduplicate_by_period(normalized).withColumn(
                "digest", _line_digest()
            )
            write_parquet(backlog, partition_path, PERIOD_COLUMNS)
            return
        deduplicated = normalized.distinct().withColumn("digest", _line_digest())
        with materialized_and_counted(deduplicated) as (incoming, row_count):
            history_filter = (col("batch_id") < batch_id) & in_periods(
                collect_periods(incoming)
            )
            history = table.read().filter(history_filter).select("digest")
            digests = broadcast_if_small(incoming.select("digest"), row_count)
            duplicates = history.join(digests, "digest", "left_semi")
            write_parquet(
                incoming.join(duplicates, "digest", "left_anti"),
                partition_path,
                PERIOD_COLUMNS,
            )

    source_stream = stream_table(spark, data_dir, "ledger_lines", files_per_batch)
    projected = source_stream.select(*STATEMENT_KEY, *LINE_TEXT_COLUMNS)
    run_stream(projected, write_batch, f"{output_root}/_{table.name}.progress", every)
    return table.read().drop("digest", "batch_id")
