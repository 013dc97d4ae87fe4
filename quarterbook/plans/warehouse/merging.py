"""Incremental updates to the stored dimension and fact tables.

Each job updates the table in ``output_dir``, seeding it from ``data_dir`` if it does not exist
yet. Pass the same directory for both to update a warehouse in place.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quarterbook.functions.numbers import sum_money
from quarterbook.functions.periods import in_periods
from quarterbook.operators.cleaning import clean_expense_lines, filter_recent_quarters
from quarterbook.operators.joins import join_skewed, shuffle_if_large
from quarterbook.operators.registry import backfill_dimension, merge_registry
from quarterbook.operators.statements import (
    LANDING,
    differing_statements,
    incoming_statements,
)
from quarterbook.operators.warehouse import (
    build_fact,
    collect_periods,
    quarterly_totals,
)
from quarterbook.plans.ingest.file_reports import load_registry_downloads
from quarterbook.schemas import KEY, PERIOD_COLUMNS, STATEMENT_KEY
from quarterbook.scratch import (
    checkpoint,
    materialize,
    materialized,
    resolve_output_dir,
)
from quarterbook.session import small_tasks
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.stored import (
    StoredTable,
    get_expenses_table,
    get_insurers_table,
)
from quarterbook.sources.tables import read_table, read_tables, repartition_if_oversized


def _seed_table(table: StoredTable, data_dir: str) -> StoredTable:
    if not table.exists():
        with small_tasks(table.spark):
            source = read_table(table.spark, data_dir, table.name)
            # Only partitioned writes sort rows within each task, so others need no repartitioning.
            table.overwrite(
                repartition_if_oversized(source) if table.partition_by else source
            )
    return table


def _max_id(expenses: DataFrame) -> int:
    return expenses.agg(F.max("id")).first()[0] or 0


def reload_recent_quarters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date,
    quarters: int = 3,
    include_current: bool = False,
) -> DataFrame:
    """Reload recent fact table partitions from the raw ledger and return totals for all quarters.

    Partitions for other quarters, and for quarters with no filed lines, are left unchanged.
    """
    ledger = read_table(spark, data_dir, "ledger_lines")
    recent = filter_recent_quarters(ledger, as_of, quarters, include_current)
    fact = _seed_table(
        get_expenses_table(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
    with materialized(
        clean_expense_lines(recent).select("line_id", *STATEMENT_KEY, "amount")
    ) as lines:
        periods = collect_periods(lines)
        unchanged = fact.read().filter(~in_periods(periods))
        fact.replace(build_fact(lines, above=_max_id(unchanged)), periods)
    return (
        quarterly_totals(fact.read())
        .groupBy(*PERIOD_COLUMNS, in_periods(periods).alias("reloaded"))
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("insurers"),
            sum_money("total").alias("total"),
        )
    )


def _merge_statements(ledger: DataFrame, fact: StoredTable) -> DataFrame:
    """Upsert new or changed statements and return all incoming statements with their ``origin``."""
    affected = fact.read().filter(in_periods(collect_periods(ledger)))
    statements = shuffle_if_large(materialize(incoming_statements(ledger, affected)))

    incoming = join_skewed(
        clean_expense_lines(ledger), statements, LANDING, "left_semi"
    )
    with materialized(incoming.select("line_id", *STATEMENT_KEY, "amount")) as lines:
        superseded = join_skewed(affected, statements, STATEMENT_KEY, "left_semi")
        changed = shuffle_if_large(materialize(differing_statements(lines, superseded)))
        if periods := collect_periods(changed):
            upserts = join_skewed(lines, changed, STATEMENT_KEY, "left_semi")
            unchanged = join_skewed(
                affected.filter(in_periods(periods)),
                changed,
                STATEMENT_KEY,
                "left_anti",
            )
            merged = build_fact(
                upserts,
                above=_max_id(fact.read()),
                at_most=lines.count(),
                kept=unchanged,
            )
            fact.replace(merged, periods)
    return statements


def merge_restated_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivery for each insurer and quarter into the fact table.

    Unchanged statements are skipped, and only quarter partitions with changes are rewritten.
    Retained rows keep their IDs, so the merge is idempotent. Returns the merged table aggregated
    by insurer and quarter, with the ``origin`` of the rows.
    """
    ledger = read_table(spark, data_dir, "ledger_lines")
    fact = _seed_table(
        get_expenses_table(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
    with small_tasks(spark, ledger.count() + fact.read().count()):
        statements = _merge_statements(ledger, fact)
        merged = materialize(
            quarterly_totals(fact.read()).join(statements, [*STATEMENT_KEY], "left")
        )
    return merged.fillna({"origin": "kept"}).select(
        *STATEMENT_KEY, "origin", "lines", "total"
    )


def upsert_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest registry into the dimension table without deleting any rows."""
    registry = read_table(spark, data_dir, "insurer_registry")
    dimension = _seed_table(
        get_insurers_table(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
    merged = checkpoint(merge_registry(dimension.read(), registry))
    dimension.replace(merged.drop("action"))
    return merged


def backfill_unknown_insurers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Backfill the dimension table from current and historical registries, preserving known values.

    Returns the stored rows with an ``added`` flag and the list of attributes ``filled`` by this
    run. Skips the write if nothing changed.
    """
    expenses, registry = read_tables(spark, data_dir, "expenses", "insurer_registry")
    snapshots = read_registry(load_registry_downloads(spark, data_dir, registry_dir))
    dimension = _seed_table(
        get_insurers_table(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
    backfilled = materialize(
        backfill_dimension(dimension.read(), expenses, registry, snapshots)
    )
    if not backfilled.filter("added OR size(filled) > 0").isEmpty():
        dimension.replace(backfilled.drop("added", "filled"))
    return dimension.read().join(backfilled.select(KEY, "added", "filled"), KEY)
