"""Build and publish the dimension and fact tables from expense lines and the registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quarterbook.operators.cleaning import (
    conform_schema,
    filter_expense_lines,
    parse_amounts,
)
from quarterbook.operators.enrichment import enrich, summarize
from quarterbook.operators.warehouse import (
    build_dimension,
    build_fact,
    add_line_ids,
    join_fact_dimension,
    stage_counts,
)
from quarterbook.schemas import (
    ATTRIBUTES,
    CONSOLIDATED_SCHEMA,
    ENRICHED_SCHEMA,
    KEY,
    SUMMARY_SCHEMA,
)
from quarterbook.scratch import materialized_and_counted, resolve_output_dir
from quarterbook.session import counts_from_footers, run_concurrently
from quarterbook.sources.stored import get_expenses_table, get_insurers_table
from quarterbook.sources.tables import read_table, read_tables, require_column
from quarterbook.sources.text import export_csv, read_stage

log = logging.getLogger(__name__)


def read_consolidated(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Parse a consolidated stage once and assign deterministic line IDs."""
    return add_line_ids(read_stage(spark, stage_dir, CONSOLIDATED_SCHEMA))


def write_enriched(
    consolidated: DataFrame, registry: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``enriched`` CSV stage and read it back."""
    export_csv(enrich(consolidated, registry), f"{output_dir}/enriched")
    return read_stage(registry.sparkSession, f"{output_dir}/enriched", ENRICHED_SCHEMA)


def write_summary(
    consolidated: DataFrame, registry: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``summary`` CSV stage and read it back, sorted by descending total."""
    export_csv(summarize(consolidated, registry), f"{output_dir}/summary")
    summary = read_stage(registry.sparkSession, f"{output_dir}/summary", SUMMARY_SCHEMA)
    return summary.orderBy(desc("total"), "legal_name", "state")


def refresh_tables(enriched: DataFrame, output_dir: str) -> None:
    """Create or fully overwrite the ``insurers`` and ``expenses`` tables."""
    spark = enriched.sparkSession
    insurers = get_insurers_table(spark, output_dir)
    expenses = get_expenses_table(spark, output_dir)
    # Parse the whole stage once up front, so malformed input fails before any table is modified.
    with materialized_and_counted(enriched) as (lines, line_count):
        # Mark both first: if the load fails after one table, the other must not appear up to date.
        insurers.mark_unfinished()
        expenses.mark_unfinished()
        run_concurrently(
            spark,
            lambda: insurers.overwrite(build_dimension(lines)),
            lambda: expenses.overwrite(build_fact(lines, at_most=line_count)),
        )
    with counts_from_footers(spark):
        counts = stage_counts(
            {table.name: table.read() for table in (insurers, expenses)}
        )
        for table_name, row_count in counts.collect():
            log.info("Published %d rows to %s", row_count or 0, table_name)


def _read_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_amounts(
        filter_expense_lines(read_table(spark, data_dir, "ledger_lines"))
    )


def consolidate_ledger_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``consolidated`` stage from the ``ledger_lines`` table and read it back."""
    stage_dir = f"{resolve_output_dir(spark, output_dir)}/consolidated"
    export_csv(
        conform_schema(_read_expense_lines(spark, data_dir), CONSOLIDATED_SCHEMA),
        stage_dir,
    )
    return read_stage(spark, stage_dir, CONSOLIDATED_SCHEMA)


def enrich_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    consolidated_dir: str | None = None,
) -> DataFrame:
    """Enrich each expense line with insurer attributes and a tax ID validity flag.

    Reads lines from the stage in ``consolidated_dir`` if given, otherwise from ``ledger_lines``.
    Overwrites the ``enriched`` CSV stage, unless an input or the registry's join key is missing.
    """
    require_column(spark, data_dir, "insurer_registry", KEY)
    if consolidated_dir:
        lines = read_consolidated(spark, consolidated_dir)
    else:
        lines = _read_expense_lines(spark, data_dir)
    registry = read_table(spark, data_dir, "insurer_registry")
    return write_enriched(lines, registry, resolve_output_dir(spark, output_dir))


def summarize_by_name_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the raw ledger's expenses by insurer name and state, and write the ``summary`` stage."""
    lines = _read_expense_lines(spark, data_dir)
    registry = read_table(spark, data_dir, "insurer_registry")
    return write_summary(lines, registry, resolve_output_dir(spark, output_dir))


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dimension and fact tables from the enriched stage and return their join.

    If ``enriched_dir`` is omitted, :func:`enrich_expenses` writes the stage first. The output
    directory can be used as the ``data_dir`` of any report.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    if enriched_dir:
        refresh_tables(read_stage(spark, enriched_dir, ENRICHED_SCHEMA), target_dir)
    else:
        refresh_tables(enrich_expenses(spark, data_dir, target_dir), target_dir)
    expenses, insurers = read_tables(spark, target_dir, "expenses", "insurers")
    return join_fact_dimension(expenses, insurers).select(
        "id", KEY, "year", "quarter", "amount", *ATTRIBUTES
    )
