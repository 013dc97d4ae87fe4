"""Tables derived from the filings and the warehouse, fully refreshed on each run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.cleaning import filter_recent_quarters
from quarterbook.operators.registry import attribute_history, registry_events
from quarterbook.operators.statements import current_lines
from quarterbook.plans.ingest.file_reports import load_registry_downloads
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.scratch import resolve_output_dir
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.tables import read_table, write_table


def keep_recent_quarters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date,
    quarters: int = 3,
    include_current: bool = False,
) -> DataFrame:
    """Write the fact table's most recent calendar quarters to ``recent_expenses``."""
    expenses = read_table(spark, data_dir, "expenses")
    recent = filter_recent_quarters(expenses, as_of, quarters, include_current)
    return write_table(
        recent, resolve_output_dir(spark, output_dir), "recent_expenses", PERIOD_COLUMNS
    )


def current_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed, deduplicated ledger for all accounts, excluding superseded deliveries."""
    lines = current_lines(read_table(spark, data_dir, "ledger_lines"))
    return write_table(
        lines, resolve_output_dir(spark, output_dir), "current_ledger", PERIOD_COLUMNS
    )


def registry_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Write each insurer's attribute history with validity intervals (SCD Type 2)."""
    history = attribute_history(
        read_registry(load_registry_downloads(spark, data_dir, registry_dir))
    )
    return write_table(
        history, resolve_output_dir(spark, output_dir), "registry_history"
    )


def registry_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Write a change feed of the insurers added, removed, reinstated or updated in each snapshot."""
    events = registry_events(
        read_registry(load_registry_downloads(spark, data_dir, registry_dir))
    )
    return write_table(
        events, resolve_output_dir(spark, output_dir), "registry_changes"
    )
