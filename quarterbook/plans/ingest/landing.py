"""Ingest ledger archives and registry downloads from their landing directories."""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from quarterbook.errors import MissingInputError
from quarterbook.operators.archives import (
    consolidate,
    ingest_report,
    flag_expense_records,
)
from quarterbook.operators.cleaning import conform_schema
from quarterbook.operators.registry import combine_snapshot_files, latest_snapshot
from quarterbook.schemas import CONSOLIDATED_SCHEMA
from quarterbook.scratch import checkpoint, materialize, resolve_output_dir
from quarterbook.session import run_concurrently
from quarterbook.sources.deliveries import scan_archives, scan_downloads
from quarterbook.sources.ledger_archives import read_ledger_records, read_ledger
from quarterbook.sources.registry_files import (
    check_registry_files,
    read_registry_records,
    rejected_files,
    usable_registry_rows,
)
from quarterbook.sources.tables import write_findings, write_table
from quarterbook.sources.text import export_csv

log = logging.getLogger(__name__)


def read_archive_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Extract a directory of ledger archives into one raw DataFrame, skipping invalid archives."""
    return read_ledger(scan_archives(spark, landing_dir))


def log_ingest(report: DataFrame) -> int:
    """Log a summary of an ingest report and return the number of valid archives."""
    valid_count, invalid_count, missing_amount_count, row_count = report.agg(
        count_if(col("status") == "ok"),
        count_if(col("status") != "ok"),
        count_if(~col("has_amount")),
        F.sum("rows_kept"),
    ).first()
    if invalid_count:
        log.warning(
            "Skipped %d bad archives; the ingest report tells why", invalid_count
        )
    if missing_amount_count:
        log.warning(
            "%d archives have no amount column; their amounts are null",
            missing_amount_count,
        )
    log.info("Consolidated %d rows from %d archives", row_count or 0, valid_count)
    return valid_count


def write_consolidated(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``consolidated`` stage and ``ingest_report``, and return the expense lines."""
    flagged_records = materialize(flag_expense_records(read_ledger_records(files)))
    report = checkpoint(ingest_report(flagged_records))
    if not log_ingest(report):
        raise MissingInputError("None of the landed archives is usable")

    lines = consolidate(flagged_records)
    run_concurrently(
        files.sparkSession,
        lambda: write_table(report, output_dir, "ingest_report"),
        lambda: export_csv(
            conform_schema(lines, CONSOLIDATED_SCHEMA), f"{output_dir}/consolidated"
        ),
    )
    return lines


def consolidate_archives(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate a directory of zipped ledgers into one typed table of expense lines.

    Overwrites the ``consolidated`` CSV stage and the ``ingest_report`` table. If no archive is
    valid, raises ``MissingInputError`` before writing either.
    """
    return write_consolidated(
        scan_archives(spark, landing_dir), resolve_output_dir(spark, output_dir)
    )


def validate_downloads(
    files: DataFrame, output_dir: str, encoding: str | None = None
) -> DataFrame:
    """Return the rows of valid downloads and record invalid files in ``rejected_registry_files``."""
    records = materialize(read_registry_records(files, encoding))
    validation_results = checkpoint(check_registry_files(records))
    rejected = write_findings(
        rejected_files(validation_results), output_dir, "rejected_registry_files"
    )
    if validation_results.filter(col("status") == "ok").isEmpty():
        raise MissingInputError("None of the registry downloads is usable")
    return usable_registry_rows(records, rejected)


def read_latest_registry(
    files: DataFrame, output_dir: str, encoding: str | None = None
) -> DataFrame:
    """Return the latest non-empty snapshot as one raw registry DataFrame.

    Snapshots accumulate over time, so older ones are only read if the latest is invalid or empty.
    """
    latest_date = files.agg(F.max("snapshot_date")).first()[0]
    with suppress(MissingInputError):
        df = validate_downloads(
            files.filter(col("snapshot_date") == latest_date), output_dir, encoding
        )
        if not df.isEmpty():
            return combine_snapshot_files(df)
    return combine_snapshot_files(
        latest_snapshot(validate_downloads(files, output_dir, encoding))
    )


def load_registry_files(
    spark: SparkSession,
    registry_dir: str,
    output_dir: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read a directory of registry downloads into one raw DataFrame.

    ``encoding`` overrides per-file encoding detection. Invalid files are recorded with a reason in
    ``rejected_registry_files``. Raises ``MissingInputError`` if no file is valid.
    """
    files = scan_downloads(spark, registry_dir)
    return validate_downloads(files, resolve_output_dir(spark, output_dir), encoding)
