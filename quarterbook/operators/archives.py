"""Extract expense lines and build file-level reports from the unpacked ledger archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    struct,
    when,
)

from quarterbook.functions.accounts import is_expense
from quarterbook.functions.numbers import parse_amount
from quarterbook.operators.cleaning import with_column_no_pushdown
from quarterbook.operators.joins import join_skewed
from quarterbook.schemas import KEY, PERIOD_COLUMNS
from quarterbook.scratch import checkpoint

_ARCHIVE_METADATA_COLUMNS = ("file_name", "status", "member", "has_amount", "message")


def flag_expense_records(records: DataFrame) -> DataFrame:
    """Flag expense records as ``kept`` and drop the text that is no longer needed.

    An archive member without a description column cannot be filtered, so all its lines are kept.
    The result feeds both :func:`consolidate` and :func:`ingest_report`.
    """
    should_keep = col("overlong").eqNullSafe(False) & (
        ~col("has_description") | is_expense()
    )
    return with_column_no_pushdown(records, "kept", should_keep).select(
        *_ARCHIVE_METADATA_COLUMNS,
        *PERIOD_COLUMNS,
        "row_no",
        "overlong",
        "kept",
        when(col("kept"), col(KEY)).alias(KEY),
        when(col("kept"), parse_amount(col("amount"))).alias("amount"),
    )


def consolidate(flagged: DataFrame) -> DataFrame:
    """Return the expense lines of all archives, with parsed amounts and the raw key."""
    return flagged.filter("kept").select(
        "file_name", "row_no", KEY, *PERIOD_COLUMNS, "amount"
    )


def ingest_report(flagged: DataFrame) -> DataFrame:
    """Return one row per archive with its read status and counts of rows read, skipped and kept."""
    counts = {
        "rows_read": count("row_no"),
        "rows_skipped": count_if("overlong"),
        "rows_kept": count_if("kept"),
    }
    report = flagged.groupBy(*_ARCHIVE_METADATA_COLUMNS).agg(
        *(n.alias(name) for name, n in counts.items())
    )
    return report.select(
        "file_name", "status", "member", *counts, "has_amount", "message"
    )


def summarize_header_drift(archives: DataFrame) -> DataFrame:
    """Count the archives using each header by quarter, along with the target column it maps to."""
    headers = archives.withColumnRenamed("targets", "target").select(
        *PERIOD_COLUMNS, inline(array_distinct(arrays_zip("header", "target")))
    )
    return headers.groupBy(*PERIOD_COLUMNS, "header", "target").agg(
        count("*").alias("files")
    )


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Return the archives whose data has the same SHA-256 as an archive that landed earlier."""
    digests = checkpoint(
        archives.filter("has_lines").select("file_name", "landed_at", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("landed_at", "file_name"))["file_name"].alias("original_name"),
        count("*").alias("copies"),
    )
    duplicates = join_skewed(digests, originals.filter(col("copies") > 1), ["digest"])
    return duplicates.filter(col("file_name") != col("original_name")).select(
        "file_name", "original_name", "copies"
    )
