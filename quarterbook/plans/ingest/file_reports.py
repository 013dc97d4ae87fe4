"""Data quality reports on source files, read from binary file tables or landing directories."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import archives
from quarterbook.sources.deliveries import scan_archives, scan_downloads
from quarterbook.sources.ledger_archives import (
    HEADER_LAYOUT,
    read_ledger_blocks,
    read_ledger_records,
)
from quarterbook.sources.registry_files import (
    check_registry_files,
    read_registry_records,
)
from quarterbook.sources.tables import table_path


def load_archive_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Load files from ``landing_dir`` if given, otherwise from the ``archives`` table."""
    return scan_archives(spark, landing_dir or table_path(data_dir, "archives"))


def load_registry_downloads(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> DataFrame:
    """Load files from ``registry_dir`` if given, otherwise from the ``registry_files`` table."""
    return scan_downloads(spark, registry_dir or table_path(data_dir, "registry_files"))


def archive_ingest_report(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report whether each landed archive is readable and how many lines it yields."""
    records = read_ledger_records(load_archive_files(spark, data_dir, landing_dir))
    return archives.ingest_report(archives.flag_expense_records(records))


def ledger_header_drift(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report the headers used in each quarter, to detect any without an alias mapping."""
    files = load_archive_files(spark, data_dir, landing_dir)
    return archives.summarize_header_drift(read_ledger_blocks(files, HEADER_LAYOUT))


def duplicate_archives(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Find archives that duplicate another's data under a new name and would be double-counted."""
    files = load_archive_files(spark, data_dir, landing_dir)
    return archives.find_duplicate_archives(read_ledger_blocks(files, HEADER_LAYOUT))


def registry_file_report(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Validate each registry file's encoding, key, record structure and attributes before use."""
    records = read_registry_records(
        load_registry_downloads(spark, data_dir, registry_dir)
    )
    return check_registry_files(records).drop("snapshot_date", "message")
