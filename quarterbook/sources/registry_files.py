"""Readers for insurer registry files: plain or zipped, UTF-8 or Latin-1, with varying headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    col,
    count,
    lit,
    when,
)

from quarterbook.operators.joins import join_skewed
from quarterbook.schemas import KEY
from quarterbook.scratch import materialize
from quarterbook.sources.headers import REGISTRY_COLUMNS, registry_targets
from quarterbook.sources.records import parse_records
from quarterbook.sources.unpacking import FileLayout, unpack_files

_FILE_KEY = ("file_name", "snapshot_date")
_FILE_METADATA_COLUMNS = (*_FILE_KEY, "fault", "message", "encoding", "missing_columns")


def _is_registry_member(name: str) -> bool:
    return name.endswith(".csv")


def read_registry_records(files: DataFrame, encoding: str | None = None) -> DataFrame:
    """Return one row per registry record. If set, ``encoding`` overrides per-file detection."""
    blocks = unpack_files(
        files, FileLayout(_is_registry_member, registry_targets, encoding)
    )
    missing_columns = array_except(lit(list(REGISTRY_COLUMNS)), "targets")
    annotated_blocks = blocks.withColumn("missing_columns", missing_columns)
    return parse_records(annotated_blocks, REGISTRY_COLUMNS, _FILE_METADATA_COLUMNS)


def check_registry_files(records: DataFrame) -> DataFrame:
    """Validate registry files, returning one row per file.

    ``status`` is ``unreadable``, ``bad_record``, ``no_key`` or ``ok``. ``encoding``, ``records``
    and ``missing_columns`` are populated only for ``ok`` files; the others have a ``message``.
    """
    file_stats = records.groupBy(*_FILE_METADATA_COLUMNS).agg(
        count("row_no").alias("records"), bool_or("overlong").alias("overlong")
    )
    status = (
        when(col("fault").isNotNull(), "unreadable")
        .when(col("overlong"), "bad_record")
        .when(array_contains("missing_columns", KEY), "no_key")
        .otherwise("ok")
    )
    details = [
        when(status == "ok", col(name)).alias(name)
        for name in ("encoding", "records", "missing_columns")
    ]
    message = (
        when(status == "bad_record", "a record has more fields than the header")
        .when(status == "no_key", "no header names the registry number")
        .otherwise(col("message"))
    )
    return file_stats.select(
        *_FILE_KEY, status.alias("status"), *details, message.alias("message")
    )


def rejected_files(file_statuses: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their ``status`` and ``message``."""
    return file_statuses.filter(col("status") != "ok").select(
        *_FILE_KEY, "status", "message"
    )


def usable_registry_rows(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return records from non-rejected files. One malformed record rejects its entire file."""
    data_rows = records.filter(col("row_no").isNotNull())
    valid_rows = join_skewed(
        data_rows, rejected.select(*_FILE_KEY), _FILE_KEY, "left_anti"
    )
    return valid_rows.select("file_name", "row_no", "snapshot_date", *REGISTRY_COLUMNS)


def read_registry(files: DataFrame, encoding: str | None = None) -> DataFrame:
    """Read the raw rows of all valid registry files, extracting each file only once."""
    records = materialize(read_registry_records(files, encoding))
    return usable_registry_rows(
        records, materialize(rejected_files(check_registry_files(records)))
    )
