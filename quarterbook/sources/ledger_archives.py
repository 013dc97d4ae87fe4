"""Readers for zipped quarterly ledgers: Latin-1 text with headers that vary between archives."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, when

from quarterbook.functions.periods import parse_file_period
from quarterbook.schemas import KEY, PERIOD_COLUMNS
from quarterbook.sources.headers import LEDGER_COLUMNS, ledger_targets
from quarterbook.sources.records import parse_records
from quarterbook.sources.unpacking import (
    DAMAGED,
    LATIN_1,
    NO_MEMBER,
    FileLayout,
    unpack_files,
)

ARCHIVE_COLUMNS = (
    "file_name",
    *PERIOD_COLUMNS,
    "status",
    "member",
    "has_amount",
    "message",
)
# The minimum columns needed to identify a line's insurer, whether it is an expense, and its amount.
EXPENSE_COLUMNS = (KEY, "description", "amount")


def _is_ledger_member(name: str) -> bool:
    return name.lower().endswith((".csv", ".txt")) and "__MACOSX" not in name


LEDGER_LAYOUT = FileLayout(_is_ledger_member, ledger_targets, LATIN_1)
HEADER_LAYOUT = replace(LEDGER_LAYOUT, header_only=True)


def is_archive() -> Column:
    """Check whether ``file_name`` ends in lowercase ``.zip``. All other files are ignored."""
    return col("file_name").endswith(".zip")


def period_from_filename(files: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` columns parsed from the ``file_name`` prefix."""
    return files.withColumns(parse_file_period(col("file_name")))


def read_ledger_blocks(
    files: DataFrame, layout: FileLayout = LEDGER_LAYOUT
) -> DataFrame:
    """Extract the first data member of each ``.zip`` file and assign the file a ``status``.

    The status is ``ok``, ``bad_name`` (no period in the name), ``no_member`` or ``error``.
    """
    archives = period_from_filename(files.filter(is_archive()))
    has_period = col("year").isNotNull()
    blocks = unpack_files(archives, layout, only_if=has_period)
    status = (
        when(~has_period, "bad_name")
        .when(col("fault") == NO_MEMBER, "no_member")
        .when(col("fault") == DAMAGED, "error")
        .otherwise("ok")
    )
    message = when(has_period, col("message")).otherwise(
        "the name gives no year and quarter"
    )
    return blocks.withColumns({"status": status, "message": message})


def read_ledger_records(
    files: DataFrame, columns: Sequence[str] = EXPENSE_COLUMNS
) -> DataFrame:
    """Return one row per ledger record, with raw string values and archive metadata."""
    blocks = read_ledger_blocks(files.drop("landed_at")).withColumns(
        {
            "has_amount": array_position("targets", "amount") > 0,
            "has_description": array_position("targets", "description") > 0,
        }
    )
    return parse_records(blocks, columns, carry=[*ARCHIVE_COLUMNS, "has_description"])


def read_ledger(files: DataFrame) -> DataFrame:
    """Read the raw lines of all valid archives, dropping records with too many fields."""
    lines = read_ledger_records(files, LEDGER_COLUMNS).filter(~col("overlong"))
    return lines.select(
        "file_name", "row_no", *PERIOD_COLUMNS, *LEDGER_COLUMNS, "has_description"
    )
