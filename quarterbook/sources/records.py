"""Parser for ``;``-delimited text whose quoted fields may contain quotes and line breaks.

Spark's CSV source is unsuitable here: it cannot read ZIPs, maps the columns of all files by
position, and has no mode that pads short records while flagging those with extra fields. Instead,
Spark distributes blocks of complete records, and each task parses them with Arrow's CSV reader.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.session import limit_arrow_batch_size

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

ROWS_PER_BATCH = 50_000
PARSE_BYTES = 2 << 20
# Memory overhead per parsed row for offsets and numeric columns, excluding its text.
_ROW_BYTES = 64

# An opening quote must be at the start of a field. An unclosed quote runs to the end of the text.
_QUOTED_FIELD = re.compile(rb'"(?<![^;\r\n]")[^"]*+(?:""[^"]*+)*+"?')

# Arrow misses delimiters after a NUL byte in long fields, so NULs are replaced during parsing.
_NUL_PLACEHOLDER = uuid.uuid4().hex.encode()


def release_memory() -> None:
    """Release unused Arrow memory to the OS so it does not accumulate in reused Python workers."""
    pa.default_memory_pool().release_unused()


def _count_records(text: bytes) -> tuple[int, bool]:
    """Return the number of non-blank records in ``text`` and whether it ends inside quotes."""
    unquoted = _QUOTED_FIELD.sub(b"_", text + b"\n")
    lines = unquoted.splitlines()
    return len(lines) - lines.count(b""), not unquoted.endswith(b"\n")


def split_into_blocks(text: TextIO, size: int) -> Iterator[dict]:
    """Split text at record boundaries into one or more blocks. Records are counted, not parsed."""
    row_no, has_more = 1, True
    while has_more:
        chunk = text.read(size)
        parts = [(chunk + text.readline()).encode()]
        num_records, in_quotes = _count_records(parts[0])
        while in_quotes:
            parts.append(text.readline().encode() or b'"')
            _, in_quotes = _count_records(b'"' + parts[-1])
        yield {"first_row_no": row_no, "records": num_records, "text": b"".join(parts)}
        row_no = row_no + num_records
        has_more = len(chunk) == size


def _read_csv(
    text: bytes, field_names: Sequence[str], columns: Sequence[str]
) -> tuple[pa.Table, list[csv.InvalidRow]]:
    """Return the ``columns`` of the valid rows, and a list of rows with the wrong field count."""
    invalid_rows = []

    def collect_invalid_row(record: csv.InvalidRow) -> str:
        invalid_rows.append(record)
        return "skip"

    # Prepend a newline so the start of the first field cannot be mistaken for a byte-order mark.
    text = b"\n%b\n" % text
    table = csv.read_csv(
        pa.py_buffer(text),
        csv.ReadOptions(
            column_names=field_names, use_threads=False, block_size=len(text)
        ),
        csv.ParseOptions(
            delimiter=";",
            newlines_in_values=True,
            invalid_row_handler=collect_invalid_row,
        ),
        csv.ConvertOptions(
            include_columns=columns,
            include_missing_columns=True,
            column_types=dict.fromkeys(columns, pa.string()),
            null_values=NULL_TOKENS,
            strings_can_be_null=True,
        ),
    )
    return table, invalid_rows


def _fix_field_count(record: csv.InvalidRow) -> bytes:
    """Pad a short record with nulls, or replace one that has extra fields with all nulls."""
    num_missing = record.expected_columns - record.actual_columns
    if num_missing < 0:
        return b";".join([b'""'] * record.expected_columns)
    return record.text.encode() + b";" * num_missing


def _read_fields(
    text: bytes, field_names: Sequence[str], columns: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return a table of ``overlong`` and ``columns``, plus each record's index in ``text``."""
    valid_rows, invalid_rows = _read_csv(
        text.replace(b"\0", _NUL_PLACEHOLDER), field_names, columns
    )
    repaired_rows, _ = _read_csv(
        b"\n".join(map(_fix_field_count, invalid_rows)), field_names, columns
    )
    arrays = pa.concat_tables([valid_rows, repaired_rows]).columns
    if b"\0" in text:
        arrays = [
            pc.replace_substring(column, _NUL_PLACEHOLDER, "\0") for column in arrays
        ]

    overlong = np.zeros(len(valid_rows) + len(invalid_rows), dtype=bool)
    overlong[len(valid_rows) :] = [
        record.actual_columns > len(field_names) for record in invalid_rows
    ]
    invalid_indices = np.array(
        [record.number - 1 for record in invalid_rows], dtype=np.int64
    )
    row_indices = np.r_[
        np.delete(np.arange(len(overlong)), invalid_indices), invalid_indices
    ]
    return pa.table([overlong, *arrays], ["overlong", *columns]), row_indices


def _parse_block_group(
    blocks: pa.Table,
    targets: Sequence[str | None],
    columns: Sequence[str],
    carry: Sequence[str],
) -> pa.Table:
    """Parse blocks with the same ``targets`` together, mapping each record to its source block."""
    text = b"\n".join(blocks["text"].to_pylist())
    records, row_indices = _read_fields(
        text, [target or "" for target in targets], columns
    )
    offsets = np.r_[0, blocks["records"].to_numpy().cumsum()]
    block_indices = np.searchsorted(offsets, row_indices, side="right") - 1
    row_no = (
        blocks["first_row_no"].to_numpy()[block_indices]
        + row_indices
        - offsets[block_indices]
    )
    return pa.table(
        [*blocks.select(carry).take(block_indices).columns, row_no, *records.columns],
        [*carry, "row_no", *records.column_names],
    )


def _record_schema(columns: Sequence[str]) -> pa.Schema:
    column_types = dict.fromkeys(columns, pa.string())
    return pa.schema({"row_no": pa.int64(), "overlong": pa.bool_(), **column_types})


def parse_blocks(
    blocks: pa.Table, columns: Sequence[str], carry: Sequence[str]
) -> pa.Table:
    """Parse one batch of blocks into records within a :func:`parse_records` task."""
    indices_by_targets = defaultdict(list)
    for index, block in enumerate(blocks.select(["targets", "records"]).to_pylist()):
        indices_by_targets[
            tuple(block["targets"]) if block["records"] else None
        ].append(index)
    tables = [
        (
            _parse_block_group(blocks.take(indices), targets, columns, carry)
            if targets
            else blocks.select(carry).take(indices)
        )
        for targets, indices in indices_by_targets.items()
    ]
    schema = pa.schema([*blocks.select(carry).schema, *_record_schema(columns)])
    return pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="default"
    ).cast(schema)


def _byte_lengths(texts: pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _iter_parse_batches(blocks: pa.Table, carry: Sequence[str]) -> Iterator[pa.Table]:
    """Yield batches of blocks that each produce about ``PARSE_BYTES`` of parsed output.

    Every row repeats the ``carry`` columns, which can be many times larger than a short record.
    """
    string_columns = [
        name for name in carry if blocks[name].type in (pa.string(), pa.large_string())
    ]
    row_overhead = _ROW_BYTES + sum(
        _byte_lengths(blocks[name]) for name in string_columns
    )
    sizes = (
        _byte_lengths(blocks["text"])
        + blocks["records"].fill_null(0).to_numpy() * row_overhead
    )
    batch_ids = (sizes.cumsum() - sizes) // PARSE_BYTES
    _, offsets, counts = np.unique(batch_ids, return_index=True, return_counts=True)
    yield from map(blocks.slice, offsets, counts)


def parse_records(
    blocks: DataFrame, columns: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Return one row per record: the ``carry`` columns, ``row_no``, ``overlong`` and ``columns``.

    Blocks are repartitioned first, so even a single large file is parsed across the cluster. If
    several headers map to one column, the leftmost is used. ``overlong`` flags records with more
    fields than the header. A block with no records produces one row with a null ``row_no``.
    """
    limit_arrow_batch_size(blocks.sparkSession)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _iter_parse_batches(pa.table(batch), carry):
                yield from parse_blocks(sub_batch, columns, carry).to_batches(
                    ROWS_PER_BATCH
                )
                release_memory()

    fields = (
        blocks.select(*carry).schema.fields
        + from_arrow_schema(_record_schema(columns)).fields
    )
    projected = blocks.select(*carry, "targets", "first_row_no", "records", "text")
    repartitioned = projected.repartition("file_name", "first_row_no")
    return repartitioned.mapInArrow(parse_partition, StructType(fields))
