"""Unpack plain or zipped input files into blocks of complete records.

A ZIP member is not splittable, so the task that opens a file only validates it and splits it into
blocks. Downstream tasks parse the blocks. Large files are never fully loaded into memory.
"""

import codecs
import csv
import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.session import limit_arrow_batch_size
from quarterbook.sources.deliveries import repartition_by_file_size
from quarterbook.sources.folders import FileSystems
from quarterbook.sources.headers import HeaderRule, normalize_header_names
from quarterbook.sources.records import split_into_blocks, release_memory

READ_BYTES = 1 << 20
# Each block is parsed in full, which uses many times its text size in memory.
BLOCK_BYTES = 256 << 10
BATCH_BYTES = 1 << 20

UTF_8 = "UTF-8"
LATIN_1 = "Latin-1"
DAMAGED = "damaged"
NO_MEMBER = "no_member"

_BLOCK_SCHEMA = pa.schema(
    [
        ("fault", pa.string()),
        ("message", pa.string()),
        ("member", pa.string()),
        ("encoding", pa.string()),
        ("digest", pa.binary()),
        ("header", pa.list_(pa.string())),
        ("targets", pa.list_(pa.string())),
        ("has_lines", pa.bool_()),
        ("first_row_no", pa.int64()),
        ("records", pa.int64()),
        ("text", pa.binary()),
    ]
)

# Exceptions the standard library raises on truncated, corrupt, encrypted or undecodable input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class FileLayout:
    """Read options for one file type.

    If ``encoding`` is unset, UTF-8 is used with a fallback to Latin-1. With ``header_only``, each
    file yields one row without ``text``, where ``has_lines`` is true if any record fits the header.
    """

    is_data_member: Callable[[str], bool]
    header_rule: HeaderRule
    encoding: str | None = None
    header_only: bool = False
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        try:
            codecs.lookup(self.encoding or UTF_8)
        except LookupError:
            raise ValueError(f"There is no encoding {self.encoding!r}") from None


def _codec(encoding: str) -> str:
    """Return the codec name for an encoding. For UTF-8, the codec strips the byte-order mark."""
    return "utf-8-sig" if codecs.lookup(encoding).name == "utf-8" else encoding


def _digest(data: BinaryIO, encoding: str) -> bytes:
    """Hash the full content, validating its checksum and encoding before any record is used."""
    data.seek(0)
    hasher = hashlib.sha256()
    decoder = codecs.getincrementaldecoder(encoding)()
    while chunk := data.read(READ_BYTES):
        hasher.update(chunk)
        decoder.decode(chunk)
    decoder.decode(b"", final=True)
    return hasher.digest()


def _verify(data: BinaryIO, encoding: str | None) -> tuple[str, bytes]:
    if encoding:
        return encoding, _digest(data, encoding)
    try:
        return UTF_8, _digest(data, UTF_8)
    except UnicodeDecodeError:
        return LATIN_1, _digest(data, LATIN_1)


def _open_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> BinaryIO:
    """Open a member for two passes (validate, split), buffering small ones to decompress once."""
    data = archive.open(member)
    return io.BytesIO(data.read(READ_BYTES)) if member.file_size < READ_BYTES else data


def iter_file_blocks(
    file_name: str, data: BinaryIO, layout: FileLayout
) -> Iterator[dict]:
    """Yield a file's record blocks, or a single error block if the file cannot be read."""
    member = None
    try:
        if file_name.endswith(".zip"):
            archive = zipfile.ZipFile(data)
            data_members = [
                info
                for info in archive.infolist()
                if layout.is_data_member(info.filename)
            ]
            if not data_members:
                yield {
                    "fault": NO_MEMBER,
                    "message": "the archive holds no data member",
                }
                return
            member, data = data_members[0].filename, _open_member(
                archive, data_members[0]
            )
        encoding, digest = _verify(data, layout.encoding)
    except _CORRUPTION_ERRORS as error:
        yield {"fault": DAMAGED, "message": f"{type(error).__name__}: {error}"}
        return

    data.seek(0)
    text = io.TextIOWrapper(data, _codec(encoding), newline="")
    csv.field_size_limit(sys.maxsize)
    records = filter(None, csv.reader(text, delimiter=";"))
    header = normalize_header_names(next(records, []))
    if not header:
        yield {"fault": DAMAGED, "message": "the text has no header"}
        return

    metadata = {
        "member": member,
        "encoding": encoding,
        "digest": digest,
        "header": header,
        "targets": layout.header_rule(header),
    }
    if layout.header_only:
        yield metadata | {
            "has_lines": any(len(record) <= len(header) for record in records)
        }
        return
    for block in split_into_blocks(text, layout.block_bytes):
        yield metadata | block


def _batch_blocks(
    files: pa.RecordBatch,
    source_column: str,
    layout: FileLayout,
    file_systems: FileSystems,
) -> Iterator[tuple[int, dict]]:
    """Yield (file index, block) pairs for a batch of files."""
    for index, file_name in enumerate(files["file_name"].to_pylist()):
        value = files[source_column][index].as_py()
        if value is None:
            yield index, {}
            continue
        with (
            file_systems.open(value) if source_column == "path" else io.BytesIO(value)
        ) as data:
            for block in iter_file_blocks(file_name, data, layout):
                yield index, block


def _iter_block_batches(
    blocks: Iterator[tuple[int, dict]],
) -> Iterator[list[tuple[int, dict]]]:
    """Batch blocks to about ``BATCH_BYTES`` including headers, since each batch is copied often."""
    batch, size_bytes = [], 0
    for index, block in blocks:
        batch.append((index, block))
        size_bytes += sum(
            map(sys.getsizeof, [*block.values(), *block.get("header", ())])
        )
        if size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def unpack_files(
    files: DataFrame, layout: FileLayout, only_if: Column | None = None
) -> DataFrame:
    """Unpack files into record blocks, at least one row per file, passing other columns through.

    Each input row needs a ``file_name`` and either ``content`` or ``path``. Files that do not match
    ``only_if`` are not opened. Unreadable files are reported in ``fault`` and ``message``.
    """
    limit_arrow_batch_size(files.sparkSession)
    source_column = "content"
    if source_column not in files.columns:
        source_column, files = "path", repartition_by_file_size(files)
    passthrough_schema = files.drop(source_column).schema
    passthrough_columns = passthrough_schema.names
    if only_if is not None:
        files = files.withColumn(source_column, when(only_if, col(source_column)))

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystems()
        for batch in batches:
            for block_batch in _iter_block_batches(
                _batch_blocks(batch, source_column, layout, file_systems)
            ):
                file_rows = batch.select(passthrough_columns).take(
                    [index for index, _ in block_batch]
                )
                blocks = pa.RecordBatch.from_pylist(
                    [block for _, block in block_batch], _BLOCK_SCHEMA
                )
                yield pa.record_batch(
                    file_rows.columns + blocks.columns,
                    passthrough_columns + _BLOCK_SCHEMA.names,
                )
                release_memory()

    schema = StructType(
        passthrough_schema.fields + from_arrow_schema(_BLOCK_SCHEMA).fields
    )
    return files.mapInArrow(unpack_partition, schema)
