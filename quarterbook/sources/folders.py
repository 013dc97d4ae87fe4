"""File listings of landing folders as DataFrames. Tasks open the files directly by ``path``.

Spark's ``binaryFile`` source loads each file into memory, rejects files over 2 GiB and skips empty
ones. Listing only paths lets a join filter out files without opening them, allows files of any size
to be read in chunks, and ensures that zero-byte downloads are still reported.
"""

import io
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from quarterbook import storage
from quarterbook.errors import StorageError

_LISTING_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("path", pa.string()),
        ("size", pa.int64()),
        ("landed_at", pa.timestamp("us", tz="UTC")),
    ]
)
_QUALIFIED_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoredFile(io.RawIOBase):
    """File wrapper that distinguishes storage read errors from corrupt content.

    ``zipfile`` reports a storage ``OSError`` as a bad archive, which would cause a valid archive
    to be skipped permanently. Such errors are raised as :class:`StorageError` instead.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (0, self._position, self._file.size())[whence] + offset
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(
                len(buffer), min(self._position, self._file.size())
            )
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


class FileSystems:
    """Access files by qualified Hadoop path, caching one connection per bucket or host."""

    def __init__(self):
        self._connections = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``path`` to an Arrow file system and the path within it."""
        scheme, authority, uri_path = _QUALIFIED_PATH.fullmatch(path).groups("")
        base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if base_uri not in self._connections:
            self._connections[base_uri] = fs.FileSystem.from_uri(base_uri)
        file_system, root = self._connections[base_uri]
        return file_system, root.rstrip("/") + uri_path

    def open(self, path: str) -> io.BufferedReader:
        """Open a file for random-access reads."""
        file_system, fs_path = self.locate(path)
        return io.BufferedReader(StoredFile(file_system.open_input_file(fs_path)))


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder``: ``file_name`` (relative), ``path``, ``size``, ``landed_at``.

    As with Spark's built-in file sources, files are listed once at planning time, so a retried
    task sees the same files.
    """
    storage.require_path(spark, folder)
    root = storage.qualify_path(spark, folder).rstrip("/")
    file_system, fs_root = FileSystems().locate(root)
    entries = file_system.get_file_info(fs.FileSelector(fs_root, recursive=True))
    files = [entry for entry in entries if entry.is_file]
    names = [file.path.removeprefix(f"{fs_root}/") for file in files]
    sizes = [file.size for file in files]
    columns = [
        names,
        [f"{root}/{name}" for name in names],
        sizes,
        [file.mtime for file in files],
    ]
    return spark.createDataFrame(pa.table(columns, schema=_LISTING_SCHEMA))


def scan_unstreamable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`scan_folder` rows that a file stream skips: empty and hidden files."""
    is_hidden = col("file_name").rlike(r"(\A|/)[._]")
    return scan_folder(spark, folder).filter((col("size") == 0) | is_hidden)


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream :func:`scan_folder` rows as files arrive, excluding :func:`scan_unstreamable_files`."""
    storage.require_path(spark, folder)
    root = storage.qualify_path(spark, folder).rstrip("/")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(root).select(
        substr("path", lit(len(root) + 2)).alias("file_name"),
        "path",
        col("length").alias("size"),
        col("modificationTime").alias("landed_at"),
    )
