"""Input file discovery, from either a landing folder or a Parquet table.

A location ending in ``.parquet`` is a table with one row per file, including its ``content``, which
suits large numbers of small files. Any other location is a folder, whose files are listed with
``path`` and ``size``. All readers accept both schemas.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from quarterbook.functions.periods import utc_date
from quarterbook.sources.folders import scan_folder, stream_folder
from quarterbook.sources.tables import (
    read_parquet,
    stream_parquet,
    ensure_min_parallelism,
)

BYTES_PER_TASK = 32 << 20
FILES_PER_TASK = 2_000

_SNAPSHOT_FOLDER_PATTERN = r"\A(\d{4}-\d\d-\d\d)/"


def is_table_location(location: str) -> bool:
    """Return whether ``location`` is a Parquet table rather than a landing folder."""
    return location.rstrip("/").endswith(".parquet")


def _with_snapshot_date(files: DataFrame) -> DataFrame:
    """Add ``snapshot_date`` from the subfolder (e.g. ``2025-06-30``), or else the landing date."""
    folder_date = regexp_extract("file_name", _SNAPSHOT_FOLDER_PATTERN, 1).try_cast(
        "date"
    )
    return files.withColumns(
        {
            "snapshot_date": coalesce(folder_date, utc_date(col("landed_at"))),
            "file_name": regexp_replace("file_name", _SNAPSHOT_FOLDER_PATTERN, ""),
        }
    )


def scan_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the ledger files at ``location`` with their ``file_name`` and ``landed_at``."""
    if is_table_location(location):
        return ensure_min_parallelism(read_parquet(spark, location, "archives"))
    return scan_folder(spark, location)


def scan_downloads(spark: SparkSession, location: str) -> DataFrame:
    """List the registry files at ``location`` with their ``file_name`` and ``snapshot_date``."""
    if is_table_location(location):
        return ensure_min_parallelism(read_parquet(spark, location, "registry_files"))
    return _with_snapshot_date(scan_folder(spark, location))


def stream_archive_files(
    spark: SparkSession, location: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the rows of :func:`scan_archives` as they arrive."""
    if is_table_location(location):
        return stream_parquet(spark, location, "archives", files_per_batch)
    return stream_folder(spark, location, files_per_batch)


def stream_download_files(
    spark: SparkSession, location: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the rows of :func:`scan_downloads` as they arrive."""
    if is_table_location(location):
        return stream_parquet(spark, location, "registry_files", files_per_batch)
    return _with_snapshot_date(stream_folder(spark, location, files_per_batch))


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on total file size, which Spark's planner cannot see.

    File count matters too: a worker keeps its file names in memory, however small the files are.
    """
    num_files, total_bytes = files.agg(count("*"), F.sum("size")).first()
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        max(num_cores, math.ceil(total_bytes / BYTES_PER_TASK)) if total_bytes else 1
    )
    return files.repartition(
        max(num_partitions, math.ceil(num_files / FILES_PER_TASK)), "path"
    )


def fingerprint(files: DataFrame) -> str:
    """Hash file metadata to detect added, removed or replaced files without reading content."""
    if "content" in files.columns:
        files = files.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
    return str(files.agg(F.sum(xxhash64("*").cast("decimal(38,0)"))).first()[0])
