"""Parquet table I/O. Each table is a ``<name>.parquet`` file or folder inside a data folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quarterbook import storage
from quarterbook.errors import MissingInputError
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.session import num_partitions_for_rows

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def pending_marker_path(folder: str, name: str) -> str:
    """Return the path of the marker file that is non-empty while a table write is pending."""
    return f"{folder}/_{name}.pending"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the table ``name``."""
    storage.require_path(spark, path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table from ``data_dir``, raising if it has an incomplete write."""
    path = table_path(data_dir, name)
    if storage.read_marker(spark, pending_marker_path(data_dir, name)):
        raise MissingInputError(
            f"A write to {path} is unfinished; let its job run to the end"
        )
    return read_parquet(spark, path, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def require_column(spark: SparkSession, data_dir: str, name: str, column: str) -> None:
    """Raise if the table's files lack ``column``, which a declared schema would read as null."""
    path = table_path(data_dir, name)
    storage.require_path(spark, path)
    if column not in spark.read.parquet(path).columns:
        raise MissingInputError(f"{path} has no column {column}")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` by its first column if it has fewer partitions than there are cores.

    Use for rows that are expensive to process, like pages and archives. Large tables are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, df.columns[0])


def repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Range-partition ``df`` by its first column if any partition has too many rows to sort.

    Spark sizes input partitions by compressed bytes and never splits a row group.
    """
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if num_partitions_for_rows(max_partition_rows or 0) <= 1:
        return df
    return df.repartitionByRange(num_partitions_for_rows(total_rows), df.columns[0])


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of :func:`read_parquet` as files are added to the table."""
    storage.require_path(spark, path)
    if storage.is_file(spark, path):
        # The streaming file source requires a folder or glob, so express a single file as a glob.
        path = f"{storage.escape_glob(path.removesuffix('.parquet'))}[.]parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a known table from ``data_dir``."""
    return stream_parquet(spark, table_path(data_dir, name), name, files_per_batch)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
) -> None:
    """Overwrite ``path``, or only the partitions present in ``df`` if ``dynamic_overwrite``."""
    overwrite_mode = "dynamic" if dynamic_overwrite else "static"
    writer = df.write.options(
        partitionOverwriteMode=overwrite_mode, **storage.SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table in ``folder``, then read it back."""
    path = table_path(folder, name)
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_findings(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write data quality findings with :func:`write_table` and log a warning if there are any."""
    findings = write_table(df, folder, name)
    if count := findings.count():
        log.warning(
            "%d %s, listed in %s",
            count,
            name.replace("_", " "),
            table_path(folder, name),
        )
    return findings
