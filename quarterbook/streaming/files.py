"""Streaming ingestion of ledger archives and registry downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, unix_date

from quarterbook.functions.numbers import sum_money
from quarterbook.operators.cleaning import (
    canonicalize_keys,
    conform_schema,
    fill_defaults,
    union_periods,
)
from quarterbook.operators.warehouse import totals_by
from quarterbook.plans.ingest.incremental import ArchiveStore
from quarterbook.schemas import ATTRIBUTES, INSURERS_SCHEMA, KEY, PERIOD_COLUMNS
from quarterbook.scratch import materialized, resolve_output_dir
from quarterbook.sources.deliveries import (
    is_table_location,
    stream_archive_files,
    stream_download_files,
)
from quarterbook.sources.folders import scan_unstreamable_files
from quarterbook.sources.ledger_archives import is_archive
from quarterbook.sources.registry_files import (
    check_registry_files,
    read_registry_records,
    rejected_files,
    usable_registry_rows,
)
from quarterbook.sources.stored import StoredTable
from quarterbook.sources.tables import table_path, write_parquet
from quarterbook.streaming.runner import run_stream

# Each entry tracks the source row of its attributes so it can be ranked against new rows.
_ENTRIES_SCHEMA = f"{INSURERS_SCHEMA}, first_seen date, last_seen date, file_name string, row_no bigint"
# The dimension is hash-partitioned by key. Existing tables depend on this partition count.
_KEY_PARTITIONS = 16


def stream_consolidate_archives(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch a landing directory and consolidate each archive as it arrives.

    Writes lines to ``consolidated_lines`` and logs every archive, valid or not, in ``finished_files``.
    Downloads should only be renamed to ``.zip`` once complete. Returns quarterly aggregates.

    Spark's file source skips empty and hidden files, so they are ingested separately at each startup.
    """
    output_root = resolve_output_dir(spark, output_dir)
    store = ArchiveStore(spark, output_root)
    if not is_table_location(landing_dir):
        unstreamable_files = store.unfinished(
            scan_unstreamable_files(spark, landing_dir).filter(is_archive())
        )
        if not unstreamable_files.isEmpty():
            store.ingest(unstreamable_files)

    def write_batch(files: DataFrame, _: int) -> None:
        ArchiveStore(files.sparkSession, output_root).ingest(files)

    source_stream = stream_archive_files(spark, landing_dir, files_per_batch)
    run_stream(
        source_stream, write_batch, f"{output_root}/_consolidated_lines.progress", every
    )
    file_totals = totals_by(store.lines(), *PERIOD_COLUMNS, "file_name")
    return file_totals.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("files"),
        F.sum("lines").alias("lines"),
        F.sum(col("lines") - col("amounts")).alias("null_amounts"),
        sum_money("total").alias("total"),
    )


def _to_registry_entries(registry_rows: DataFrame) -> DataFrame:
    cleaned = fill_defaults(canonicalize_keys(registry_rows))
    entries = cleaned.withColumns(
        dict.fromkeys(["first_seen", "last_seen"], col("snapshot_date"))
    )
    return conform_schema(entries, _ENTRIES_SCHEMA)


def newest_entries(*entries: DataFrame) -> DataFrame:
    """Return the latest entry per key with its ``part``, regardless of input order or duplicates."""
    latest_first = struct(-unix_date("last_seen"), "file_name", "row_no", *ATTRIBUTES)
    merged = (
        union_periods(*entries)
        .groupBy(KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(latest_first).alias("newest"),
        )
    )
    partition_id = pmod(F.hash(KEY), lit(_KEY_PARTITIONS))
    return conform_schema(merged.select("*", "newest.*"), _ENTRIES_SCHEMA).withColumn(
        "part", partition_id
    )


def stream_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming registry downloads into the ``registered_insurers`` dimension.

    Reads from ``registry_dir`` if given, otherwise the ``registry_files`` table. A late-arriving
    snapshot never overwrites a newer one, and insurers are never deleted. Invalid files are
    recorded in ``rejected_downloads``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    dimension = StoredTable(
        spark,
        output_root,
        "registered_insurers",
        f"{_ENTRIES_SCHEMA}, part int",
        ["part"],
    )
    rejected_path = table_path(output_root, "rejected_downloads")

    def write_batch(files: DataFrame, batch_id: int) -> None:
        with materialized(read_registry_records(files)) as records:
            rejected = rejected_files(check_registry_files(records))
            write_parquet(rejected, f"{rejected_path}/batch_id={batch_id}")
            updates = _to_registry_entries(usable_registry_rows(records, rejected))
            dimension.merge(newest_entries(updates), [KEY], newest_entries)

    source_path = registry_dir or table_path(data_dir, "registry_files")
    source_stream = stream_download_files(spark, source_path, files_per_batch)
    run_stream(
        source_stream, write_batch, f"{output_root}/_{dimension.name}.progress", every
    )
    return dimension.read().drop("file_name", "row_no", "part")
