"""SparkSession setup for CLI jobs, plus session tuning and concurrency helpers."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
# Only the DataSource V2 Parquet reader can compute aggregates from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    AQE coalesces partitions by size unless a count is given explicitly. Compute-heavy steps with
    small inputs pass this value to preserve their parallelism.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(rows: int) -> int:
    """Return the partition count to sort or aggregate ``rows`` narrow rows with low memory use."""
    return math.ceil(rows / ROWS_PER_TASK)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    The JVM and the Python worker each buffer several batches outside Spark's managed memory.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "4m"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads to make use of otherwise idle cores.

    All steps run to completion before the first failure, in argument order, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Previously unset keys are unset again on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily use small partitions, with enough of them to shuffle ``rows`` rows.

    Spark sizes tasks by compressed bytes, but narrow rows need ten times that space in a sort.
    """
    num_partitions = max(get_shuffle_partitions(spark), num_partitions_for_rows(rows))
    with overridden(
        spark,
        _SMALL_TASK_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        yield


@contextmanager
def counts_from_footers(spark: SparkSession) -> Iterator[None]:
    """Enable aggregate pushdown for Parquet tables opened in this context.

    Counts come from file footers instead of a scan, so a table with no files has a null count.
    """
    with overridden(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        yield
