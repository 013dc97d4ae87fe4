"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quarterbook import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="quarterbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/quarterbook-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark)


@contextmanager
def staging_folder(spark: SparkSession, prefix: str | None = None) -> Iterator[str]:
    """Yield a unique staging path that is deleted on success and kept for recovery on failure.

    The path starts with ``prefix`` if given; otherwise it is under the scratch root.
    """
    staging_dir = f"{prefix}{uuid.uuid4().hex}" if prefix else new_scratch_path(spark)
    yield staging_dir
    file_system, path = storage.locate(spark, staging_dir)
    file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted when the application exits.

    Parquet is much smaller than a checkpoint and supports column pruning. It also gives Spark
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    scratch_dir = new_scratch_path(rows.sparkSession)
    df = _parquet_round_trip(rows, scratch_dir)
    file_system, path = storage.locate(rows.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    return df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block so streaming jobs do not leak files."""
    with staging_folder(rows.sparkSession) as staging_dir:
        yield _parquet_round_trip(rows, staging_dir)


@contextmanager
def materialized_and_counted(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Like :func:`materialized`, but also yield the row count observed during the write."""
    observation = Observation()
    with materialized(rows.observe(observation, count("*").alias("rows"))) as df:
        yield df, observation.get["rows"]
