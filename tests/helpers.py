"""Helpers for building small test inputs and comparing results."""

import io
import math
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.plain_sql import load_plain_sql
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.session import build_session


class Stopped(Exception):
    """Raised by tests to simulate a job failure."""


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session that retries a failed task once, to mimic cluster retries."""
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def add_rows(data_dir: Path, name: str, rows: list) -> str:
    """Append rows (tuples or dicts) to a table as a new file. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def table_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from ``members``, encoding text as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            data = content.encode("latin-1") if isinstance(content, str) else content
            archive.writestr(name, data)
    return buffer.getvalue()


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the input (``read``) and shuffle write (``shuffled``) records in a ``with`` block."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    metrics = Counter()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    projected = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in projected.collect()), key=_nulls_first)


def _nulls_first(values) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in values
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(result: DataFrame, expected: list[dict]) -> None:
    """Assert that rows match in any order: doubles within a tolerance, all other values exactly."""
    actual = collect_dicts(result)
    assert len(actual) == len(expected)
    assert not expected or set(expected[0]) == set(result.columns)
    exact_columns = [name for name, dtype in result.dtypes if dtype != "double"]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _nulls_first(row[name] for name in exact_columns)
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"{left} is not {right}"


def query_tables(data_dir: Path | str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.register(name, pq.read_table(path))
        return pa.table(connection.sql(sql)).to_pylist()


def assert_matches_sql(
    result: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    assert_same_rows(result, query_tables(data_dir, load_plain_sql(query_name)))
