import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quarterbook.session import overridden
from tests.helpers import Stopped, local_session, collect_tuples
from tests.worked import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable auto-broadcast and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_at_write(monkeypatch):
    """Simulate a job failure on the n-th subsequent write whose path contains ``named``.

    The failed write leaves its data files but no success marker. Later writes succeed.
    """
    remaining_writes, path_filter = 0, ""

    def with_failure_injection(write):
        def wrapper(writer, path, *args, **kwargs):
            nonlocal remaining_writes
            write(writer, path, *args, **kwargs)
            if path_filter in path:
                remaining_writes -= 1
                if remaining_writes == 0:
                    (Path(path) / "_SUCCESS").unlink(missing_ok=True)
                    raise Stopped(path)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            with_failure_injection(getattr(DataFrameWriter, name)),
        )

    def schedule_failure(number: int = 1, named: str = "") -> None:
        nonlocal remaining_writes, path_filter
        remaining_writes, path_filter = number, named

    return schedule_failure


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a job on the given input tables and return its sorted rows."""
    return lambda job, **tables: collect_tuples(
        job(spark, write_tables(tmp_path, **tables))
    )
