"""Check that every job with a plain SQL reference query returns the same result as that query."""

import re

import pytest

from quarterbook.cli import JOBS
from quarterbook.plain_sql import has_plain_sql
from quarterbook.plans import examples
from quarterbook.schemas import TABLE_SCHEMAS
from tests.helpers import add_rows, assert_matches_sql, physical_plan
from tests.odd_tables import write_edge_case_tables

# For jobs that take a date or search term, the SQL uses the arguments from the job's example.
pytestmark = pytest.mark.parametrize(
    "job",
    [
        getattr(examples, job.__name__, job)
        for job in JOBS
        if has_plain_sql(job.__name__)
    ],
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        add_rows(data_dir, table_name, [])
    return str(data_dir)


def test_sample_data(spark, test_data, job):
    data_dir = str(test_data / "sf0.01")
    assert_matches_sql(job(spark, data_dir), data_dir, job.__name__)


def test_edge_cases_across_partitions(spark, odd_dir, as_on_a_cluster, configure, job):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    result = job(spark, odd_dir)
    assert_matches_sql(result, odd_dir, job.__name__)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


def test_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, job.__name__)
