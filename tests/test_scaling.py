"""Test behavior needed to run on a cluster: physical plans, data skew and task retries."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from quarterbook.operators import joins, warehouse
from quarterbook.operators.cleaning import filter_recent_quarters
from quarterbook.operators.entities import find_similar_names
from quarterbook.operators.joins import join_many_to_many, join_skewed
from quarterbook.operators.ranking import rank_rows
from quarterbook.operators.warehouse import (
    build_fact,
    add_line_ids,
    filter_latest_period,
    totals_by,
)
from quarterbook.plans.reports import dashboard
from quarterbook.schemas import EXPENSES_SCHEMA, KEY
from quarterbook.scratch import checkpoint, materialize
from quarterbook.sources.stored import get_expenses_table
from quarterbook.streaming.ledger import stream_distinct_lines
from tests.helpers import add_rows, physical_plan, rows_moved
from tests.worked import make_ledger_line

ROWS = 300_000


def final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def skewed_lines(spark):
    """Return expense lines for one quarter, a third of them from a single insurer."""
    return spark.range(0, ROWS, 1, 12).selectExpr(
        "id AS line_id",
        "string(if(id % 3 = 0, 0, id % 5000)) AS registry_id",
        "2024 AS year",
        "1 AS quarter",
        "cast(id AS decimal(15,2)) AS amount",
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    skewed_lines, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined = join_skewed(skewed_lines, totals_by(skewed_lines, KEY), [KEY])
    shares = joined.groupBy(KEY).agg(F.max(col("amount") / col("total")))
    assert "skew=true" in final_plan(shares)


def test_fact_has_unique_deterministic_ids_and_balanced_partitions(
    skewed_lines, as_on_a_cluster
):
    duplicated = skewed_lines.union(skewed_lines)
    fact = build_fact(duplicated, above=7)
    distinct_ids, min_id = fact.agg(count_distinct("id"), F.min("id")).first()
    assert distinct_ids == 2 * ROWS and min_id > 7
    assert fact.exceptAll(build_fact(duplicated.repartition(5), above=7)).isEmpty()
    assert max_partition_share(checkpoint(fact)) < 0.2


def test_id_assignment_parallelism_scales_with_row_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    lines = spark.range(1_200_000).selectExpr(
        "id AS line_id",
        "'1' AS registry_id",
        "2024 AS year",
        "1 AS quarter",
        "1.0 AS amount",
    )
    assert max_partition_share(checkpoint(build_fact(lines))) < 0.4


def test_add_line_ids_handles_heavily_duplicated_lines(
    skewed_lines, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(warehouse, "_COPIES_PER_TASK", 999)
    lines = skewed_lines.selectExpr(
        KEY, "if(registry_id = '0', NULL, amount) AS amount"
    )
    with_ids = checkpoint(add_line_ids(lines))
    assert with_ids.select("line_id").distinct().count() == with_ids.count() == ROWS
    assert with_ids.drop("line_id").exceptAll(lines).isEmpty()
    assert max_partition_share(with_ids.filter("amount IS NULL")) < 0.25


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    texts = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS gram", "id AS text"
    )
    terms = spark.range(101).selectExpr("id div 100 AS gram", "id AS term")
    joined = join_many_to_many(texts, terms, "gram")
    assert joined.distinct().count() == joined.count() == 10_000 * 100 + 1
    assert max_partition_share(joined) < 0.25


def test_names_and_signatures_are_not_broadcast(spark):
    registry = spark.range(600).selectExpr(
        "concat(md5(string(id div 2)), id % 2) AS legal_name"
    )
    pairs = find_similar_names(materialize(registry))
    broadcast_joins = re.findall(r"Broadcast\w+Join .*", final_plan(pairs))
    assert all(
        re.search("signature.*LeftOuter, BuildRight", join) for join in broadcast_joins
    )
    assert [pair.distance for pair in pairs.collect()] == [1] * 300


def test_ranking_is_correct_after_task_retries(skewed_lines, as_on_a_cluster):
    def fail_on_first_attempt(batches):
        task = TaskContext.get()
        for batch in batches:
            yield batch
            if task.attemptNumber() == 0 and task.partitionId() == 3:
                raise OSError("made-up loss of an executor")

    flaky_lines = skewed_lines.mapInArrow(fail_on_first_attempt, skewed_lines.schema)
    ranked = rank_rows(flaky_lines, ["line_id"])
    assert ranked.filter("position = line_id + 1").count() == ranked.count() == ROWS
    assert materialize(flaky_lines).count() == ROWS


def test_materialized_side_is_broadcast_only_below_threshold(skewed_lines, configure):
    totals = materialize(totals_by(skewed_lines, KEY))

    def get_join_plan():
        return final_plan(
            join_skewed(skewed_lines, totals, [KEY], "left").agg(F.sum("lines"))
        )

    assert "Exchange hashpartitioning" not in get_join_plan()
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_join_plan()


def test_many_rows_in_small_files_are_not_broadcast(skewed_lines, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    totals = joins.shuffle_if_large(materialize(totals_by(skewed_lines, KEY)))
    joined = join_skewed(skewed_lines, totals, [KEY], "left_semi")
    assert "Broadcast" not in final_plan(joined.agg(F.sum("amount")))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_streaming_deduplication_has_bounded_read_amplification(
    spark, tmp_path, as_on_a_cluster, monkeypatch, broadcast_rows
):
    def ingest_batch(amounts):
        add_rows(
            tmp_path,
            "ledger_lines",
            [make_ledger_line("1", "41", str(amount)) for amount in amounts],
        )
        with rows_moved(spark) as metrics:
            stored = stream_distinct_lines(spark, str(tmp_path), str(tmp_path / "out"))
        return metrics["read"], stored.count()

    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    assert ingest_batch(range(100)) == (100, 100)
    rows_read, rows_stored = ingest_batch(range(1000))
    assert rows_read <= 4 * 1000 + 100 and rows_stored == 1000


def test_period_filters_prune_fact_partitions(spark, tmp_path):
    rows = [
        (year * 4 + n, "1", year, n, Decimal(1))
        for year in (2023, 2024)
        for n in (1, 2)
    ]
    fact = get_expenses_table(spark, str(tmp_path))
    fact.overwrite(spark.createDataFrame(rows, EXPENSES_SCHEMA))
    for filtered in (
        filter_latest_period(fact.read()),
        filter_recent_quarters(fact.read(), date(2024, 7, 1), 1),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*= 2024[^]]*= 2\)", final_plan(filtered)
        )


def test_top_lines_overall_pushes_down_amount_filter(spark, test_data):
    plan = final_plan(dashboard.top_lines_overall(spark, str(test_data / "sf0.001")))
    assert "GreaterThanOrEqual(amount" in plan
