"""Test approximations and models: accuracy against exact or held-out values, and edge cases."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from quarterbook.models.forecast import forecast_totals
from quarterbook.models.modality import predict_modalities
from quarterbook.models.peer_groups import cluster_profiles
from quarterbook.plain_sql import load_plain_sql
from quarterbook.plans.quality.accounting import approx_distinct_filers
from quarterbook.plans.reports.dashboard import approx_amount_quantiles
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources.tables import read_table, read_tables
from tests.brute_force import group_rows
from tests.helpers import query_tables, collect_tuples
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)


def keyed_lines(data_dir):
    return [
        line
        for line in query_tables(data_dir, load_plain_sql("typed_lines"))
        if line["key"]
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    lines = query_tables(data_dir, load_plain_sql("known_lines"))
    groups = group_rows(
        [line for line in lines if line["amount"] is not None], "state", "year"
    )
    exact = {
        tuple(group.values()): sorted(row["amount"] for row in rows)
        for group, rows in groups
    }
    result = approx_amount_quantiles(spark, data_dir).collect()
    assert len(result) == len(exact)
    for state, year, count, *estimates in result:
        amounts = exact[state, year]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_approx_distinct_filers_is_exact_at_low_cardinality(spark, data_dir):
    lines = [line for line in keyed_lines(data_dir) if line["code"]]
    expected = {
        (
            *map(group.get, ["code", "year", "quarter"]),
            len(rows),
            len(group_rows(rows, "key")),
        )
        for rollup_cols in (["year", "quarter"], ["year"], [])
        for group, rows in group_rows(lines, "code", *rollup_cols)
    }
    assert set(collect_tuples(approx_distinct_filers(spark, data_dir))) == expected


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, sample_dir):
    expenses = read_table(spark, sample_dir, "expenses")
    period = col("year") * 4 + col("quarter")
    latest_period = expenses.agg(F.max(period)).first()[0]
    train = expenses.filter(period < latest_period)
    out_of_sample = dict(
        collect_tuples(forecast_totals(train), "registry_id", "forecast")
    )
    prior_year = (
        expenses.filter(period == latest_period - 4)
        .groupBy("registry_id")
        .sum("amount")
    )
    baseline = {
        key: float(total) for key, total in prior_year.collect() if (total or 0) > 0
    }
    result = [
        row
        for row in forecast_totals(expenses).collect()
        if row.registry_id in baseline
    ]

    def median_error(predict):
        return median(abs(predict(row) / float(row.latest_total) - 1) for row in result)

    assert median_error(lambda row: row.backtest) <= 0.5 * median_error(
        lambda row: baseline[row.registry_id]
    )
    assert all(
        row.backtest == out_of_sample.get(row.registry_id, row.backtest)
        for row in result
    )


def test_forecast_is_robust_to_outlier_total(spark):
    totals = [(1, 100), (2, 200), (3, 30_000)]
    rows = [(quarter, "1", 2024, quarter, Decimal(total)) for quarter, total in totals]
    forecast = forecast_totals(spark.createDataFrame(rows, TABLE_SCHEMAS["expenses"]))
    assert collect_tuples(forecast) == [("1", 2024, 4, 30_000, 300, 400)]


def test_modality_prediction_beats_baseline_without_label_leakage(spark, sample_dir):
    ledger, registry = read_tables(
        spark, sample_dir, "ledger_lines", "insurer_registry"
    )
    labelled = collect_tuples(predict_modalities(ledger, registry).dropna())
    correct_count = sum(actual == predicted for _, actual, predicted, _ in labelled)
    majority_class_count = max(Counter(actual for _, actual, _, _ in labelled).values())
    assert (correct_count - majority_class_count) / len(labelled) >= 0.4

    key, actual, *prediction = min(labelled, key=lambda row: row[3])
    for label in (
        None,
        "made up",
        next(row[1] for row in labelled if row[1] != actual),
    ):
        row = (-1, key, None, None, label, None, None, None)
        label_override = spark.createDataFrame([row], registry.schema)
        relabelled = predict_modalities(ledger, registry.union(label_override))
        assert collect_tuples(relabelled.filter(col("registry_id") == key)) == [
            (key, label, *prediction)
        ]


def test_predictions_are_null_without_labels(spark, sample_dir):
    ledger, registry = read_tables(
        spark, sample_dir, "ledger_lines", "insurer_registry"
    )
    result = predict_modalities(ledger, registry.filter("modality IS NULL"))
    assert set(collect_tuples(result, "predicted_modality", "confidence")) == {
        (None, None)
    }


def run_clustering(spark, ledger_rows):
    ledger = spark.createDataFrame(
        ledger_rows, "registry_id string, account string, amount string"
    )
    return collect_tuples(cluster_profiles(ledger), "cluster", "distance")


def test_rare_accounts_determine_clusters_with_over_1000_codes(spark):
    common_rows = [
        (key, f"4{code:03}", "0,01") for key in range(120) for code in range(1000)
    ]
    rare_rows = [(key, f"4XY{key % 6}", "1000,00") for key in range(120)]
    result = run_clustering(spark, common_rows + rare_rows)
    assert Counter(cluster for cluster, _ in result) == dict.fromkeys(range(6), 20)
    assert max(distance for _, distance in result) < 1e-9


@pytest.mark.parametrize(("insurers", "accounts"), [(1, 3), (120, 300)])
def test_identical_profiles_form_single_cluster(spark, insurers, accounts):
    ledger_rows = [
        (key, f"4{code:03}", f"{key * (code + 1)}e-2")
        for key in range(1, insurers + 1)
        for code in range(accounts)
    ]
    assert (
        run_clustering(spark, ledger_rows)
        == [(0, pytest.approx(0, abs=1e-12))] * insurers
    )
