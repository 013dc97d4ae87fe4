"""Tests for source mixing: token targets, training order and document-level sampling."""

import re
from collections import Counter

import numpy as np
import pytest

from quarterbook.llm import jobs
from quarterbook.llm.curriculum import (
    assign_schedules_round_robin,
    mix_documents,
    plan_curriculum,
)
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sample_rows

SCHEMA = "doc_id bigint, text string, source string"


def make_schedules(spark, **by_source):
    rows = [
        (source, [float(w) for w in weights]) for source, weights in by_source.items()
    ]
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(result, rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes)
    assert Counter(row[:2] for row in result) == Counter(
        (n, count_words(text)) for n, text, _ in rows
    )
    for row in result:
        sampled_sizes[row.source] += row.taken
        assert row.taken in [copies * row.size for copies in range(4)]
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        max_doc_size = max(row.size for row in result if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    result = jobs.source_mix(spark, sample_dir)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(result.collect(), rows)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", physical_plan(result))


def test_source_mix_handles_edge_cases_and_exhausted_sources(
    spark, tmp_path, as_on_a_cluster
):
    sources = ["", None, "Z", "a", "é", "😀", "\uffff"]
    rows = [(*row, sources[i % 7]) for i, row in enumerate(EDGE_CASE_ROWS)]
    rows += [(n, "word " * (n % 300), "hot") for n in range(100, 500)] + [
        (99, None, "wordless")
    ]
    make_documents(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_meets_targets(jobs.source_mix(spark, str(tmp_path)).collect(), rows)


def test_order_follows_schedules_regardless_of_partitioning(spark):
    docs = make_documents(
        spark, [(n, "two words", "abc"[n % 3]) for n in range(3000)], SCHEMA
    )
    weights = {"a": [4, 0, 0, 0], "b": [0, 0, 2, 4], "c": [1, 3, 1, 1]}
    plan = plan_curriculum(docs, make_schedules(spark, **weights))
    sampled_rows = [row for row in plan.collect() if row.copies]
    assert "rangepartitioning(position" in physical_plan(plan)

    time_grid = np.linspace(0, 3, 300_000)
    cumulative = {
        source: np.interp(time_grid, range(4), w).cumsum()
        for source, w in weights.items()
    }
    totals = sum(cumulative.values())
    counts = Counter()
    for i, row in enumerate(sampled_rows):
        counts[row.source] += 1
        step = totals.searchsorted(totals[-1] * (i + 0.5) / len(sampled_rows))
        assert (
            abs(counts[row.source] - 3000 * cumulative[row.source][step] / totals[-1])
            < 3
        )
        assert abs(row.position - 2 * i) < 6
    assert collect_tuples(
        plan_curriculum(docs.repartition(3), make_schedules(spark, **weights))
    ) == collect_tuples(plan)


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = [
        (1, "a b", "rare"),
        (1, "a b", "rare"),
        (2, "c", "unscheduled"),
        (3, "", "rare"),
    ]
    rows += [(n, "word", "common") for n in range(10, 45)]
    docs = make_documents(spark, rows, SCHEMA)
    mixed = mix_documents(docs, make_schedules(spark, rare=[0, 0, 9], common=[1, 0, 0]))
    assert mixed.columns == docs.columns
    doc_ids = [row.doc_id for row in mixed.collect()]
    assert doc_ids[28:] == [1] * 6 and len(set(doc_ids[:28]) & set(range(10, 45))) == 28


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [], SCHEMA)
    assert (
        mix_documents(docs, assign_schedules_round_robin(docs, [[1, 1]])).collect()
        == []
    )


@pytest.mark.parametrize("weights", [[1], [1, -1], [1, float("nan")], [1, 1, 1]])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        plan_curriculum(
            make_documents(spark, [], SCHEMA),
            make_schedules(spark, a=[1, 1], b=weights),
        )
