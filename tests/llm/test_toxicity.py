"""Tests for toxicity scoring on held-out documents. The "toxic" words are synthetic."""

import random
import zlib

import pytest

from quarterbook.llm import jobs
from quarterbook.llm.toxicity import drop_toxic, score_toxicity
from quarterbook.llm.toxicity_training import _sample_training_examples, train_toxicity
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    sample_rows,
)

INSULTS = ["xolth", "wurzog", "yarfle", "quibbix", "quibbor", "quibbish", "quibbly"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
DUPLICATE_TEXT = generate_text(9999, 150)


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(4):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus with many near-duplicates of one toxic document."""
    rows = [
        (n, generate_toxic_text(n, 80) if n % 8 == 0 else generate_text(n, 80))
        for n in range(800)
    ]
    rows += [
        (n, f"{DUPLICATE_TEXT} xolth {generate_text(n, 1)} wurzog")
        for n in range(800, 2400, 8)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    docs = make_documents(spark, [*rows, (3, None), (None, "x")])
    return train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Xolth ba, wurzog de YARFLE"
    second = "quibbixes ko yarfle xolth"
    text = f"İ {generate_text(1, 20_000)} {first} {generate_text(2, 20_000)} {second}"
    (row,) = score_toxicity(make_documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.9 and all(
        0 <= passage.p_value <= 0.01 for passage in row.passages
    )


def test_low_scoring_passage_is_significant_only_in_short_text(model):
    short_text, long_text = (
        f"{generate_text(1, num_words)} quibbixes ko xolth"
        for num_words in (50, 40_000)
    )
    assert [len(passages) for _, passages in model.judge([short_text, long_text])] == [
        1,
        0,
    ]


def test_benign_text_from_toxic_near_duplicates_is_not_flagged(model):
    ((score, passages),) = model.judge([DUPLICATE_TEXT])
    assert score < 0.05 and not passages


def test_training_sample_drops_only_exact_and_near_duplicates(spark):
    # Synthetic texts that share only a footer, followed by a duplicate of each.
    footer = generate_text(7777, 60)
    originals = [(n, f"{generate_text(n, 50)} {footer}") for n in range(300)]
    duplicates = [(1000 + n, text) for n, text in originals] + [
        (2000, f"{originals[0][1]} ba")
    ]
    docs = make_documents(spark, originals + duplicates).select("doc_id", "text")
    sample = _sample_training_examples(
        docs, docs.selectExpr("doc_id", "false AS toxic"), 20_000
    )
    assert sorted(row.text for row in sample.collect()) == sorted(
        text for _, text in originals
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (50, generate_toxic_text(5000, 300)),
            (51, "xolth " * 50_000),
        ],
    )
    scores = score_toxicity(docs, model)
    assert all(0 <= row.score <= 1 for row in scores.collect())
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and collect_tuples(
        filtered, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    assert "Exchange" not in physical_plan(scores) + physical_plan(filtered)


@pytest.mark.parametrize("labels", [[], [(n, 1) for n in range(20)]])
def test_drops_nothing_when_training_data_is_missing_a_class(spark, labels):
    docs = make_documents(spark, [(n, generate_toxic_text(n, 10)) for n, _ in labels])
    untrained_model = train_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), examples_per_label=5
    )
    assert drop_toxic(docs, untrained_model).count() == len(labels)


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        jobs, "train_toxicity", lambda _, labels: collect_tuples(labels, "doc_id")
    )
    training_rows = jobs.build_toxicity_model(make_documents(spark, []), sample_dir)
    assert {zlib.crc32(b"%d" % row) % 4 for row in training_rows} == {0, 1, 3}


def test_precision_and_recall_on_held_out_sample_data(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels = dict(sample_rows(data_dir, "labels", "doc_id", "toxic"))
    result = jobs.toxicity_scores(spark, data_dir).collect()
    assert sorted(row[:1] for row in result) == sorted(
        sample_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.95 * sum(labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)
