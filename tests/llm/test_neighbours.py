"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from quarterbook.llm import jobs
from quarterbook.llm.collision_index import CollisionIndex
from quarterbook.llm.neighbours import find_nearest_neighbours
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents, sample_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, distance


def assert_close_to_exact(result, vectors, query_ids):
    exact = list(brute_force_neighbours(vectors, query_ids, 10))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert result == sorted(result, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, distance in result:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len(
        {row[::2] for row in result} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)


def test_recall_on_sample_embeddings(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    vectors = dict(sample_rows(data_dir, "embeddings", "vec_id", "embedding"))
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert_close_to_exact(
        collect_tuples(jobs.embedding_neighbours(spark, data_dir)), vectors, query_ids
    )


def test_sharded_search_handles_duplicate_vectors_and_mixed_scales(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = {
        n: (rng.normal(size=12) * 1000.0 ** (n % 5 - 2)).tolist() for n in range(1500)
    }
    vectors |= dict.fromkeys(range(0, 1500, 3), vectors[0])
    corpus = make_documents(spark, vectors.items(), SCHEMA)
    queries = corpus.filter("vec_id % 49 = 0")
    result = find_nearest_neighbours(queries, corpus, shard_size=400, block_size=12)
    assert_close_to_exact(collect_tuples(result), vectors, range(0, 1500, 49))
    assert collect_tuples(result.filter("query_id = 0"), "vec_id") == [
        (n,) for n in range(3, 33, 3)
    ]


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [1.0, -1.0]),
        (3, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows += [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    corpus = make_documents(spark, rows, SCHEMA)
    result = find_nearest_neighbours(
        corpus.filter("vec_id = 0 OR vec_id >= 10"), corpus
    )
    assert collect_tuples(result) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 5.0)]
    assert find_nearest_neighbours(corpus, corpus.limit(0)).collect() == []


def test_computes_few_exact_distances_for_clustered_vectors(monkeypatch):
    rng, candidates = np.random.default_rng(1), []
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    index = CollisionIndex(np.arange(4000), vectors, 128, 0.97, seed=0)
    distance_fn = index._distances
    monkeypatch.setattr(
        index, "_distances", lambda m, q: candidates.extend(m) or distance_fn(m, q)
    )
    ids, _ = index.search(vectors[0], 10, skip_id=None)
    assert ids[0] == 0 and max(ids) < 40 and 10 <= len(candidates) <= 40
