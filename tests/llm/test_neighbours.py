"""Tests for vantage-point tree search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import jobs, neighbours
from farebox.llm.neighbours import VectorIndex
from farebox.llm.vantage_tree import build_tree, search_tree
from tests.brute_force import read_table_rows
from tests.llm.made_up import with_colliding_columns


def make_vector_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return with_colliding_columns(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    )


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query in query_ids:
        candidates = {
            key: vec
            for key, vec in vectors.items()
            if key != query and len(vec) == len(vectors[query])
        }
        scores = {
            key: float(np.cumsum(np.multiply(vectors[query], vec))[-1])
            for key, vec in candidates.items()
        }
        top_k = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        results += [
            (query, rank, key, scores[key]) for rank, key in enumerate(top_k, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("dim", [1, 2, 3, 20])
@pytest.mark.parametrize("size", [1, 3, 700])
def test_tree_search_is_exact_with_relaxation_factor_one(dim, size):
    rng = np.random.default_rng(dim)
    ids = np.arange(size)
    vectors = rng.normal(size=(size, dim)) * rng.lognormal(0, 0.3, (size, 1))
    actual = search_tree(build_tree(ids, vectors, 2), ids[:40], vectors[:40], 5, 1.0)
    expected = brute_force_knn(dict(enumerate(vectors)), ids[:40], 5)
    assert list(zip(*actual.values())) == [
        (query, key, score) for query, _, key, score in expected
    ]


def test_exact_search_across_shards_handles_ties_and_invalid_rows(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(0)
    vectors = {
        n: [1.0, 2.0, 0.5] if n % 3 == 0 else rng.normal(size=3).tolist()
        for n in range(-20, 280)
    }
    vectors |= {300: [1.0], 301: [-2.0], 302: [1e30, 0.0, 0.0], 303: [1e-30, 0.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    df = make_vector_df(
        spark,
        [
            *vectors.items(),
            (1, vectors[1]),
            (None, [9.0, 9.0, 9.0]),
            *enumerate(invalid, 400),
        ],
    )
    actual = VectorIndex.build(df, shard_size=80, leaf_size=4).search(df, 7)
    assert sorted(actual.collect()) == brute_force_knn(vectors, vectors, 7)


def test_relaxation_lowers_recall_and_tuning_keeps_it_near_target(spark):
    df = make_vector_df(
        spark, list(enumerate(np.random.default_rng(0).normal(size=(3000, 8)).tolist()))
    )
    index = VectorIndex.build(df, leaf_size=8)
    queries = df.filter("vec_id % 10 = 0")
    tuned_factor = index.tune(queries, 10, recall=0.95, probes=100)
    recall = index.measure_recall(queries, 10, [1.0, tuned_factor, 50.0])
    assert (
        recall[1.0] == 1
        and tuned_factor > 1
        and recall[50.0] < 0.9 < recall[tuned_factor]
    )


def test_meets_target_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    expected = {
        (query, key, score)
        for query, _, key, score in brute_force_knn(
            vectors, [n for n in vectors if n % 20 == 0], 20
        )
    }
    actual = (
        jobs.find_nearest_neighbours(spark, sample_dir)
        .select("query_id", "vec_id", "score")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_empty_input_returns_no_neighbours(spark):
    df = make_vector_df(spark, [])
    index = VectorIndex.build(df)
    assert index.search(df, 3, index.tune(df, 3, 0.9)).collect() == []
