"""Tests for the random projection forest, validated against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows, table
from tests.llm.helpers import with_conflicting_columns
from wattpanel.llm.neighbors import build_index
from wattpanel.llm.projection_forest import RandomProjectionForest

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbors(vectors, query_ids, k=10):
    neighbors = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [i for i in np.argsort(distances, kind="stable") if i != query_id][:k]
        neighbors += [
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return neighbors


def test_nearest_leaves_yields_query_leaves_first_and_each_leaf_once():
    sample = np.random.default_rng(0).normal(size=(200, 3))
    forest = RandomProjectionForest.fit(sample, trees=4, leaf_size=5, seed=0)
    leaf_order = list(forest.nearest_leaves(sample[7] + 0.01))
    assert leaf_order[:4] == list(forest.leaves_of(sample + 0.01)[7])
    assert sorted(leaf_order) == list(range(forest.n_leaves))


def test_probe_adds_leaves_until_row_count_is_reached():
    sample = np.random.default_rng(0).normal(size=(64, 3))
    forest = RandomProjectionForest.fit(sample, trees=1, leaf_size=4, seed=0)
    assert [len(forest.probe(sample[0], 1, n_rows)) for n_rows in (4, 11, 999)] == [
        1,
        3,
        16,
    ]


def test_recall_is_high_on_clustered_vectors_with_few_probes(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 24))
    vectors = rng.normal(centroids[rng.integers(30, size=3000)], 0.3)
    embeddings = table(spark, SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(embeddings, sample_rows=1500)
    actual = {
        row[::2]: row[3]
        for row in rows(index.search(embeddings.where("vec_id % 100 = 0")))
    }
    expected = {
        row[::2]: row[3] for row in brute_force_neighbors(vectors, range(0, 3000, 100))
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(matched_pairs) >= 0.9 * len(expected) and len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14)
        for pair in matched_pairs
    )
    assert index.n_rows == 3000 and index.probes < index.forest.n_leaves / 8


def test_exhaustive_search_is_exact_with_skewed_leaves_ties_and_invalid_rows(spark):
    vectors = np.random.default_rng(2).integers(1, 4, size=(120, 3)).astype(float)
    vectors[::3] = vectors[0]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf] * 3,
        [1.0],
    ]
    records = [
        *enumerate([*vectors.tolist(), *invalid]),
        (None, [1.0] * 3),
        (3, list(vectors[3])),
    ]
    embeddings = with_conflicting_columns(
        table(spark, SCHEMA, *records), "vector", "leaves", "rank"
    )
    index = build_index(embeddings, trees=2)
    actual = replace(index, probes=index.forest.n_leaves).search(
        embeddings, block_rows=50
    )
    assert_same_rows(actual, brute_force_neighbors(vectors, range(120)))


def test_search_handles_fewer_than_k_rows_and_empty_index(spark):
    embeddings = table(spark, SCHEMA, (0, [3.0, 0.0]), (1, [0.0, 4.0]))
    assert rows(build_index(embeddings).search(embeddings)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]
    assert rows(build_index(table(spark, SCHEMA)).search(embeddings)) == []
