"""Tests for nearest-neighbour search: recall against brute force and early termination."""

import math

import numpy as np
import pytest

from tests.compare import create_df, collect_tuples
from tests.llm.corpora import query_corpus
from tillworks.llm import chi_square, neighbours, queries
from tillworks.llm.kd_tree import KDTree
from tillworks.llm.neighbours import find_nearest_neighbours

VECTORS_SCHEMA = (
    "vec_id long, embedding array<float>, id string, vector string, cell string"
)


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32)
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix.astype(float) - matrix[ids == query_id], axis=1
        )
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        )


def assert_recall(actual, expected, min_recall):
    actual, expected = (
        {(row[0], row[2]): row[3] for row in rows} for rows in (actual, expected)
    )
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= min_recall * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in hits
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.975, 5, 12.833), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabulated):
    assert chi_square.quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


def test_kd_tree_yields_each_point_once_by_ascending_distance():
    points = np.random.default_rng(1).integers(0, 6, (700, 3)).astype(float)
    query_point, visited = np.array([2.2, 7, 0]), []
    distances = np.square(points - query_point).sum(axis=1)
    for indices, lower_bound in KDTree(points, 4).nearest_first(query_point, 9):
        visited.extend(indices)
        assert lower_bound <= np.delete(distances, visited).min(initial=math.inf)
    assert sorted(visited) == list(range(700))
    assert list(distances[visited]) == sorted(distances)


def test_search_meets_recall_and_prunes_cells_on_skewed_clusters(cluster, monkeypatch):
    def spy_search_cells(probes_df, *args, original=neighbours._search_cells):
        probe_counts.append(probes_df.count())
        return original(probes_df, *args)

    probe_counts = []
    monkeypatch.setattr(neighbours, "_search_cells", spy_search_cells)
    rng = np.random.default_rng(2)
    matrix = 40 * rng.normal(size=(50, 24))[rng.integers(50, size=3000)]
    matrix += rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(cluster, vectors.items(), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    actual = collect_tuples(
        find_nearest_neighbours(vectors_df, queries_df, shard_size=40, sample_size=2000)
    )
    assert_recall(actual, brute_force_knn(vectors, range(0, 3000, 20), 10), 0.98)
    assert sorted(row for row in actual if row[0] == 0) == [
        (0, n, 3 * n, 0) for n in range(1, 11)
    ]
    assert sum(probe_counts) < 150 * 10


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (3, [9.0, 9.0]),
        (3, [3.0, 8.0]),
    ]
    vectors_df = create_df(
        spark,
        [*rows, (None, [3.0, 4.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    actual = collect_tuples(
        find_nearest_neighbours(vectors_df, vectors_df.where("vec_id != 3"))
    )
    assert sorted(actual) == [
        (1, 1, 2, 4.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 4.0),
        (2, 2, 3, 8.0),
    ]
    assert not collect_tuples(find_nearest_neighbours(vectors_df.limit(0), vectors_df))


def test_query_meets_recall_target(spark, landed):
    vectors = dict(
        query_corpus(landed(0.1), "SELECT vec_id, embedding FROM embeddings")
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert_recall(
        collect_tuples(queries.nearest_embeddings(spark, landed(0.1))), expected, 0.95
    )
