"""Tests for nearest neighbour search, validated against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import neighbours, queries
from almoner.llm.kernels.centroids import (
    CentroidGraph,
    Shells,
    make_shell_assigner,
    squared_distances,
)
from almoner.llm.neighbours_fitting import fit_balanced_centroids
from tests.comparing import assert_rows
from tests.llm.corpora import sample_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], query_interval: int) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] % query_interval == 0):
        nearest = sorted(
            (math.dist(query, vector), n) for n, vector in rows if n != query_id
        )[:10]
        results += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(nearest, 1)
        ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def generate_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate vectors in 30 clusters, skewed so that one cluster holds about a third of them."""
    centres = 3 * rng.normal(size=(30, 12))
    return centres[rng.integers(-14, 30, count).clip(0)] + rng.normal(size=(count, 12))


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(1)
    points = generate_clustered_vectors(rng, 6000)
    centroids = fit_balanced_centroids(points, 200, rng)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * len(points) / 200
    actual, _ = CentroidGraph.over(centroids).nearest(points, beam=24)
    assert np.mean(actual[:, 0] == nearest) > 0.99


def test_search_keeps_recall_on_skewed_data_while_pruning_most_lists(spark):
    points = generate_clustered_vectors(np.random.default_rng(2), 3000)
    points[1::3] = points[1]
    rows = list(enumerate(points.tolist()))
    embeddings = table(spark, rows, SCHEMA)
    query_df = embeddings.filter("vec_id % 20 = 0")
    settings = neighbours.IndexSettings(sample_rows=1200, tile_rows=150)
    index = neighbours.build_index(embeddings, settings)

    recall = compute_recall(
        neighbours.search(index, query_df).collect(), brute_force_neighbours(rows, 20)
    )
    assert recall >= 0.9 and neighbours.measure_recall(
        index, query_df
    ) == pytest.approx(recall)
    assert (
        index.postings.select("vec_id").distinct().count()
        == 3000
        < index.list_sizes.sum()
    )
    probed, _ = index.graph.probes(points, index.pruning_ratio, index.list_sizes, 44)
    assert len(probed) < 0.25 * len(points) * len(index.list_sizes)


@pytest.mark.parametrize("spread", [0.15, 0.0], ids=["clusters", "copies"])
def test_outlier_queries_find_all_neighbours(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    points = centres[rng.integers(0, 40, 2000)] + spread * rng.normal(size=(2000, 32))
    points[::100] = rng.normal(size=(20, 32))
    rows = list(enumerate(points.tolist()))
    embeddings = table(spark, rows, SCHEMA)
    query_df = embeddings.filter("vec_id % 100 = 0")
    result_df = neighbours.search(neighbours.build_index(embeddings), query_df)
    assert_rows(result_df, brute_force_neighbours(rows, 100))


def test_exact_search_recovers_neighbours_missed_by_ratio_pruning(
    spark, nothing_is_small
):
    rows = list(
        enumerate(generate_clustered_vectors(np.random.default_rng(4), 3000).tolist())
    )
    embeddings = table(spark, rows, SCHEMA)
    expected = brute_force_neighbours(rows, 20)
    query_df = embeddings.filter("vec_id % 20 = 0")
    index = neighbours.build_index(embeddings, neighbours.IndexSettings(tile_rows=40))
    assert (
        0.9
        <= compute_recall(
            neighbours.search(index, query_df, exact=False).collect(), expected
        )
        < 1
    )
    assert_rows(neighbours.search(index, query_df), expected)


def test_exact_search_skips_scanned_lists_and_shells_outside_search_radius():
    centroids = np.array([[0.0], [10.0], [20.0]])
    shells = Shells(
        np.array([0, 1, 1, 2]), np.array([0, 0, 3, 0]), np.array([1.0, 1.0, 7.0, 1.0])
    )
    query_data = {
        "query": [[1.0], [1.0]],
        "reach": [2.0, math.inf],
        "scanned": [[0], [0, 1]],
    }
    (assignments,) = make_shell_assigner(centroids, shells)(
        [pa.record_batch(query_data)]
    )
    expected = {"reach": [2.0, math.inf], "list": [1, 2], "shell": [3, 0]}
    assert assignments.drop_columns("query").to_pydict() == expected


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0]), (4, [1.0, 0.0])]
    valid_rows.append((-5, [1e30, 0.0]))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (2, [7.0, 7.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = table(spark, rows, SCHEMA)
    result_df = neighbours.search(neighbours.build_index(embeddings), embeddings)
    assert_rows(result_df, brute_force_neighbours(valid_rows, 1))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = table(spark, rows, SCHEMA)
    result_df = neighbours.search(neighbours.build_index(embeddings), embeddings)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def test_recall_and_exact_scores_on_sample_data(spark, large_sample_dir):
    rows = sample_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    actual = queries.nearest_neighbours(spark, large_sample_dir).collect()
    vectors = dict(rows)
    assert (
        compute_recall(
            actual, brute_force_neighbours(rows, queries.QUERY_SAMPLE_INTERVAL)
        )
        >= 0.9
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
