"""Fit a nearest-neighbour index's centroids, boundary ratio and pruning ratio on a bounded sample."""

from __future__ import annotations

import numpy as np

from almoner.llm.kernels.centroids import (
    MIN_BEAM_WIDTH,
    CentroidGraph,
    ListAssignments,
    split_into_chunks,
    squared_distances,
)

_EVAL_POINTS = 512
_EVAL_NEIGHBOURS = 10


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator, n_iterations: int = 8
) -> np.ndarray:
    """Return up to ``n_clusters`` distinct centroids of similarly sized clusters, in random order.

    Centroids are initialised by recursively bisecting the sample into equal-sized clusters, then
    refined by k-means with a penalty on assignment to oversized clusters.
    """
    centroids = np.array(
        [cluster.mean(axis=0) for cluster in _bisect_clusters(sample, n_clusters, rng)]
    )
    penalties = np.zeros(n_clusters)
    for _ in range(n_iterations):
        costs = (
            squared_distances(chunk, centroids) + penalties
            for chunk in split_into_chunks(sample, n_clusters)
        )
        labels = np.concatenate([chunk_costs.argmin(axis=1) for chunk_costs in costs])
        sizes = np.bincount(labels, minlength=n_clusters)
        residuals = sample - centroids[labels]
        np.add.at(centroids, labels, residuals / sizes[labels, None])
        variances = np.bincount(
            labels, (residuals * residuals).sum(axis=1), n_clusters
        ) / np.maximum(sizes, 1)
        penalties += 0.02 * variances * np.minimum(sizes / sizes.mean() - 1, 2)
    return rng.permutation(np.unique(centroids, axis=0))


def fit_boundary_ratio(
    sample: np.ndarray, graph: CentroidGraph, quantile: float
) -> float:
    """Return the given quantile of the ratio of second-nearest to nearest centroid distance."""
    _, distances = graph.nearest(sample[:_EVAL_POINTS], MIN_BEAM_WIDTH)
    nonzero_distances = distances[distances[:, 0] > 0]
    ratios = nonzero_distances[:, 1:2] / nonzero_distances[:, :1]
    return float(np.quantile(ratios, quantile)) if ratios.size else 1.0


def pruning_ratio(
    sample: np.ndarray,
    centroids: np.ndarray,
    assignments: ListAssignments,
    target_recall: float,
) -> float:
    """Return the smallest pruning ratio that achieves ``target_recall`` within the sample."""
    row_indices, list_ids = assignments
    row_offsets = np.searchsorted(row_indices, np.arange(len(sample)))
    squared_norms = (sample * sample).sum(axis=1)
    k = min(_EVAL_NEIGHBOURS, len(sample) - 1)
    required_ratios = [1.0]
    for query_index, query in enumerate(sample[:_EVAL_POINTS]):
        scores = squared_norms - 2 * (sample @ query)
        scores[query_index] = np.inf
        distances = np.linalg.norm(centroids - query, axis=1)
        if distances.min() > 0:
            min_list_distances = np.minimum.reduceat(distances[list_ids], row_offsets)
            required_ratios.extend(
                min_list_distances[np.argpartition(scores, k)[:k]] / distances.min()
            )
    return float(np.quantile(required_ratios, target_recall, method="higher"))


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points]
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(4):
        low, high = np.split(points[np.argsort(points @ direction)], [split_index])
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisect_clusters(low, n_clusters // 2, rng) + _bisect_clusters(
        high, n_clusters - n_clusters // 2, rng
    )
