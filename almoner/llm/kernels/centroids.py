"""Inverted file (IVF) kernels: centroid graph search, list selection and posting list scans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from almoner.llm.kernels.arrays import Batches, Kernel, find_equal_runs, concat_ranges

_ELEMENTS_PER_CHUNK = 1 << 20
_ROUNDING_TOLERANCE = 1e-11
MIN_BEAM_WIDTH = 24

# Parallel arrays of point indices and list IDs. Each point's lists are contiguous, nearest first.
ListAssignments = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph of randomly ordered centroids, with each one's neighbour IDs in ``links``."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, degree: int = 16) -> CentroidGraph:
        """Build a graph linking each centroid to its ``degree`` nearest neighbours.

        Each centroid also links to the next four by index, which keeps the graph connected.
        """
        count = len(centroids)
        sq_distances = (
            squared_distances(chunk, centroids)
            for chunk in split_into_chunks(centroids, count)
        )
        neighbours = np.vstack(
            [chunk.argsort()[:, 1 : degree + 1].copy() for chunk in sq_distances]
        )
        return cls(
            centroids,
            np.hstack([neighbours, (np.arange(count)[:, None] + [1, 2, 3, 4]) % count]),
        )

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of each point's ``beam`` nearest centroids.

        Uses best-first graph search, so the result is approximate.
        """
        beam = min(beam, len(self.centroids))
        elements_per_point = (
            (beam // 8 + 1) * self.links.shape[1] * self.centroids.shape[1]
        )
        ids, distances = zip(
            *(
                self._walk(chunk, beam)
                for chunk in split_into_chunks(points, elements_per_point)
            )
        )
        return np.vstack(ids), np.vstack(distances)

    def homes(self, points: np.ndarray, ratio: float, replicas: int) -> ListAssignments:
        """Assign each point to up to ``replicas`` lists within ``ratio`` of its nearest distance."""
        ids, distances = self.nearest(points, max(MIN_BEAM_WIDTH, replicas))
        rows, ranks = np.nonzero(distances[:, :replicas] <= ratio * distances[:, :1])
        return rows, ids[rows, ranks]

    def probes(
        self, points: np.ndarray, ratio: float, sizes: np.ndarray, min_rows: int
    ) -> ListAssignments:
        """Select the lists within ``ratio`` of each point's nearest, and enough for ``min_rows``.

        A point's beam width is doubled until the search extends past the selected lists.
        """
        assignments = []
        pending = np.arange(len(points))
        beam = 2 * MIN_BEAM_WIDTH
        while len(pending):
            ids, distances = self.nearest(points[pending], beam)
            rows_before = sizes[ids].cumsum(axis=1) - sizes[ids]
            is_selected = (distances <= ratio * distances[:, :1]) | (
                rows_before < min_rows
            )
            is_done = ~is_selected[:, -1] | (beam >= len(self.centroids))
            rows, ranks = np.nonzero(is_selected & is_done[:, None])
            assignments.append((pending[rows], ids[rows, ranks]))
            pending, beam = pending[~is_done], 2 * beam
        return tuple(np.concatenate(parts) for parts in zip(*assignments))

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.tile(np.arange(beam), (len(points), 1))
        distances = self._distances(points, ids)
        visited = np.zeros(ids.shape, bool)
        while len(active := np.flatnonzero(~visited.all(axis=1))):
            rows = active[:, None]
            local_rows = np.arange(len(active))[:, None]
            frontier = visited[active].argsort(kind="stable")[:, : beam // 8 + 1]
            visited[rows, frontier] = True
            neighbours = self.links[ids[rows, frontier]].reshape(len(active), -1)

            candidates = np.hstack([ids[active], neighbours])
            candidate_distances = np.hstack(
                [distances[active], self._distances(points[active], neighbours)]
            )
            id_order = candidates.argsort(kind="stable")
            is_duplicate = np.zeros(candidates.shape, bool)
            is_duplicate[local_rows, id_order[:, 1:]] = (
                np.diff(candidates[local_rows, id_order]) == 0
            )
            best = np.where(is_duplicate, np.nan, candidate_distances).argsort(
                kind="stable"
            )[:, :beam]
            visited[active] = (best < beam) & visited[rows, best % beam]
            ids[active], distances[active] = (
                candidates[local_rows, best],
                candidate_distances[local_rows, best],
            )
        return ids, distances

    def _distances(self, points: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        diffs = self.centroids[centroid_ids]
        diffs -= points[:, None]
        return np.sqrt(np.einsum("pcd,pcd->pc", diffs, diffs))


@dataclass(frozen=True)
class Shells:
    """List partitions, as parallel arrays of list ID, index within the list and maximum radius."""

    lists: np.ndarray
    numbers: np.ndarray
    radii: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def split_into_chunks(rows: np.ndarray, elements_per_row: int) -> list[np.ndarray]:
    """Split rows into chunks that can be processed in bounded memory."""
    chunk_size = max(1, _ELEMENTS_PER_CHUNK // elements_per_row)
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product. Rounding error grows with row norms."""
    return np.maximum(
        (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0
    )


def make_list_assigner(
    centroids: np.ndarray, select_lists: Callable[[np.ndarray], ListAssignments]
) -> Kernel:
    """Build a kernel that explodes each ``(id, vector)`` row into one row per selected ``list``.

    ``radius`` is the distance to the centroid for a vector's first list, and null for the others.
    """

    def assign_lists(batches: Batches) -> Batches:
        for batch in batches:
            points = to_matrix(batch.column(1))
            rows, list_ids = select_lists(points)
            is_replica = np.diff(rows, prepend=-1) == 0
            for chunk in split_into_chunks(np.arange(len(rows)), points.shape[1]):
                radii = np.linalg.norm(
                    points[rows[chunk]] - centroids[list_ids[chunk]], axis=1
                )
                assigned = batch.take(rows[chunk]).append_column(
                    "list", pa.array(list_ids[chunk])
                )
                yield assigned.append_column(
                    "radius", pa.array(radii, mask=is_replica[chunk])
                )

    return assign_lists


def make_shell_assigner(centroids: np.ndarray, shells: Shells) -> Kernel:
    """Build a kernel that explodes each query into one row per candidate ``list`` and ``shell``.

    Lists already ``scanned`` are skipped. By the triangle inequality, a shell is pruned if its
    centroid is further away than the query's ``reach`` plus the shell's radius.
    """

    def assign_shells(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_into_chunks(np.arange(batch.num_rows), centroids.size):
                queries = batch.take(chunk)
                distances = np.linalg.norm(
                    to_matrix(queries["query"])[:, None] - centroids, axis=2
                )
                bounds = (queries["reach"].to_numpy()[:, None] + shells.radii) * (
                    1 + _ROUNDING_TOLERANCE
                )
                scanned = queries["scanned"]
                is_scanned = np.zeros(distances.shape, bool)
                is_scanned[scanned.value_parent_indices(), scanned.flatten()] = True
                is_pruned = is_scanned[:, shells.lists] | (
                    distances[:, shells.lists] > bounds
                )
                rows, shell_indices = np.nonzero(~is_pruned)
                assigned = queries.drop_columns("scanned").take(rows)
                assigned = assigned.append_column(
                    "list", pa.array(shells.lists[shell_indices])
                )
                yield assigned.append_column(
                    "shell", pa.array(shells.numbers[shell_indices])
                )

    return assign_shells


def make_knn_scanner(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that finds each query's ``k`` nearest neighbours within ``reach`` in a tile.

    Self-matches are excluded and the returned distances are exact.
    """

    def scan(queries: pa.Table, postings: pa.Table) -> pa.Table:
        a = to_matrix(queries["query"])
        b = to_matrix(postings["vector"])
        query_ids = queries["query_id"].to_numpy()
        vec_ids = postings["vec_id"].to_numpy()
        approx_sq_distances = squared_distances(a, b)
        is_not_self = query_ids[:, None] != vec_ids
        approx_sq_distances[~is_not_self] = np.inf
        tolerance = _ROUNDING_TOLERANCE * (
            (a * a).sum(axis=1) + (b * b).sum(axis=1).max()
        )
        kth_index = min(k, len(b)) - 1
        kth_sq_distance = np.partition(approx_sq_distances, kth_index, axis=1)[
            :, kth_index
        ]
        threshold = (
            np.minimum(kth_sq_distance, queries["reach"].to_numpy() ** 2) + tolerance
        )
        rows, columns = np.nonzero(
            is_not_self & ~(approx_sq_distances > threshold[:, None])
        )

        diffs = (
            a[rows[chunk]] - b[columns[chunk]]
            for chunk in split_into_chunks(np.arange(len(rows)), a.shape[1])
        )
        scores = np.concatenate([np.linalg.norm(diff, axis=1) for diff in diffs])
        starts, sizes = find_equal_runs(rows)
        top_k = np.lexsort((vec_ids[columns], scores, rows))[
            concat_ranges(starts, np.minimum(sizes, k))
        ]
        pairs = {"query_id": query_ids[rows[top_k]], "vec_id": vec_ids[columns[top_k]]}
        return pa.table(pairs | {"score": scores[top_k]})

    return scan
