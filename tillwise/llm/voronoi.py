"""Geometry for the Voronoi k-nearest-neighbour join: pivot selection, pruning bounds and local search.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). The inner
product is not a distance metric, so vectors are first mapped to the unit sphere. Data vectors are
scaled by a common factor and given an extra component that equalizes their norms, and queries are
normalized to unit length. A higher inner product then corresponds exactly to a shorter distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.vectors import as_matrix, pairwise_distances

# Bounds are relaxed by this amount so that rounding errors and ties never exclude a vector.
TOLERANCE = 1e-5
# Maximum number of pairs per batch when computing scores and distances.
PAIRS_PER_BATCH = 1 << 21
NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class SphereTransform:
    """Maps integer vectors with at most `width` components and a norm of at most `radius` to the unit sphere."""

    width: int
    radius: float

    def data_points(self, vectors: pa.ListArray) -> np.ndarray:
        scaled = as_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.ListArray) -> np.ndarray:
        """Normalize queries to unit length. A zero vector stays at the origin, equidistant from all data points."""
        matrix = as_matrix(vectors, self.width)
        norms = np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        return np.column_stack([matrix / norms, np.zeros(len(matrix))])


def select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select distinct pivots with k-means++ seeding, which weights by squared distance to avoid missing clusters."""
    rng = np.random.default_rng(0)
    pivot_indices = [0]
    squared_distances = np.inf
    while len(pivot_indices) < n_pivots:
        squared_distances = np.minimum(
            squared_distances, ((sample - sample[pivot_indices[-1]]) ** 2).sum(axis=1)
        )
        if not squared_distances.any():
            break
        pivot_indices.append(
            rng.choice(len(sample), p=squared_distances / squared_distances.sum())
        )
    return sample[pivot_indices]


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's Voronoi cell and its distance to that cell's pivot."""
    batches = np.array_split(points, len(points) * len(pivots) // PAIRS_PER_BATCH + 1)
    cells = np.concatenate([(batch @ pivots.T).argmax(axis=1) for batch in batches])
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


def compute_pruning_radii(
    pivots: np.ndarray,
    cells: np.ndarray,
    radii: np.ndarray,
    inner_cells: np.ndarray,
    inner_radii: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return, for each query cell and data cell, the minimum distance of a candidate from the data cell's pivot.

    The queries in `cells` lie within `radii` of their pivots. `inner_cells` and `inner_radii`
    describe the data points closest to each pivot. By the triangle inequality, these give an upper
    bound on the distance from any query in a cell to its k-th nearest neighbour, excluding itself.
    Data points that cannot fall within that bound can be pruned.
    """
    pivot_distances = pairwise_distances(pivots[cells], pivots)
    if len(inner_radii) <= k:
        return np.full(pivot_distances.shape, -np.inf)
    upper_bounds = radii + np.array(
        [np.partition(row[inner_cells] + inner_radii, k)[k] for row in pivot_distances]
    )
    return pivot_distances - (radii + upper_bounds)[:, None] - TOLERANCE


def nearest_neighbour_tour(points: np.ndarray) -> np.ndarray:
    """Return point indices in greedy tour order, always moving to the nearest unvisited point."""
    distances = pairwise_distances(points, points)
    order = [0]
    while len(order) < len(points):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return np.array(order)


class LocalTopKSearch:
    """Tracks the running top-k candidates for a group of queries as data is streamed cell by cell."""

    def __init__(self, queries: pa.RecordBatch, sphere: SphereTransform, k: int):
        self._sphere, self._k = sphere, k
        self._serials = queries["serial"].to_numpy()
        self._ids = queries["vec_id"].to_numpy()
        # Doubles represent integers exactly below 2 ** 53 and are much faster to multiply.
        self._number_type = np.float64 if sphere.radius**2 < 2**52 else np.int64
        self._vectors = as_matrix(queries["vector"], sphere.width).astype(
            self._number_type
        )
        self._points = sphere.query_points(queries["vector"])
        self._scales = (
            np.maximum(np.linalg.norm(self._vectors, axis=1), 1) * sphere.radius
        )
        self._reach = np.full(queries.num_rows, np.inf)
        self._best_scores = np.full((queries.num_rows, k), NO_SCORE)
        self._best_ids = np.zeros((queries.num_rows, k), np.int64)

    def visit(self, candidates: pa.RecordBatch, pivot: np.ndarray) -> None:
        """Score one cell's candidates, skipping queries whose current k-th neighbour is closer than the cell."""
        lower_bounds = (
            pairwise_distances(self._points, pivot[None])[:, 0]
            - candidates["radius"].to_numpy().max()
        )
        active_queries = np.flatnonzero(lower_bounds <= self._reach + TOLERANCE)
        if len(active_queries):
            batch_size = max(PAIRS_PER_BATCH // len(active_queries), 1)
            for start in range(0, candidates.num_rows, batch_size):
                self._score(active_queries, candidates.slice(start, batch_size))

    def results(self) -> tuple[np.ndarray, ...]:
        """Return the results as columns: query serial number, query id, candidate id and score."""
        rows, ranks = np.nonzero(self._best_scores > NO_SCORE)
        return (
            self._serials[rows],
            self._ids[rows],
            self._best_ids[rows, ranks],
            self._best_scores[rows, ranks],
        )

    def _score(self, active_queries: np.ndarray, candidates: pa.RecordBatch) -> None:
        k = self._k
        vectors = as_matrix(candidates["vector"], self._sphere.width).astype(
            self._number_type
        )
        scores = (self._vectors[active_queries] @ vectors.T).astype(np.int64)
        scores[
            self._serials[active_queries, None] == candidates["serial"].to_numpy()
        ] = NO_SCORE
        rows, columns = np.nonzero(scores >= self._best_scores[active_queries, -1:])

        updated_queries = np.unique(active_queries[rows])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, k), active_queries[rows]]
        )
        merged_scores = np.concatenate(
            [self._best_scores[updated_queries].ravel(), scores[rows, columns]]
        )
        merged_ids = np.concatenate(
            [
                self._best_ids[updated_queries].ravel(),
                candidates["vec_id"].to_numpy()[columns],
            ]
        )
        order = np.lexsort((merged_ids, -merged_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self._best_scores[updated_queries], self._best_ids[updated_queries] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )

        kth_scores = self._best_scores[updated_queries, -1]
        kth_distances = np.sqrt(
            np.maximum(2 - 2 * (kth_scores / self._scales[updated_queries]), 0)
        )
        self._reach[updated_queries] = np.where(
            kth_scores > NO_SCORE, kth_distances, np.inf
        )
