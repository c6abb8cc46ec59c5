"""The task-local step of the epsilon grid order join: a similarity join of two sorted vector sequences.

See Böhm et al., "Epsilon Grid Order: An Algorithm for the Similarity Join on Massive
High-Dimensional Data" (2001). Vectors have unit length, so a cosine similarity of at least t means a
distance of at most epsilon = sqrt(2 - 2t). Projection onto orthonormal axes never increases distance,
so interval pairs whose projections are more than epsilon apart can be pruned.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Intervals up to this size are compared by brute-force matrix multiplication.
LEAF_ROWS = 512
# Safety margin on distance bounds, so that rounding error never decides whether a pair is linked.
TOLERANCE = 1e-7


def cosine_to_epsilon(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine)


class Block(NamedTuple):
    """Distinct unit vectors in grid order, with their ids, occurrence counts and leading principal coordinates."""

    ids: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    coordinates: np.ndarray


class IntervalJoin:
    """A similarity join within one block or between two, tracking a link count and component label per vector.

    The full list of pairs is never materialized, so memory use is independent of the number of links.
    """

    def __init__(self, blocks: list[Block], min_cosine: float):
        self.ids, self._copies, self._units, self._coordinates = map(
            np.concatenate, zip(*blocks)
        )
        self._min_cosine = min_cosine
        self._epsilon = cosine_to_epsilon(min_cosine)
        self.n_links = np.zeros(len(self.ids), np.int64)
        self.n_compared = 0
        self._labels = np.arange(len(self.ids))
        self._join(
            slice(0, len(blocks[0].ids)),
            slice(len(self.ids) - len(blocks[-1].ids), len(self.ids)),
        )

    def lowest_linked_ids(self) -> np.ndarray:
        """Return the smallest id in each vector's connected component within this join."""
        min_ids = self.ids.copy()
        np.minimum.at(min_ids, self._labels, self.ids)
        return min_ids[self._labels]

    def _join(self, left: slice, right: slice) -> None:
        if left != right and self._are_apart(left, right):
            return
        if _span_length(left) < _span_length(right):
            left, right = right, left
        if _span_length(left) <= LEAF_ROWS:
            self._multiply(left, right)
        elif self._are_all_linked(left, right):
            self._link_all(left, right)
        else:
            middle = (left.start + left.stop) // 2
            lower = slice(left.start, middle)
            upper = slice(middle, left.stop)
            pairs = (
                [(lower, lower), (lower, upper), (upper, upper)]
                if left == right
                else [(lower, right), (upper, right)]
            )
            for pair in pairs:
                self._join(*pair)

    def _are_apart(self, left: slice, right: slice) -> bool:
        a = self._coordinates[left]
        b = self._coordinates[right]
        gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
        return np.linalg.norm(np.maximum(gaps, 0)) > self._epsilon + TOLERANCE

    def _are_all_linked(self, left: slice, right: slice) -> bool:
        """Check whether the triangle inequality through the centroid of `left` puts every pair within epsilon."""
        centroid = self._units[left].mean(axis=0)
        radii = (
            np.linalg.norm(self._units[span] - centroid, axis=1).max()
            for span in (left, right)
        )
        return sum(radii) < self._epsilon - TOLERANCE

    def _link_all(self, left: slice, right: slice) -> None:
        self.n_links[left] += self._copies[right].sum()
        self.n_links[right] += (
            -self._copies[left] if left == right else self._copies[left].sum()
        )
        nodes = np.r_[left, right]
        self._merge(nodes, np.full(len(nodes), left.start))

    def _multiply(self, left: slice, right: slice) -> None:
        is_linked = self._units[left] @ self._units[right].T >= self._min_cosine
        self.n_compared += is_linked.size
        if left == right:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            self.n_links[left] += is_linked @ self._copies[right]
            self.n_links[right] += self._copies[left] @ is_linked
            rows, columns = np.nonzero(is_linked)
            self._merge(rows + left.start, columns + right.start)

    def _merge(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge each pair's components with union-find: attach higher roots to lower ones, then compress paths."""
        while (is_unmerged := self._labels[src] != self._labels[dst]).any():
            src = self._labels[src[is_unmerged]]
            dst = self._labels[dst[is_unmerged]]
            np.minimum.at(self._labels, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                compressed := self._labels[self._labels], self._labels
            ):
                self._labels = compressed


def _span_length(span: slice) -> int:
    return span.stop - span.start
