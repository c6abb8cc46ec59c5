"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020). A shingle's weight is its occurrence count. When no
shingle repeats, the similarity is the ordinary Jaccard index of the two sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    split_words,
)


class Shingles(NamedTuple):
    """The distinct shingles of one text as ascending hashes, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


class ShingledTexts(NamedTuple):
    """The concatenated `Shingles` of several texts. Every text has at least one shingle."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> Shingles:
        span = slice(*self.offsets[index : index + 2])
        return Shingles(self.hashes[span], self.weights[span])


def shingle(texts: pa.Array, width: int) -> ShingledTexts:
    """Hash and count all n-grams of `width` lowercased words. A shorter text, even an empty one, yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()

    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[position : position + len(rolling_hashes)]
        )
    n_shingles = np.diff(padded_offsets) - width + 1
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)

    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_run_start = hashes != np.roll(hashes, 1)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingledTexts(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
    )


def sketch(texts: ShingledTexts, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash sketch per text. Each register holds 16 hash bits of its earliest-arriving shingle.

    Each shingle generates arrivals at random registers as a Poisson process, seeded by its hash
    and with its weight as the rate. Two texts then match in a register with probability equal
    to their similarity. A shingle stops once its arrival time passes the maximum over its text's
    registers, since it can no longer update any. Most shingles of a long text stop after one arrival.
    """
    n_texts = len(texts.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    sketches = np.zeros(n_texts * n_registers, np.uint16)
    hashes = texts.hashes
    weights = texts.weights
    text_ids = parent_indices(texts.offsets)
    last_times, n_arrivals = np.zeros(len(hashes)), 0
    while len(hashes):
        # Grow the batch geometrically, so that even a text with a single shingle needs few passes.
        batch_size = max(n_arrivals // 2, 1)
        bits = mix64(
            np.arange(n_arrivals + 1, n_arrivals + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
            + hashes
        )
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 1) * 2.0**-40
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        registers = text_ids * n_registers + (
            (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[registers] == times)
        sketches[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_registers).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        n_arrivals += batch_size
    return sketches.reshape(n_texts, n_registers)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum, over shared shingles d, of 1 / sum over all e of max(left[e] / left[d], right[e] / right[d])."""
    right_indices = np.searchsorted(right.hashes, left.hashes)
    is_shared = right.hashes.take(right_indices, mode="clip") == left.hashes
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    x_total = left.weights.sum()
    y_total = right.weights.sum()
    if np.array_equal(x, y):
        return float(x.sum() / (x_total + y_total - x.sum()))
    # When sorted by x / y, the maximum comes from `right` for shingles before d and from `left` for those after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1 / ((x_total - np.cumsum(x)) / x + (y_total - y.sum() + np.cumsum(y)) / y)
        )
    )
