"""Plan which piece lengths to pack into each sequence, using only the length histogram.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021):
enumerate the patterns of a few lengths that fill a sequence, fit their repeat counts by
non-negative least squares, round, and pack the remainder. The cost depends on the sequence
capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Lengths are binned into this many classes for the fit, which limits the patterns to about 16,000.
LENGTH_CLASSES = 128
MAX_PATTERN_DEPTH = 4


class Layout(NamedTuple):
    """A combination of piece `lengths` shared by `repeats` sequences. `fitted` is true if it comes from a pattern."""

    lengths: tuple[int, ...]
    repeats: int
    fitted: bool


def plan_layouts(
    histogram: np.ndarray, max_depth: int = MAX_PATTERN_DEPTH
) -> list[Layout]:
    """Return layouts with exactly `histogram[n]` slots of each length n, for a capacity of `len(histogram) - 1`."""
    remaining_counts = histogram.astype(np.int64)
    capacity = len(histogram) - 1
    n_classes = min(LENGTH_CLASSES, capacity)
    length_to_class = (np.arange(capacity + 1) * n_classes + capacity // 2) // capacity
    class_counts = np.bincount(length_to_class, remaining_counts, n_classes + 1)

    patterns = [
        parts
        for parts in _integer_partitions(n_classes, max_depth, n_classes)
        if all(class_counts[c] for c in parts)
    ]
    packing_matrix = np.zeros((n_classes + 1, len(patterns)))
    for column, parts in enumerate(patterns):
        for length_class in parts:
            packing_matrix[length_class, column] += 1
    # Weight residuals by length: leftover short pieces fill gaps, while leftover long pieces create them.
    weights = np.arange(n_classes + 1) / n_classes
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
    ).astype(np.int64)

    layouts = []
    for column in np.flatnonzero(repeats):
        choices = [
            np.flatnonzero(length_to_class == length_class)
            for length_class in patterns[column]
        ]
        layouts.extend(_expand_pattern(choices, int(repeats[column]), remaining_counts))
    return [*layouts, *_pack_best_fit(remaining_counts)]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target`, using the Lawson-Hanson active-set method.

    The solution has at most as many non-zero entries as `matrix` has rows, so rounding adds little error.
    """
    active, values = np.zeros(0, np.int64), np.zeros(0)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    residual = target
    while len(active) < matrix.shape[1]:
        neg_gradient = residual @ matrix
        neg_gradient[active] = -np.inf
        if neg_gradient.max() <= tolerance:
            break
        active, values = np.append(active, neg_gradient.argmax()), np.append(values, 0)
        while (
            candidate := np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
        ).min(initial=0) < 0:
            # Step towards the candidate until the first value reaches zero, then drop that column from the active set.
            infeasible = np.flatnonzero(candidate < 0)
            steps = values[infeasible] / (values[infeasible] - candidate[infeasible])
            values = np.maximum(values + steps.min() * (candidate - values), 0)
            active, values = (
                np.delete(array, infeasible[steps.argmin()])
                for array in (active, values)
            )
        values, prev_residual, residual = (
            candidate,
            residual,
            target - matrix[:, active] @ candidate,
        )
        if residual @ residual >= prev_residual @ prev_residual:
            break
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of `total` into at most `max_parts` descending parts, each at most `max_value`."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in _integer_partitions(total - first, max_parts - 1, first):
            yield first, *rest


def _expand_pattern(
    choices: Sequence[np.ndarray], repeats: int, remaining_counts: np.ndarray
) -> Iterator[Layout]:
    """Expand a pattern of length classes into concrete lengths that fill a sequence exactly, while pieces remain."""
    while repeats and (
        lengths := _find_exact_fill(
            choices, len(remaining_counts) - 1, remaining_counts
        )
    ):
        layout = _allocate_layout(
            lengths, remaining_counts, fitted=True, at_most=repeats
        )
        repeats -= layout.repeats
        yield layout


def _find_exact_fill(
    choices: Sequence[np.ndarray], free_space: int, remaining_counts: np.ndarray
) -> list[int]:
    """Pick one length from each of `choices` to sum to `free_space`, preferring high counts. Return [] on failure."""
    available_lengths = [
        lengths[remaining_counts[lengths] > 0].tolist() for lengths in choices
    ]
    # Subset-sum bitsets: bit s of reachable[i] is set if the choices after the i-th can sum to s.
    reachable = [1]
    for lengths in available_lengths[:0:-1]:
        sums = 0
        for length in lengths:
            sums |= reachable[0] << length
        reachable.insert(0, sums)

    selected = []
    for lengths, sums in zip(available_lengths, reachable):
        unused_counts = {
            n: remaining_counts[n] - selected.count(n)
            for n in lengths
            if n <= free_space and sums >> (free_space - n) & 1
        }
        if not any(unused_counts.values()):
            return []
        selected.append(max(unused_counts, key=unused_counts.get))
        free_space -= selected[-1]
    return selected


def _pack_best_fit(remaining_counts: np.ndarray) -> Iterator[Layout]:
    """Start each sequence with the longest remaining piece, then greedily add the one or two pieces that fit best."""
    while remaining_counts.any():
        unused_counts = remaining_counts.copy()
        lengths = []
        free_space = len(remaining_counts) - 1
        while len(candidates := np.flatnonzero(unused_counts[: free_space + 1])):
            selected = [int(candidates[-1])]
            if lengths and selected[0] < free_space:
                # Among pairs that fill the gap exactly, pick the most balanced to save short pieces for later.
                pairable = candidates[
                    unused_counts[free_space - candidates]
                    > (2 * candidates == free_space)
                ]
                if len(pairable):
                    selected = [
                        int(pairable[len(pairable) // 2]),
                        free_space - int(pairable[len(pairable) // 2]),
                    ]
            np.subtract.at(unused_counts, selected, 1)
            lengths += selected
            free_space -= sum(selected)
        yield _allocate_layout(lengths, remaining_counts, fitted=False)


def _allocate_layout(
    lengths: Sequence[int],
    remaining_counts: np.ndarray,
    fitted: bool,
    at_most: float = np.inf,
) -> Layout:
    """Repeat `lengths` as often as possible, up to `at_most`, and decrement `remaining_counts` in place."""
    repeats = int(
        min(
            at_most,
            *(
                remaining_counts[length] // per_sequence
                for length, per_sequence in Counter(lengths).items()
            ),
        )
    )
    np.subtract.at(remaining_counts, lengths, repeats)
    return Layout(tuple(sorted(lengths, reverse=True)), repeats, fitted)
