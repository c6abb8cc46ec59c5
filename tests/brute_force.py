"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter

import numpy as np


def find_frequent_itemsets(
    baskets: list[set[int]], min_count: int, prefix: tuple[int, ...] = ()
) -> dict[tuple[int, ...], int]:
    """Return the support count of each itemset (a sorted tuple) found in at least `min_count` baskets."""
    itemsets = {}
    for item, count in Counter(item for basket in baskets for item in basket).items():
        if count >= min_count and (not prefix or item > prefix[-1]):
            itemsets[(*prefix, item)] = count
            itemsets |= find_frequent_itemsets(
                [basket for basket in baskets if item in basket],
                min_count,
                (*prefix, item),
            )
    return itemsets


def compute_pagerank(baskets: list[set[int]]) -> dict[int, tuple[int, float]]:
    """Return each item's degree and PageRank in the co-occurrence graph by solving a dense linear system."""
    multi_item_baskets = [basket for basket in baskets if len(basket) > 1]
    index = {item: i for i, item in enumerate(set().union(*multi_item_baskets))}
    weights = np.zeros((len(index), len(index)))
    for basket in multi_item_baskets:
        item_indices = [index[item] for item in basket]
        weights[np.ix_(item_indices, item_indices)] += 1
    np.fill_diagonal(weights, 0)
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    return {
        item: (np.count_nonzero(weights[i]), scores[i]) for item, i in index.items()
    }


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    negative_scores = np.sort(scores[~labels])
    positive_scores = scores[labels]
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, positive_scores, side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)
