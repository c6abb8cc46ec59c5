"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.odd_corpus import generate_text, table
from tests.support import assert_same_rows, collect_rows
from tillwise.llm import near_duplicates
from tillwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillwise.llm.probminhash import probability_jaccard, shingle, sketch


def shingles_by_hand(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(left: Counter, right: Counter) -> float:
    # Shingles with the same pair of weights contribute equally.
    weight_pairs = Counter(
        (left[key], right[key]) for key in left.keys() | right.keys()
    )
    shared = ((x, y, n) for (x, y), n in weight_pairs.items() if x and y)
    return sum(
        n / sum(m * max(a / x, b / y) for (a, b), m in weight_pairs.items())
        for x, y, n in shared
    )


def reference_clusters(rows: list[tuple]) -> dict[int, int]:
    clusters = {row[0]: row[0] for row in rows}
    for (left_id, left), (right_id, right) in combinations(
        [(row[0], shingles_by_hand(row[1])) for row in rows], 2
    ):
        min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
        if (
            min_id != max_id
            and not left.keys().isdisjoint(right)
            and reference_similarity(left, right) >= 0.8 - 1e-12
        ):
            clusters = {
                doc_id: min_id if cluster == max_id else cluster
                for doc_id, cluster in clusters.items()
            }
    return clusters


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("repeats", [(1, 1), (1, 9), (4, 6)])
def test_sketch_match_rate_approximates_probability_jaccard(repeats):
    rng = Random(11)
    body = generate_text(rng, 80)
    suffix = generate_text(rng, 8)
    texts = [apply_random_edits(rng, body, 1) + f" {suffix}" * n for n in repeats]
    expected = reference_similarity(*map(shingles_by_hand, texts))
    shingles = shingle(pa.array(texts), 5)
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)
    assert np.equal(*sketch(shingles, 8192)).mean() == pytest.approx(expected, abs=0.02)


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        generate_text(Random(12), 3000),
        "two words",
        generate_text(Random(13), 9),
    ]
    individual_sketches = [sketch(shingle(pa.array([text]), 5), 160) for text in texts]
    assert np.array_equal(
        sketch(shingle(pa.array(texts), 5), 160), np.concatenate(individual_sketches)
    )


def test_clusters_match_reference_with_skewed_buckets_and_transitive_chains(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    rng = Random(14)
    original = generate_text(rng, 150)
    template = generate_text(rng, 50)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # These texts collide in the same LSH buckets, although almost no pair meets the similarity threshold.
    templated = [f"{template} {generate_text(rng, 9)}" for _ in range(60)]
    distinct_words = [f"w{i}" for i in range(14)]
    texts = [
        *(
            apply_random_edits(rng, original, rng.choice([1, 1, 2, 4, 6]))
            for _ in range(70)
        ),
        *[original.upper()] * 30,
        *chain,
        *templated,
        *(f"{text} more" for text in templated[:10]),
        *(" ".join(distinct_words[:n_words]) for n_words in (14, 12, 10)),
        *(None, "", " ", "a b", "A  b", "a b c"),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    expected = reference_clusters(rows)
    clusters_df = cluster_near_duplicates(
        spark_at_scale.createDataFrame(table("documents", rows))
    )
    assert_same_rows(
        clusters_df,
        [
            (doc_id, cluster, doc_id == cluster, 1)
            for doc_id, cluster in expected.items()
        ],
    )
    assert 60 < len(set(expected.values())) < 100


def test_heavily_duplicated_row_is_verified_once(spark, monkeypatch):
    rng = Random(17)
    original_verify = near_duplicates._verify
    text_counts = []
    original = generate_text(rng, 200)
    rows = [
        *[(7, original)] * 500,
        (3, apply_random_edits(rng, original, 1)),
        (9, generate_text(rng, 200)),
    ]

    def counting_verify(candidates, texts, similarity):
        text_counts.append(texts.count())
        return original_verify(candidates, texts, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", counting_verify)
    clusters_df = cluster_near_duplicates(
        spark.createDataFrame(table("documents", rows))
    )
    assert_same_rows(
        clusters_df, [(3, 3, True, 1), (7, 3, False, 500), (9, 9, True, 1)]
    )
    assert text_counts == [2]


def test_keeps_one_unmodified_row_per_cluster(documents, document_rows):
    expected_ids = {
        None,
        *reference_clusters(
            [row for row in document_rows if row[0] is not None]
        ).values(),
    }
    assert 2 in expected_ids and 2**62 not in expected_ids
    assert_same_rows(
        drop_near_duplicates(documents),
        {row for row in collect_rows(documents) if row[0] in expected_ids},
    )
