"""Test that source mixing respects the target entropy, the epoch limit and per-source token budgets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from tillwise.llm.mixing import MixingTarget, mix_sources


def test_edge_case_sources_meet_target_entropy_and_token_budgets(
    documents, document_rows
):
    def count_tokens(text: str | None) -> int:
        return len((text or "").encode().split()) + 1

    mixture = mix_sources(documents, MixingTarget(entropy_bits=1.95), block_tokens=1000)
    sources = {source: stats for source, *stats in collect_rows(mixture.sources)}
    assert -sum(
        weight * math.log2(weight) for _, weight, _ in sources.values()
    ) == pytest.approx(1.95, abs=1e-6)

    sampled_rows = collect_rows(mixture.rows)
    assert mixture.rows.dtypes == documents.dtypes and set(sampled_rows) <= set(
        collect_rows(documents)
    )
    assert mixture.documents.columns == [
        *(name for name in documents.columns if name != "Epoch"),
        "epoch",
        "block_key",
    ]
    normalizer = sum(n_tokens**mixture.exponent for n_tokens, _, _ in sources.values())
    for source, (n_tokens, weight, budget) in sources.items():
        sizes = [count_tokens(row[1]) for row in document_rows if row[3] == source]
        assert n_tokens == sum(sizes)
        assert weight == pytest.approx(n_tokens**mixture.exponent / normalizer)
        assert (
            abs(
                sum(count_tokens(row[1]) for row in sampled_rows if row[3] == source)
                - budget
            )
            <= max(sizes) / 2
        )


def test_max_epochs_limits_flattening_and_whole_blocks_are_sampled(spark):
    docs_df = make_df(
        spark,
        enumerate(["small"] * 100 + ["large"] * 900),
        "doc_id long, source string",
    )
    target = MixingTarget(flattening=1, max_epochs=2.5)
    mixture, repartitioned = (
        mix_sources(df, target, F.lit(10), block_tokens=100)
        for df in (docs_df, docs_df.repartition(5))
    )
    # The small source gets a quarter of the budget when 100 ** x is a third of 900 ** x.
    assert mixture.exponent == pytest.approx(0.5, abs=1e-6)

    sampled_rows = collect_rows(mixture.documents)
    assert sorted(sampled_rows) == sorted(collect_rows(repartitioned.documents))
    epoch_counts = Counter(row[1:3] for row in sampled_rows)
    assert epoch_counts == {
        ("large", 0): 750,
        ("small", 0): 100,
        ("small", 1): 100,
        ("small", 2): 50,
    }
    blocks = defaultdict(lambda: defaultdict(set))
    for doc_id, source, epoch, block_key in sorted(
        sampled_rows, key=lambda row: row[3]
    ):
        blocks[source, epoch][block_key].add(doc_id)
    first_epoch, second_epoch, partial_epoch = (
        list(blocks["small", epoch].values()) for epoch in range(3)
    )
    assert first_epoch != second_epoch and sorted(map(sorted, first_epoch)) == sorted(
        map(sorted, second_epoch)
    )
    assert all(block in first_epoch for block in partial_epoch[:-1])


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="at most max_epochs"):
        MixingTarget(max_epochs=2, budget_epochs=3)
