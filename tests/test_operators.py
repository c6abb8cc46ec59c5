"""Test the generic operators against brute-force results, using low limits to exercise the large-group code paths."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_frequent_itemsets, compute_pagerank
from tests.support import assert_same_rows, make_df, collect_rows
from tillwise.operators import constraints
from tillwise.operators.centrality import page_rank
from tillwise.operators.communities import find_communities
from tillwise.operators.components import connected_components, link_by_shared_key
from tillwise.operators.cooccurrence import find_frequent_pairs, frequent_sets
from tillwise.operators.edit_distance import (
    build_candidate_buckets,
    find_similar_text_pairs,
)
from tillwise.operators.groups import Groups
from tillwise.operators.joins import HotKeys, find_hot_keys, lookup
from tillwise.operators.ordered import (
    first_after,
    last_before,
    scan_by_key,
    scan_in_order,
    sum_before,
    sum_overall,
)
from tillwise.operators.set_similarity import find_similar_sets
from tillwise.session import session_settings


def make_membership_rows(sets: list[set[int]]) -> list[tuple[int, int]]:
    return [
        (group_id, member)
        for group_id, members in enumerate(sets)
        for member in members
    ]


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    """Return small baskets skewed towards one best seller, a few large baskets, a chain and an isolated product."""
    rng = Random(1)
    small = [
        {*rng.sample(range(60), rng.randrange(1, 5)), *[0] * rng.randrange(2)}
        for _ in range(120)
    ]
    large = [set(rng.sample(range(70), size)) for size in (9, 12, 12, 20, 45)]
    return [*small, *large, set(range(200, 215)), {100, 101}, {101, 102}, {300}]


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """Return a DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark_at_scale.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark_at_scale, skewed, how):
    lookup_df = spark_at_scale.range(100).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    hot_keys = find_hot_keys(skewed, "key")
    assert_same_rows(
        lookup(skewed, lookup_df, "key", hot_keys, how),
        skewed.join(lookup_df, "key", how),
    )


def test_salting_balances_partitions(spark_at_scale, skewed):
    with session_settings(
        spark_at_scale,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 16},
    ):
        hot_keys = find_hot_keys(skewed, "key")
        joined_df = lookup(
            skewed, spark_at_scale.range(100).toDF("key"), "key", hot_keys, "left"
        )
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert set(hot_keys.lanes) == {7, None}
    assert max_partition_rows < 2 * 30_000 / 16


@pytest.mark.parametrize(
    "hot", [None, HotKeys(), HotKeys({0: 4}), HotKeys({1: 4, None: 4})], ids=str
)
def test_partitioned_scans_match_sequential_scan_per_group(spark_at_scale, hot):
    rng = Random(2)
    rows = [
        (rng.choice([0, 0, 0, 1, None, step]), step, step if step % 170 == 5 else None)
        for step in range(600)
    ]
    groups, expected = defaultdict(list), []
    for row in rows:
        groups[row[0]].append(row)
    for group in groups.values():
        steps = [row[1] for row in group]
        for index, row in enumerate(group):
            marks = [
                None,
                *(prev_row[2] for prev_row in group[:index] if prev_row[2] is not None),
            ]
            expected.append(
                (
                    *row,
                    sum(steps[:index]),
                    sum(steps),
                    marks[-1],
                    [*steps, None][index + 1],
                )
            )

    df = make_df(
        spark_at_scale, rng.sample(rows, len(rows)), "key long, step long, mark long"
    )
    measures = {
        "a": sum_before("step"),
        "b": sum_overall("step"),
        "c": last_before("mark"),
        "d": first_after("step"),
    }
    with session_settings(spark_at_scale, {"spark.sql.shuffle.partitions": 12}):
        if hot is None:
            result_df = scan_in_order(df, ["key"], ["step"], **measures)
            assert (
                max(
                    Counter(
                        collect_rows(
                            result_df.select(F.spark_partition_id(), F.col("a") * 0)
                        )
                    ).values()
                )
                < 100
            )
        else:
            result_df = scan_by_key(df, "key", ["step"], hot, **measures)
        assert_same_rows(result_df, expected)


def test_tiling_emits_each_pair_once_per_group(spark_at_scale, baskets):
    groups = Groups(
        make_df(
            spark_at_scale, make_membership_rows(baskets), "group long, member long"
        ),
        max_small=6,
    )
    expected = [
        (group, *pair)
        for group, basket in enumerate(baskets)
        for pair in combinations(sorted(basket), 2)
    ]
    assert_same_rows(groups.pairs(), expected)


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs_are_exact_when_large_groups_are_handled_separately(
    spark_at_scale, baskets, min_count
):
    groups = Groups(
        make_df(
            spark_at_scale, make_membership_rows(baskets), "group long, member long"
        ),
        max_small=6,
    )
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        find_frequent_pairs(groups, min_count),
        [(*pair, n) for pair, n in counts.items() if n >= min_count],
    )


def test_large_groups_are_not_expanded_into_pairs(spark):
    # Enumerating all ten billion pairs would not finish.
    large_df = spark.range(200_000).select(
        (F.col("id") % 2).alias("group"), F.floor(F.col("id") / 2).alias("member")
    )
    groups = Groups(
        large_df.union(
            make_df(spark, [(2, 5), (2, 6), (2, -1)], "group long, member long")
        )
    )
    assert collect_rows(find_frequent_pairs(groups, 3)) == [(5, 6, 3)]
    assert_same_rows(
        page_rank(groups).groupBy("n_neighbours").count(),
        [(99_999, 99_998), (100_000, 2), (2, 1)],
    )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    sets = [*baskets, *[set(range(400, 406))] * 4]
    groups = Groups(
        make_df(spark, make_membership_rows(sets), "group long, member long")
    )
    assert_same_rows(frequent_sets(groups, 4), find_frequent_itemsets(sets, 4).items())


@pytest.mark.parametrize("max_small", [6, 256])
def test_page_rank_matches_reference_implementation(spark, baskets, max_small):
    ranks = collect_rows(
        page_rank(
            Groups(
                make_df(
                    spark, make_membership_rows(baskets), "group long, member long"
                ),
                max_small,
            )
        )
    )
    expected = compute_pagerank(baskets)
    assert {member: n for member, n, _ in ranks} == {
        member: n for member, (n, _) in expected.items()
    }
    assert all(
        score == pytest.approx(expected[member][1], rel=1e-3)
        for member, _, score in ranks
    )
    assert sum(score for *_, score in ranks) == pytest.approx(1)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    ordered = list(range(-20, 60))
    shuffled = Random(3).sample(range(100, 300), 200)
    hot_nodes = range(1000, 1500)
    node_keys = [
        (node, str(edge))
        for chain in (ordered, shuffled)
        for edge in pairwise(chain)
        for node in edge
    ]
    node_keys += [
        *((node, "crowd") for node in hot_nodes),
        (5000, None),
        (5001, None),
        (5002, "alone"),
    ]
    roots_df = connected_components(
        link_by_shared_key(make_df(spark, node_keys, "node long, key string"))
    )
    assert_same_rows(
        roots_df,
        [
            (node, min(nodes))
            for nodes in (ordered, shuffled, hot_nodes)
            for node in sorted(nodes)[1:]
        ],
    )


@pytest.mark.parametrize("max_direct_block", [2, 1000])
def test_signatures_find_all_texts_within_two_edits(spark, max_direct_block):
    rng = Random(4)

    def levenshtein(left: str, right: str) -> int:
        row = list(range(len(right) + 1))
        for i, left_char in enumerate(left, 1):
            prev_row, row = row, [i]
            for j, right_char in enumerate(right, 1):
                row.append(
                    min(
                        prev_row[j] + 1,
                        row[-1] + 1,
                        prev_row[j - 1] + (left_char != right_char),
                    )
                )
        return row[-1]

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *"abé🚲"]) + text[pos + rng.randrange(2) :]
            )
        return text or "a"

    originals = [
        "".join(rng.choices("abé🚲 ", k=length))
        for length in (1, 3, 8, 31, 32, 33, 34, 35, 36, 50)
    ]
    records = [
        (block * 100 + n, str(block), add_typos(text))
        for block, text in enumerate(originals * 2)
        for n in range(22)
    ]
    pairs = [
        (a[0], b[0], levenshtein(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    result_df = find_similar_text_pairs(
        make_df(spark, records, "id long, block string, text string"), max_direct_block
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= 2])


@pytest.mark.parametrize(
    ("threshold", "max_bucket"), [(0.7, 8), (0.5, 30), (0.7, 1000)]
)
def test_splitting_oversized_buckets_preserves_all_similar_pairs(
    spark, threshold, max_bucket
):
    rng = Random(5)
    sets = [set(rng.sample(range(24), rng.randrange(4, 20))) for _ in range(400)] + [
        set(range(50, 60))
    ] * 40
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 6
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    tokens_df = make_df(spark, make_membership_rows(sets), "set long, token long")
    assert_same_rows(find_similar_sets(tokens_df, threshold, 6, max_bucket), expected)


def test_sets_sharing_only_frequent_tokens_are_not_compared(spark):
    # Each set has six shared tokens and two unique ones. An all-pairs comparison would not finish.
    unique_tokens = [F.col("id") * 2 + offset for offset in (10, 11)]
    sets_df = spark.range(200_000).select(
        F.col("id").alias("set"),
        F.explode(F.array(*map(F.lit, range(6)), *unique_tokens)),
    )
    tokens_df = make_df(
        spark, [(-1, token) for token in range(6)], "set long, token long"
    ).union(sets_df)
    assert collect_rows(
        find_similar_sets(tokens_df, 0.7, 6).groupBy("a", "similarity").count()
    ) == [(-1, 0.75, 200_000)]


def test_signature_count_is_bounded_for_large_block_of_varied_names(spark):
    rng = Random(8)
    names = {
        "".join(rng.choices("abcdefg", k=rng.randrange(10, 17))) for _ in range(2000)
    }
    texts_df = make_df(
        spark, [("one", name) for name in names], "block string, text string"
    )
    assert 0 < build_candidate_buckets(texts_df).count() <= 12 * len(names)


@pytest.mark.parametrize("n_families", [3, 80])
def test_recovers_planted_communities_despite_hub_product(spark, n_families):
    rng = np.random.default_rng(6)
    purchases = [
        {-1, *(buyer % n_families * 100 + rng.choice(30, 8)).tolist()}
        for buyer in range(100 * n_families)
    ]
    labels_df = find_communities(
        make_df(
            spark,
            make_membership_rows(purchases + [{9900, 9901}] * 2),
            "left long, right long",
        )
    ).right
    families = defaultdict(set)
    for product, community in collect_rows(
        labels_df.filter("right >= 0").select("right", "community")
    ):
        families[community].add(product // 100)
    assert sorted(map(sorted, families.values())) == [
        [family] for family in (*range(n_families), 99)
    ]


def test_communities_converge_to_local_modularity_optimum(spark):
    # One large block converges immediately and keeps all modularity gains among the sparse purchases small.
    rng = np.random.default_rng(7)
    purchases = [set(range(100, 130))] * 300 + [
        set(rng.choice(16, 3).tolist()) for _ in range(20)
    ]
    communities = find_communities(
        make_df(spark, make_membership_rows(purchases), "left long, right long")
    )
    left = dict(collect_rows(communities.left))
    right = dict(collect_rows(communities.right))

    adjacency = np.array(
        [[product in purchases[buyer] for product in right] for buyer in left]
    )
    weights = adjacency * np.round(16 * adjacency.sum(axis=0) ** 0.25)
    norm_weights = weights / weights.sum()
    modularity_matrix = norm_weights - np.outer(
        norm_weights.sum(axis=1), norm_weights.sum(axis=0)
    )
    labels = np.array(list(left.values()))
    modularity = modularity_matrix[
        labels[:, None] == np.array(list(right.values()))
    ].sum()
    assert communities.modularity == pytest.approx(modularity)
    assert ((np.unique(labels)[:, None] == labels) @ modularity_matrix).max(
        axis=0
    ).sum() - modularity < 1e-6


def test_primary_key_check_distinguishes_null_and_duplicate_keys(spark):
    df = make_df(
        spark,
        [(1, 1), (1, 1), (1, 2), (None, 1), (None, 1), (2, None)],
        "a long, b long",
    )
    assert collect_rows(constraints.check_primary_key(df, ["a", "b"])) == [
        (6, 3, 1, False)
    ]
    with pytest.raises(
        constraints.ConstraintViolation, match=r"table lines .*\(a, b\)"
    ):
        constraints.require_primary_key(df, ["a", "b"], "lines")


def test_line_block_check_flags_exactly_the_null_duplicate_and_orphan_keys(spark):
    valid_rows = [
        (1, line_no) for line_no in (*range(-70, 200), 2**31 - 1, -(2**31))
    ] + [(2, 500)]
    invalid_rows = [
        (3, 63),
        (3, 63),
        (4, -1),
        (4, -1),
        (4, 63),
        (5, None),
        (None, 1),
        (8, 1),
        (9, 500),
    ]
    lines_df = make_df(spark, valid_rows + invalid_rows, "id long, line int")
    invalid_blocks_df = constraints.find_invalid_line_blocks(
        lines_df, spark.range(7), "id", "line"
    )
    assert set(collect_rows(invalid_blocks_df)) == {
        (3, 0),
        (4, -1),
        (5, None),
        (None, 0),
        (8, 0),
        (9, 0),
    }


def test_null_foreign_key_is_not_an_orphan(spark):
    child_df = make_df(spark, [(1,), (None,), (9,)], "id long")
    parent_df = spark.range(2)
    assert collect_rows(constraints.find_orphans(child_df, parent_df, "id")) == [(9,)]
    constraints.require_foreign_key(
        child_df.filter("id IS DISTINCT FROM 9"), parent_df, "id", "child_parent"
    )
    with pytest.raises(constraints.ConstraintViolation, match="child_parent"):
        constraints.require_foreign_key(child_df, parent_df, "id", "child_parent")


@pytest.mark.parametrize(
    "copy", [[(None, "a")] * 2, [("a", "")] * 2, [("a", None)], []]
)
def test_require_same_rows_detects_null_and_duplicate_mismatches(spark, copy):
    source_df = make_df(spark, [("a", None)] * 2, "x string, y string")
    with pytest.raises(constraints.ConstraintViolation):
        constraints.require_same_rows(
            make_df(spark, copy, source_df.schema), source_df, "copy"
        )
