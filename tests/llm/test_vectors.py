"""Test that both vector joins match a brute-force comparison and prune work where possible."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_corpus import run_corpus_sql, table, write_corpus
from tests.support import assert_same_rows, make_df, collect_rows
from tillwise.llm import nearest, queries, statements
from tillwise.llm.embedding_duplicates import (
    find_candidate_block_pairs,
    cluster_embeddings,
)
from tillwise.llm.grid_join import Block, IntervalJoin
from tillwise.llm.nearest import quantise, top_inner_products

INVALID_VECTORS = [
    None,
    [1.0, None, 0, 0, 0, 0],
    [math.nan] * 6,
    [math.inf, 0, 0, 0, 0, 0],
]


@pytest.fixture(scope="module")
def embedding_rows() -> list[tuple]:
    """Generate clusters of varying spread and norm, a chain around a circle, and zero and invalid vectors.

    A third of the vectors are exact duplicates.
    """
    rng = np.random.default_rng(15)
    clusters = [
        rng.normal(size=6) + rng.normal(0, stddev, (40, 6))
        for stddev in (0.01, 0.1, 0.4, 1, 3)
    ]
    chain = [
        [0, 0, 0, 0, math.cos(angle), math.sin(angle)] for angle in np.arange(0, 6, 0.4)
    ]
    vectors = [
        *np.concatenate(clusters).tolist(),
        *[[1, -2, 0, 0, 0, 0]] * 110,
        *chain,
        *[[0] * 6] * 2,
        *INVALID_VECTORS,
    ]
    return list(zip((rng.permutation(len(vectors)) * 10 - 500).tolist(), vectors))


@pytest.fixture(scope="module")
def vector_dir(tmp_path_factory, embedding_rows) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("vectors"),
        embeddings=[*embedding_rows, (5000, [0] * 6), (5050, None)],
    )


def test_embedding_duplicates_match_reference_sql(spark, vector_dir):
    expected = run_corpus_sql(vector_dir, statements.COSINE_COMPONENTS_SQL)
    assert_same_rows(queries.embedding_duplicates(spark, vector_dir), expected)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100


def test_small_blocks_and_edge_case_rows_do_not_change_links(
    spark_at_scale, vector_dir, embedding_rows
):
    higher_dim_vector = [0] * 6 + [1e30]
    extra_rows = [
        (5000, []),
        (5050, None),
        (None, higher_dim_vector),
        (6000, higher_dim_vector),
        (6000, higher_dim_vector),
        (6001, [0] * 6 + [1e-30]),
    ]
    embeddings_df = spark_at_scale.createDataFrame(
        table("embeddings", embedding_rows + extra_rows)
    )
    expected = run_corpus_sql(vector_dir, statements.COSINE_COMPONENTS_SQL)
    expected += [
        (None, 0, None, True),
        *[(6000, 2, 6000, True)] * 2,
        (6001, 2, 6000, False),
    ]
    assert_same_rows(
        cluster_embeddings(embeddings_df, n_axes=3, block_rows=9), expected
    )


def test_only_adjacent_collinear_blocks_are_candidate_pairs(spark):
    rows = [(block, [float(block), 0.0], [block + 0.7, 0.0]) for block in range(40)]
    pairs_df = find_candidate_block_pairs(
        make_df(spark, rows, "block long, low array<double>, high array<double>"),
        40,
        epsilon=0.45,
    )
    assert_same_rows(
        pairs_df,
        [
            (left, right)
            for left in range(40)
            for right in (left, left + 1)
            if right < 40
        ],
    )


def test_interval_join_skips_comparisons_for_distant_or_fully_linked_intervals():
    angles = np.sort(
        np.concatenate([np.linspace(0, 3, 2500), np.linspace(4, 4.01, 2500)])
    )
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    interval_join = IntervalJoin(
        [Block(np.arange(5000), np.ones(5000, int), unit_vectors, unit_vectors)],
        min_cosine=0.9,
    )
    assert np.array_equal(
        interval_join.n_links, (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    )
    assert interval_join.lowest_linked_ids().tolist() == [0] * 2500 + [2500] * 2500
    assert interval_join.n_compared < 5000**2 / 10


@pytest.mark.parametrize("tables", ["vector_dir", "medium_dir"])
def test_nearest_embeddings_match_reference_sql(request, spark_at_scale, tables):
    folder = request.getfixturevalue(tables)
    expected = run_corpus_sql(folder, statements.TOP_INNER_PRODUCTS_SQL)
    assert expected
    assert_same_rows(queries.nearest_embeddings(spark_at_scale, folder), expected)


def test_clustered_vectors_are_routed_only_to_relevant_groups(
    spark_at_scale, monkeypatch
):
    rng = np.random.default_rng(16)
    vectors = np.repeat(
        1000 * np.eye(8, dtype=int), [400, *[100] * 7], axis=0
    ) + rng.integers(-3, 4, (1100, 8))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3].tolist()
    expected = [
        (q, rank, c, int(scores[q, c]))
        for q in range(0, 1100, 5)
        for rank, c in enumerate(top_k_ids[q], 1)
    ]

    route_plans, plan_routes = [], nearest.plan_routes
    monkeypatch.setattr(
        nearest,
        "plan_routes",
        lambda *args: route_plans.append(plan_routes(*args)) or route_plans[0],
    )
    vectors_df = make_df(
        spark_at_scale, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    assert_same_rows(
        top_inner_products(vectors_df, F.col("vec_id") % 5 == 0, k=3, group_size=8),
        expected,
    )
    assert (route_plans[0].min_radii > 0.5).mean() > 0.6
    assert route_plans[0].n_groups.max() > 1


def test_scores_are_exact_for_large_values_mixed_dimensions_and_duplicates(spark):
    rows = [
        (0, [2.0**30 + 1, 1]),
        (0, [2.0**30 + 1, 1]),
        (1, [2.0**30 + 1]),
        (2, []),
        (None, [1.0]),
    ]
    rows += [(3, [0.0, 0.0, 1e300])]
    vectors_df = make_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).withColumn("vector", quantise("embedding", 1))
    actual = collect_rows(top_inner_products(vectors_df, F.col("vec_id") == 0, k=5))
    expected = [
        (0, 1, 0, (2**30 + 1) ** 2 + 1),
        (0, 2, 1, (2**30 + 1) ** 2),
        (0, 3, 2, 0),
        (0, 4, 3, 0),
    ]
    assert_same_rows(actual, expected * 2)


def test_large_norm_vectors_work_as_queries_and_candidates(spark_at_scale):
    large_value = 2**55 + 1
    rows = [
        (0, [3, 1]),
        (1, [-300, 2]),
        (2, [large_value, 1]),
        (3, [1, -large_value]),
        (4, [1, 1]),
    ]
    vectors_df = make_df(spark_at_scale, rows, "vec_id long, vector array<long>")
    # The inner product of vectors 1 and 2 is below the int64 minimum, which is harmless as it is not in the top k.
    expected = [
        (0, 1, 2, 3 * large_value + 1),
        (0, 2, 4, 4),
        (1, 1, 4, -298),
        (1, 2, 0, -898),
    ]
    expected += [(2, 1, 0, 3 * large_value + 1), (2, 2, 4, large_value + 1)]
    assert (
        sorted(collect_rows(top_inner_products(vectors_df, F.col("vec_id") < 3, k=2)))
        == expected
    )


@pytest.mark.parametrize("components", [(1e10, 1e10), (1e300, 1.0), (-1e300, -1.0)])
def test_top_score_overflowing_int64_raises(spark, components):
    embeddings_df = make_df(
        spark,
        enumerate([x] for x in components),
        "vec_id long, embedding array<double>",
    )
    with pytest.raises(Exception, match="query 0 and vector 1 exceeds 64 bits"):
        top_inner_products(
            embeddings_df.withColumn("vector", quantise("embedding", 1)),
            F.col("vec_id") == 0,
            k=5,
        ).collect()
