"""Test that iterative graph jobs shuffle edges once and return the same results regardless of partitioning."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import compute_pagerank
from tests.support import assert_same_rows, make_df, get_physical_plan
from tests.usage import measure_shuffle_metrics
from tillwise.operators import adjacency
from tillwise.operators.centrality import SharedGroupNetwork, page_rank
from tillwise.operators.communities import find_communities
from tillwise.operators.groups import Groups


def make_memberships_df(spark: SparkSession, member_sets: list[set[int]]) -> DataFrame:
    rows = [
        (group_id, member)
        for group_id, members in enumerate(member_sets)
        for member in members
    ]
    return make_df(spark, rows, "group long, member long")


def test_pagerank_iteration_does_not_shuffle_edges(spark_at_scale, monkeypatch):
    monkeypatch.setattr(adjacency, "MIN_EDGES_PER_PART", 1000)
    rng = Random(22)
    baskets = [{-1, *rng.sample(range(100), 3)} for _ in range(800)]
    groups = Groups(make_memberships_df(spark_at_scale, baskets))
    network = SharedGroupNetwork(groups)
    inflows_df = network.spread(
        spark_at_scale.range(-1, 100).selectExpr("id AS member", "1D AS amount")
    )
    metrics = measure_shuffle_metrics(spark_at_scale, lambda: inflows_df)
    assert sum(inflow for _, inflow in metrics.rows) == 12 * len(baskets)
    assert metrics.shuffled_rows < 200
    assert "hashpartitioning(part#" not in get_physical_plan(inflows_df)
    network.release()

    expected = compute_pagerank(baskets)
    assert {
        member: (n, pytest.approx(score, rel=1e-3))
        for member, n, score in page_rank(groups).collect()
    } == expected


def test_community_detection_converges_without_reshuffling_edges(
    spark, spark_at_scale, monkeypatch
):
    rng = Random(23)
    purchases = [
        {-1, *(buyer % 3 * 100 + offset for offset in rng.sample(range(60), 50))}
        for buyer in range(150)
    ]
    purchases += [{-1}] * 200
    n_edges = sum(map(len, purchases))
    single_partition_df = find_communities(
        make_memberships_df(spark, purchases).toDF("left", "right")
    ).right
    monkeypatch.setattr(adjacency, "MIN_EDGES_PER_PART", n_edges // 3)
    edges_df = make_memberships_df(spark_at_scale, purchases).toDF("left", "right")
    metrics = measure_shuffle_metrics(
        spark_at_scale, lambda: find_communities(edges_df).right
    )
    assert_same_rows(metrics.rows, single_partition_df)
    assert metrics.shuffled_rows < 3 * n_edges
