"""Test approximate queries against their error bounds and basket analysis against brute-force results."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.brute_force import find_frequent_itemsets, compute_pagerank
from tests.support import assert_same_rows, read_tables, collect_rows, fetch_sql_rows
from tillwise.analytics import queries as analytics
from tillwise.quality import queries as quality
from tillwise.quality.profiles import PROFILED_KEYS
from tillwise.schemas import TABLES


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_baskets(folder: str) -> list[set[int]]:
    sql = "SELECT list(product_id) FROM clean_lines WHERE status = 'Approved' GROUP BY order_id"
    return [set(products) for (products,) in fetch_sql_rows(folder, sql)]


def test_approx_column_cardinality_is_within_five_percent(spark, folder):
    tables = read_tables(folder)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_column_cardinality(spark, folder))
    }
    for table in TABLES:
        for name, column in zip(table.schema.names, zip(*tables[table.raw_name])):
            values = [value for value in column if value is not None]
            assert estimates.pop((table.raw_name, name)) == (
                len(values),
                pytest.approx(len(set(values)), rel=0.05),
            )
    assert not estimates


def test_approx_heavy_keys_match_exact_counts_at_one_percent_threshold(spark, folder):
    tables, expected = read_tables(folder), []
    for table, key in PROFILED_KEYS.items():
        counts = Counter(
            row[table.schema.names.index(key)] for row in tables[table.raw_name]
        )
        del counts[None]
        expected += [
            (table.raw_name, value, n)
            for value, n in counts.items()
            if 100 * n >= counts.total()
        ]
    assert_same_rows(quality.approx_heavy_keys(spark, folder), expected)


def test_approx_brand_buyers_is_within_five_percent(spark, folder):
    exact_counts = fetch_sql_rows(
        folder,
        """SELECT brand, coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM clean_lines)
        WHERE status = 'Approved' AND month IS NOT NULL AND brand IS NOT NULL GROUP BY brand, ROLLUP (month)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(analytics.approx_brand_buyers(spark, folder))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=1
    )


def test_order_value_quantiles_are_observed_values_within_rank_error_bound(
    spark, folder
):
    sql = """SELECT industry, list(value) FROM (
        SELECT industry, coalesce(sum(line_revenue), 0) AS value FROM clean_lines
        WHERE status = 'Approved' GROUP BY industry, order_id) GROUP BY industry"""
    order_values = dict(fetch_sql_rows(folder, sql))
    quantiles = collect_rows(analytics.approx_order_value_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(order_values)
    for industry, pct, n_orders, estimate in quantiles:
        assert n_orders == len(order_values[industry])
        assert estimate in order_values[industry]
        assert (
            sum(value < estimate for value in order_values[industry])
            <= (pct + 0.5) / 100 * n_orders
        )
        assert (
            sum(value <= estimate for value in order_values[industry])
            >= (pct - 0.5) / 100 * n_orders
        )


def test_frequent_product_sets_match_brute_force(spark, folder):
    baskets = read_baskets(folder)
    itemsets = find_frequent_itemsets(baskets, max(math.ceil(len(baskets) / 1000), 5))
    expected = [
        (products, len(products), n, n / len(baskets))
        for products, n in itemsets.items()
    ]
    assert_same_rows(analytics.frequent_product_sets(spark, folder), expected)


def test_copurchase_rank_matches_reference_pagerank(spark_at_scale, folder):
    expected = {
        product: (n_neighbours, pytest.approx(score, rel=1e-3))
        for product, (n_neighbours, score) in compute_pagerank(
            read_baskets(folder)
        ).items()
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(analytics.copurchase_rank(spark_at_scale, folder))
    } == expected
