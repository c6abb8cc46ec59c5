"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwise import Shop
from tillwise.analytics.sales import revenue_rollup
from tillwise.operators.constraints import find_invalid_line_blocks
from tillwise.plans.monthly_load import in_months
from tillwise.reports import brands, customers, orders
from tillwise.schemas import ITEM_PRODUCT, ORDER_CUSTOMER, ORDER_ITEMS, ORDERS


@pytest.fixture(scope="module")
def shop(spark_at_scale, medium_dir) -> Shop:
    return Shop.open(spark_at_scale, medium_dir)


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the key columns of each hash-partitioned shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(shop):
    plan = get_physical_plan(customers.offline_car_owners(shop))
    assert (
        "ReadSchema: struct<customer_id:bigint,order_date:date,is_online:boolean>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(is_online,true\)", plan)


def test_products_are_partially_deduplicated_before_shuffle(shop):
    pre_shuffle_plan = get_physical_plan(shop.products("brand")).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_hot_product_key_uses_salted_join(shop):
    assert 0 in shop.hot_keys(ITEM_PRODUCT).lanes
    assert ["product_id", "_lane"] in get_shuffle_keys(
        get_physical_plan(customers.high_value_customers(shop))
    )


def test_deduplicating_items_and_orders_adds_no_shuffle(shop):
    for report in (brands.high_cost_brands, customers.high_value_customers):
        assert not [
            keys
            for keys in get_shuffle_keys(get_physical_plan(report(shop)))
            if keys[0] == "order_id" and len(keys) > 1
        ]


def test_rollup_joins_products_once_and_expands_only_aggregates(shop):
    plan = get_physical_plan(revenue_rollup(shop))
    assert get_shuffle_keys(plan).count(["product_id", "_lane"]) == 2
    assert not [
        keys
        for keys in get_shuffle_keys(plan)
        if "order_id" in keys and keys != ["order_id"]
    ]
    assert "order_id" not in plan.split("Expand")[0]


def test_order_deduplication_reuses_item_join_shuffle(shop):
    for report_df in (
        customers.above_average_buyers(shop, ["Arvo"]),
        customers.top_product_buyers(shop),
    ):
        assert ["order_id", "customer_id"] not in get_shuffle_keys(
            get_physical_plan(report_df)
        )


def test_item_primary_and_foreign_keys_are_checked_in_one_shuffle(shop):
    invalid_blocks_df = find_invalid_line_blocks(
        shop.stored(ORDER_ITEMS), shop.stored(ORDERS), *ORDER_ITEMS.key
    )
    assert get_shuffle_keys(get_physical_plan(invalid_blocks_df)) == [
        ["order_id", "block"]
    ]


def test_month_filter_is_pushed_down_to_scan(shop):
    plan = get_physical_plan(
        shop.stored(ORDERS).filter(in_months(["undated", "2017-02-01"]))
    )
    assert re.search(
        r"PushedFilters: \[Or\(IsNull\(order_date\),And\(GreaterThanOrEqual\(order_date,2017-02-01",
        plan,
    )


def test_heavily_duplicated_orders_are_combined_before_shuffle(spark_at_scale, odd_dir):
    plan = get_physical_plan(
        orders.daily_online_orders(Shop.open(spark_at_scale, odd_dir))
    )
    assert ["order_id", "customer_id", "order_date"] in get_shuffle_keys(plan)


def test_only_top_n_results_are_broadcast_when_tables_exceed_threshold(shop):
    assert "Broadcast" not in get_physical_plan(brands.exclusive_brands(shop))
    for report in (customers.above_average_buyers, customers.top_product_buyers):
        _, broadcast_plan = get_physical_plan(report(shop)).split("BroadcastExchange")
        assert (
            re.search("TakeOrderedAndProject|Exchange|Join|Scan", broadcast_plan)[0]
            == "TakeOrderedAndProject"
        )


def test_small_tables_are_not_scanned_for_hot_keys(spark, odd_dir):
    small_shop = Shop.open(spark, odd_dir)
    assert small_shop.stored(ORDERS).filter(F.col("customer_id") == 1).count() > 300
    assert not small_shop.hot_keys(ORDER_CUSTOMER)
