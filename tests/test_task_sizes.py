"""Test that task sizes stay bounded on large tables, even when the session has few shuffle partitions."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_same_rows,
    create_large_table_session,
    get_physical_plan,
    run_sql,
    write_tables,
)
from tests.usage import measure_shuffle_metrics
from tillwise import Shop
from tillwise.catalog import all_queries
from tillwise.definitions import load_sql_definitions
from tillwise.models.tastes import recommend_products
from tillwise.operators import partitions

N_ITEMS = 12_000
N_KEYS = 12_000
QUERIES = [
    "stratified_customer_sample",
    "unsold_products",
    "approx_brand_buyers",
    "high_cost_products",
    "product_abc_classes",
    "high_cost_brands",
    "bestseller_reach",
    "duplicate_product_impact",
    "erase_closed_customers",
    "bought_together",
    "frequent_product_sets",
    "dangling_references",
    "repeated_keys",
    "remove_orphan_orders",
]
WIDE_QUERIES = [
    "unsold_products",
    "approx_brand_buyers",
    "high_cost_products",
    "product_abc_classes",
    "high_cost_brands",
    "bestseller_reach",
    "duplicate_product_impact",
    "erase_closed_customers",
    "repeated_keys",
    "remove_orphan_orders",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    # Synthetic dataset with a few duplicates and orphan references to one missing customer, order and product.
    rng = Random(21)
    order_date = date(2017, 3, 1)
    ts = datetime(2017, 3, 1)
    items = [(n // 3, n % 3, rng.randrange(61), 2, ts) for n in range(N_ITEMS)]
    return write_tables(
        tmp_path_factory.mktemp("even"),
        raw_customer=[(n, "IT") for n in range(200)],
        raw_product=[
            (n, "Arvo", "Road", "", "", Decimal(2000 + n), Decimal(1600))
            for n in range(60)
        ],
        raw_orders=[
            (n, n % 201, order_date, "Approved", True, ts)
            for n in range(1, N_ITEMS // 3)
        ],
        raw_order_items=items + items[:20],
        customer_updates=[(1, 7, "delete", ts)],
        order_updates=[(1, 9, "delete", ts)],
    )


@pytest.fixture(scope="module")
def wide_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    # Synthetic dataset in which each customer orders a unique product and a best seller. Most accounts are then closed.
    ts, ids = datetime(2017, 3, 1), range(N_KEYS)
    products = [
        (n, f"brand {n % 7}", "Road", "", "", Decimal(2000 + n), Decimal(1600))
        for n in ids
    ]
    conflicting_products = [
        (n, "Arvo", "Road", "", "", Decimal(2010), Decimal(1600)) for n in range(20)
    ]
    orders = [
        (n, n, date(2016 + n % 2, 3, 1), "Approved", True, ts)
        for n in range(N_KEYS + 3)
    ]
    items = [
        (n, line, product, 2, ts)
        for n in range(N_KEYS + 5)
        for line, product in enumerate([n, n % 3])
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        raw_customer=[(n, "IT") for n in ids],
        raw_product=products + conflicting_products + products[:1] * 1000,
        raw_orders=orders,
        raw_order_items=items + items[:20],
        customer_updates=[(n, n, "delete", ts) for n in ids if n % 3],
    )


@pytest.fixture
def one_partition(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    monkeypatch.setattr(partitions, "BYTES_PER_TASK", 8 << 10)
    session = create_large_table_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.mark.parametrize("name", QUERIES)
def test_largest_task_processes_under_half_of_items(one_partition, folder, name):
    metrics = measure_shuffle_metrics(
        one_partition, lambda: all_queries()[name](one_partition, folder)
    )
    assert 0 < metrics.largest_task < N_ITEMS / 2
    if name in load_sql_definitions():
        assert_same_rows(
            metrics.rows,
            [
                tuple(map(hashable, row))
                for row in run_sql(folder, load_sql_definitions()[name])[1]
            ],
        )


@pytest.mark.parametrize("name", WIDE_QUERIES)
def test_largest_task_processes_under_half_of_products_or_customers(
    one_partition, wide_folder, name
):
    metrics = measure_shuffle_metrics(
        one_partition, lambda: all_queries()[name](one_partition, wide_folder)
    )
    assert 0 < metrics.largest_task < N_KEYS / 2
    if name in load_sql_definitions():
        assert_same_rows(
            metrics.rows, run_sql(wide_folder, load_sql_definitions()[name])[1]
        )


def test_keys_near_target_task_size_do_not_cause_skew(
    one_partition, tmp_path, monkeypatch
):
    # Synthetic dataset with 40 products, each with an item count of 80% of the target rows per task.
    n_tasks = 32
    rows_per_task = 2000
    ts = datetime(2017, 3, 1)
    n_items = n_tasks * rows_per_task
    data_dir = write_tables(
        tmp_path,
        raw_customer=[(n, "IT") for n in range(200)],
        raw_product=[(n, "Arvo") for n in range(40)],
        raw_orders=[
            (n, n % 200, ts.date(), "Approved", True, ts) for n in range(n_items // 8)
        ],
        raw_order_items=[(n // 8, n % 8, n % 40, 1, ts) for n in range(n_items)],
    )
    stored_bytes = (tmp_path / "raw_order_items.parquet").stat().st_size
    monkeypatch.setattr(partitions, "BYTES_PER_TASK", stored_bytes // n_tasks + 1)
    metrics = measure_shuffle_metrics(
        one_partition,
        lambda: all_queries()["approx_brand_buyers"](one_partition, data_dir),
    )
    assert 0 < metrics.largest_task < 2 * rows_per_task
    assert_same_rows(
        metrics.rows, [("Arvo", period, n_items, 200) for period in ("2017-03", "all")]
    )


def test_large_product_table_is_repartitioned_when_joined_with_few_items(
    one_partition, tmp_path
):
    # Synthetic dataset with sales for only three products and a heavily duplicated catch-all product ID.
    ts = datetime(2017, 3, 1)
    products = [
        (n, f"brand {n % 7}", "Road", "", "", Decimal(2000 + n), Decimal(1600))
        for n in range(N_KEYS)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customer=[(1, "IT")],
        raw_product=products + products[:1] * 1000,
        raw_orders=[(1, 1, ts.date(), "Approved", True, ts)],
        raw_order_items=[
            (1, line, product, 60, ts) for line, product in enumerate([1, 2, 8])
        ],
    )
    metrics = measure_shuffle_metrics(
        one_partition,
        lambda: all_queries()["high_cost_brands"](one_partition, data_dir),
    )
    assert 0 < metrics.largest_task < N_KEYS / 2
    assert metrics.rows == [("brand 1", 120)]


def test_recommendation_shuffle_is_sized_by_purchase_volume(one_partition, folder):
    result_df = recommend_products(Shop.open(one_partition, folder))
    assert re.search(
        r"hashpartitioning\(left#\w+, right#\w+, \d+\), REPARTITION_BY_NUM",
        get_physical_plan(result_df),
    )
    assert result_df.count() == 200 * 10


def hashable(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value
