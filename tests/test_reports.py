"""Test the standard reports on a seven-customer dataset designed to expose likely misreadings of the requirements."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_rows, write_tables
from tillwise import Shop
from tillwise.functions.dates import completed_years
from tillwise.reports import brands, customers, orders

CUSTOMERS = [
    (1, "IT", "Senior Analyst", date(1980, 1, 1), "Premium", True, "A", Decimal(10)),
    (2, "IT", "Senior Engineer", date(1980, 1, 2), "Premium", True, "A", Decimal(8)),
    (
        3,
        "Financial Services",
        "Lead Engineer",
        date(2000, 2, 29),
        "Mass Customer",
        True,
        "B",
        Decimal(9),
    ),
    (
        4,
        "Financial Services",
        "Team Lead",
        date(1970, 6, 15),
        "Mass Customer",
        True,
        "B",
        Decimal(5),
    ),
    (5, "Health", None, date(1990, 3, 3), "Premium", True, "B", Decimal(7)),
    (6, "IT", "Senior Analyst", None, "Premium", True, "A", Decimal(0)),
    (7, "Other", "Senior Analyst", date(1985, 5, 5), "Premium", False, "C", Decimal(1)),
]
PRODUCTS = [
    (1, "Y", "Standard", None, None, Decimal(100), Decimal(50)),
    (1, "X", "Road", None, None, Decimal(300), Decimal(200)),
    (2, "X", "Road", None, None, Decimal(200), Decimal(160)),
    (3, "Y", "Road", None, None, Decimal(200), Decimal(100)),
    (4, "Z", "Standard", None, None, Decimal(50), None),
]
ORDERS = [
    (10, 1, date(2017, 1, 1), "Approved", True),
    (11, 1, date(2017, 1, 1), "Approved", True),
    (12, 2, date(2016, 12, 31), "Approved", True),
    (13, 3, date(2017, 6, 1), "Cancelled", True),
    (14, 5, date(2017, 6, 30), "Approved", None),
    (15, 5, date(2017, 6, 30), "Approved", False),
    (16, 999, date(2017, 12, 31), "Approved", True),
    (17, 2, date(2017, 3, 1), "Cancelled", False),
]
# Maps each order ID to its line items as (product_id, quantity).
LINES = {
    10: [(1, 1)],
    11: [(1, 1), (2, 1)],
    12: [(1, 1), (2, 1), (3, 1)],
    13: [(4, 2), (1, 1), (4, 1)],
    14: [(3, 1)],
    15: [(3, 2)],
    16: [(4, 9)],
    17: [(3, 1)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    items = [
        (order_id, item_no, *line)
        for order_id, lines in LINES.items()
        for item_no, line in enumerate(lines, 1)
    ]
    tables = {
        "raw_customer": CUSTOMERS,
        "raw_product": PRODUCTS,
        "raw_orders": ORDERS,
        "raw_order_items": items,
    }
    return Shop.open(spark, write_tables(tmp_path_factory.mktemp("seven"), **tables))


def ids(df) -> list[int]:
    return sorted(row.customer_id for row in df.collect())


def test_min_units_applies_per_brand_or_per_product(shop):
    assert collect_rows(brands.high_cost_brands(shop, min_cost=150, min_units=4)) == [
        ("X", 6)
    ]
    assert collect_rows(brands.high_cost_products(shop, min_cost=150, min_units=4)) == [
        (1, "X", 4)
    ]


def test_order_filter_restricts_counted_sales(shop):
    approved_df = brands.high_cost_brands(
        shop, 150, 4, order_filter=F.col("status") == "Approved"
    )
    assert collect_rows(approved_df) == [("X", 5)]


def test_daily_report_excludes_cancelled_unflagged_and_orphan_orders(shop):
    assert_same_rows(
        orders.daily_online_orders(shop),
        [(date(2016, 12, 31), 1, 1), (date(2017, 1, 1), 2, 1)],
    )


@pytest.mark.parametrize(
    ("as_of", "min_age", "ages"),
    [
        (date(2017, 1, 1), None, {1: 37, 2: 36, 3: 16, 6: None}),
        (date(2017, 2, 28), None, {1: 37, 2: 37, 3: 16, 6: None}),
        ("2017-03-01", 17, {1: 37, 2: 37, 3: 17}),
    ],
)
def test_age_counts_completed_years(shop, as_of, min_age, ages):
    result_df = customers.customers_by_role(shop, as_of=as_of, min_age=min_age)
    assert {row.customer_id: row.age for row in result_df.collect()} == ages


def test_completed_years_matches_reference_implementation(spark):
    def count_full_years(start: date, end: date) -> int:
        if end < start:
            return -count_full_years(end, start)
        return end.year - start.year - ((end.month, end.day) < (start.month, start.day))

    month_starts = [
        date(year, month, 1) for year in (1900, 2000, 2001) for month in (1, 3)
    ]
    dates = [
        month_start - timedelta(offset)
        for month_start in month_starts
        for offset in range(3)
    ]
    df = make_df(
        spark,
        [(start, end) for start in dates for end in dates],
        "start date, end date",
    )
    for start, end, years in collect_rows(
        df.withColumn("years", completed_years(F.col("start"), F.col("end")))
    ):
        assert years == count_full_years(start, end)


def test_exclusive_brands_are_a_set_difference(shop):
    assert collect_rows(brands.exclusive_brands(shop)) == [("Z",)]
    assert collect_rows(
        brands.exclusive_brands(shop, "Financial Services", "Health")
    ) == [("X",), ("Z",)]
    assert collect_rows(brands.exclusive_brands(shop, "IT", "IT")) == []


def test_exclusive_brands_are_sorted(spark, medium_dir):
    names = [
        row.brand
        for row in brands.exclusive_brands(Shop.open(spark, medium_dir)).collect()
    ]
    assert len(names) > 2
    assert names == sorted(names, key=lambda name: (name is None, name))


def test_state_mean_includes_customers_excluded_from_result(shop):
    # Customer 2 exceeds the state mean only because customer 6 (no orders) lowers it. Customer 5 equals their state mean.
    assert ids(customers.above_average_buyers(shop, brands=["X", "Y"])) == [1, 2, 3]
    assert ids(
        customers.above_average_buyers(shop, active=F.col("dob") > date(1980, 1, 1))
    ) == [2, 3]
    assert ids(customers.above_average_buyers(shop, n_brands=1, top=1)) == [1]


def test_car_owners_without_any_order_count_as_offline(shop):
    assert ids(customers.offline_car_owners(shop)) == [2, 5, 6]


def test_rolling_year_ends_at_latest_non_orphan_order(shop):
    assert ids(customers.offline_car_owners(shop, year=None)) == [5, 6]


@pytest.mark.parametrize(
    ("parameters", "buyers"),
    [
        ({}, [1]),
        ({"exact": False}, [1, 2]),
        ({"k": 2}, [1, 2]),
        ({"k": 2, "rank_by": "units"}, [2]),
    ],
)
def test_top_product_buyers_count_distinct_products(shop, parameters, buyers):
    assert ids(customers.top_product_buyers(shop, **parameters)) == buyers


def test_high_value_customers_count_offline_but_not_cancelled_orders(shop):
    assert_same_rows(
        customers.high_value_customers(shop, min_orders=2, min_revenue=500),
        [(1, "IT", 2, 800), (5, "Health", 2, 600)],
    )
    at_cost_df = customers.high_value_customers(
        shop, min_orders=2, min_revenue=300, price="standard_cost"
    )
    assert collect_rows(at_cost_df) == [(1, "IT", 2, 560)]
