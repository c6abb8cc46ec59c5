"""Test boundary conditions of analytics and history queries on small tables with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import assert_same_rows, write_tables
from tillwise.analytics import queries as analytics
from tillwise.changes import queries as changes


def product(product_id: int, price: str | int) -> tuple:
    return (product_id, None, None, None, None, Decimal(price))


def make_sales_tables(*orders: tuple[int, date, int | None]) -> dict[str, list[tuple]]:
    """Build tables with one approved order per (customer_id, day, amount). A None amount means no order items."""
    return {
        "raw_customer": list(zip({customer_id for customer_id, _, _ in orders})),
        "raw_product": [product(1, 1)],
        "raw_orders": [
            (order_id, customer_id, day, "Approved")
            for order_id, (customer_id, day, _) in enumerate(orders)
        ],
        "raw_order_items": [
            (order_id, 1, 1, amount)
            for order_id, (_, _, amount) in enumerate(orders)
            if amount is not None
        ],
    }


def naive_at_hour(hour: int) -> datetime:
    return datetime(2017, 1, 1, hour)


def utc_at_hour(hour: int) -> datetime:
    return naive_at_hour(hour).replace(tzinfo=timezone.utc)


def test_rfm_ties_get_lower_score(spark, tmp_path):
    first_day = date(2017, 1, 1)
    last_day = date(2017, 1, 11)
    tables = make_sales_tables(
        (1, first_day, None),
        (2, first_day, 10),
        (3, last_day, 10),
        (4, last_day, 4),
        (4, first_day, 7),
        (5, last_day, -1),
    )
    expected = [
        (1, 10, 1, 0, 1, 1, 2),
        (2, 10, 1, 10, 1, 1, 3),
        (3, 0, 1, 10, 3, 1, 3),
        (4, 0, 2, 11, 3, 5, 5),
        (5, 0, 1, -1, 3, 1, 1),
    ]
    assert_same_rows(
        analytics.rfm_scores(spark, write_tables(tmp_path, **tables)), expected
    )


def test_abc_class_ends_when_preceding_cumulative_share_equals_threshold(
    spark, tmp_path
):
    prices = {9: 40, 4: 40, 1: 15, 2: 5, 3: 0}
    tables = make_sales_tables((1, date(2017, 1, 1), None)) | {
        "raw_product": [product(*id_and_price) for id_and_price in prices.items()],
        "raw_order_items": [(0, product_id, product_id, 1) for product_id in prices],
    }
    expected = [
        (4, 40, 1, 0.4, "A"),
        (9, 40, 2, 0.8, "A"),
        (1, 15, 3, 0.95, "B"),
        (2, 5, 4, 1.0, "C"),
    ]
    assert_same_rows(
        analytics.product_abc_classes(spark, write_tables(tmp_path, **tables)), expected
    )


def test_cohort_retention_uses_calendar_months_and_includes_empty_months(
    spark, tmp_path
):
    tables = make_sales_tables(
        (1, date(2016, 12, 31), 1),
        (1, date(2017, 1, 1), 1),
        (2, date(2016, 12, 1), 1),
        (3, date(2017, 2, 28), 1),
    )
    december = date(2016, 12, 1)
    february = date(2017, 2, 1)
    expected = [
        (december, 0, 2, 2, 1.0),
        (december, 1, 2, 1, 0.5),
        (december, 2, 2, 0, 0.0),
        (february, 0, 1, 1, 1.0),
    ]
    assert_same_rows(
        analytics.cohort_retention(spark, write_tables(tmp_path, **tables)), expected
    )


def test_above_mean_count_excludes_valuations_equal_to_mean(spark, tmp_path):
    valuations = [
        ("A", 0),
        ("A", 0),
        ("A", 2),
        ("A", 6),
        ("A", None),
        (None, 7),
        (None, 7),
        ("a", None),
    ]
    customers = [
        (customer_id, *[None] * 5, state, None if value is None else Decimal(value))
        for customer_id, (state, value) in enumerate(valuations)
    ]
    expected = [
        ("A", 5, 4, 2.0, 1.0, 6**0.5, 1),
        (None, 2, 2, 7.0, 7.0, 0.0, 0),
        ("a", 1, 0, None, None, None, 0),
    ]
    folder = write_tables(tmp_path, raw_customer=customers + customers[:1])
    assert_same_rows(analytics.state_valuation_profile(spark, folder), expected)


def test_last_update_per_timestamp_wins_and_as_of_join_includes_version_start(
    spark, tmp_path
):
    updates = [
        (1, 1, "upsert", utc_at_hour(1), "IT", "only the title changes"),
        (3, 1, "upsert", utc_at_hour(2), "Health"),
        (2, 1, "delete", utc_at_hour(2)),
        (4, 1, "delete", utc_at_hour(4)),
        (0, 1, "upsert", utc_at_hour(6), "Health"),
        (5, 2, "delete", utc_at_hour(1)),
    ]
    orders = [
        (hour, 1, None, None, None, utc_at_hour(hour)) for hour in (0, 2, 4, 6)
    ] + [(9, None, None, None, None, utc_at_hour(9))]
    folder = write_tables(
        tmp_path, raw_customer=[(1, "IT")], raw_orders=orders, customer_updates=updates
    )

    periods = [
        (1, "IT", None, naive_at_hour(2)),
        (2, "Health", naive_at_hour(2), naive_at_hour(4)),
        (3, "Health", naive_at_hour(6), None),
    ]
    expected_versions = [
        (1, version, industry, None, None, valid_from, valid_to)
        for version, industry, valid_from, valid_to in periods
    ]
    assert_same_rows(changes.customer_history(spark, folder), expected_versions)
    expected_profiles = [
        (0, True, "IT"),
        (2, True, "Health"),
        (4, False, None),
        (6, True, "Health"),
        (9, False, None),
    ]
    assert_same_rows(
        changes.order_profile_as_of(spark, folder).drop("customer_id", "segment"),
        expected_profiles,
    )


def test_revenue_bridge_separates_reactivation_from_expansion_and_includes_empty_months(
    spark, tmp_path
):
    january, february, march, april = (date(2017, month, 1) for month in range(1, 5))
    tables = make_sales_tables(
        *[(1, january, 10), (1, february, 15), (1, april, 2)],
        *[(2, january, 8), (2, february, None), (3, january, 4), (4, february, 1)],
    )
    expected = [
        (january, 22, 22, 0, 0, 0, 0),
        (february, 16, 1, 0, 5, -8, -4),
        (march, 0, 0, 0, 0, 0, -16),
        (april, 2, 0, 2, 0, 0, 0),
    ]
    assert_same_rows(
        analytics.revenue_bridge(spark, write_tables(tmp_path, **tables)), expected
    )


def test_unusual_days_need_eight_weeks_of_history_and_must_exceed_threshold(
    spark, tmp_path
):
    start = date(2017, 1, 1)
    orders_by_day = {0: 1, 55: 9, 56: 5, 57: 4}
    tables = make_sales_tables(
        *(
            (1, start + timedelta(day), None)
            for day, n in orders_by_day.items()
            for _ in range(n)
        )
    )
    expected = [(None, start + timedelta(56), 5, 0.0, 5.0)]
    assert_same_rows(
        analytics.unusual_order_days(spark, write_tables(tmp_path, **tables)), expected
    )


def test_quantiles_preserve_decimal_precision_for_large_order_values(spark, tmp_path):
    tables = make_sales_tables((1, date(2017, 1, 1), 100_001)) | {
        "raw_product": [product(1, "9999999999.99")]
    }
    quantiles_df = analytics.approx_order_value_quantiles(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        quantiles_df,
        [
            (None, pct, 1, Decimal("1000009999998999.99"))
            for pct in (25, 50, 75, 90, 99)
        ],
    )
