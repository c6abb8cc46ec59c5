"""Incremental refresh of the stored daily online orders report, recomputing only affected dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.changes.feed import apply_changes, is_delete, latest_changes
from tillwise.functions.sales import is_approved_online, is_dated
from tillwise.reports.orders import count_per_day, daily_online_orders
from tillwise.schemas import ORDER_CUSTOMER, ORDER_UPDATES, ORDERS
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize
from tillwise.sources.store import TableStore

REPORT_TABLE = "daily_online_orders"
BASELINE_TABLE = "daily_online_orders_as_recorded"


def publish_baseline_report(store: TableStore, shop: Shop) -> DataFrame:
    """Return the baseline report for the orders before any updates, publishing it if it does not exist."""
    if BASELINE_TABLE not in store:
        baseline = store.stage(BASELINE_TABLE, daily_online_orders(shop, is_dated()))
        store.commit(
            baseline, store.stage(REPORT_TABLE, baseline.rows), last_update_id=None
        )
    return store.read(BASELINE_TABLE)


def refresh_report(store: TableStore, shop: Shop, updates: DataFrame) -> DataFrame:
    """Recompute the dates affected by new updates, delete those left without orders, and return the report.

    `updates` is the full change feed to date. Update ids increase in arrival order, so the maximum
    id from the last refresh, saved in the store, is the high-water mark that identifies new updates.
    """
    last_update_id = store.notes.get("last_update_id")
    max_update_id = updates.agg(F.max("update_id")).first()[0]
    if max_update_id == last_update_id:
        return store.read(REPORT_TABLE)

    is_processed = (
        F.lit(False) if last_update_id is None else F.col("update_id") <= last_update_id
    )
    affected_dates = materialize(
        _get_affected_dates(
            shop, updates.filter(is_processed), updates.filter(~is_processed)
        )
    )
    orders = apply_changes(
        shop.unique(ORDERS, *ORDER_UPDATES.values), updates, ORDER_UPDATES
    )
    # Distinct dates are few enough to broadcast. Catalyst pushes this semi-join down to the scan,
    # so unaffected dates are not shuffled.
    affected_orders = orders.filter(is_approved_online()).join(
        F.broadcast(affected_dates), "order_date", "left_semi"
    )
    daily_counts = count_per_day(shop.attach(affected_orders, ORDER_CUSTOMER))
    changes = affected_dates.join(daily_counts, "order_date", "left").withColumn(
        "is_empty", F.isnull("n_orders")
    )
    store.commit(
        store.stage_upsert(REPORT_TABLE, changes, ["order_date"], deleted="is_empty"),
        last_update_id=max_update_id,
    )
    store.compact()
    return store.read(REPORT_TABLE)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the previous order count and current counts for each date in either report; missing counts are 0."""
    previous_counts = before.select(
        "order_date", F.col("n_orders").alias("n_orders_before")
    )
    return previous_counts.join(after, "order_date", "full").fillna(0)


def _get_affected_dates(
    shop: Shop, processed_updates: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Return the distinct old and new order dates of the orders in `new_updates`."""
    previous_orders = apply_changes(
        shop.unique(ORDERS, "order_date"), processed_updates, ORDER_UPDATES
    )
    old_versions = previous_orders.join(
        new_updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    new_versions = latest_changes(new_updates, ORDER_UPDATES, ["order_date"]).filter(
        ~is_delete()
    )
    return (
        old_versions.select("order_date")
        .union(new_versions.select("order_date"))
        .filter(is_dated())
        .distinct()
    )
