"""Change-feed jobs over the tables in `data_dir`. Jobs that publish a table write it to `output_dir`."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.changes import history, refresh
from tillwise.reports.customers import REPORTING_YEAR
from tillwise.schemas import CUSTOMER_UPDATES, ORDER_UPDATES
from tillwise.shop import Shop
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_feed


def refresh_daily_online_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored daily report, replacing only the dates affected by order updates."""
    shop = Shop.open(spark, data_dir)
    store = TableStore.open(spark, output_dir)
    baseline = refresh.publish_baseline_report(store, shop)
    refreshed = refresh.refresh_report(
        store, shop, read_feed(spark, data_dir, ORDER_UPDATES)
    )
    return refresh.compare_reports(baseline, refreshed)


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each customer's industry, segment and state."""
    versions = history.build_customer_scd2(
        Shop.open(spark, data_dir), read_feed(spark, data_dir, CUSTOMER_UPDATES)
    )
    return TableStore.open(spark, output_dir).save("customer_history", versions)


def order_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's industry and segment as of the time it was recorded."""
    return history.join_profiles_as_of(
        Shop.open(spark, data_dir), read_feed(spark, data_dir, CUSTOMER_UPDATES)
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers added, removed or changed between the initial load and the end of the reporting year."""
    year_end = datetime(REPORTING_YEAR + 1, 1, 1, tzinfo=timezone.utc)
    return history.diff_snapshots(
        Shop.open(spark, data_dir),
        read_feed(spark, data_dir, CUSTOMER_UPDATES),
        year_end,
    )
