"""Streaming jobs that process orders.

`shop` provides a snapshot of the customers as of job creation. Each micro-batch reads only the part of the
snapshot it references, and is checked for skewed customer keys that need salting in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_date
from tillwise.functions.logic import any_null
from tillwise.functions.sales import is_approved, is_approved_online, is_dated
from tillwise.operators.joins import find_hot_keys, flag_matches, lookup
from tillwise.operators.ranking import top_per_group
from tillwise.reports.customers import HIGH_ACTIVITY_THRESHOLD, HIGH_VALUE_INDUSTRIES
from tillwise.shop import Shop
from tillwise.sources.id_ranges import SortedSnapshot
from tillwise.sources.store import StagedWrite, TableStore
from tillwise.streaming.job import StreamJob, compute_running_totals

ACCEPTED_ORDERS = "accepted_orders"
QUARANTINED_ORDERS_TABLE = "quarantined_orders"
DAILY_REPORT_TABLE = "daily_online_orders"
DAILY_CUSTOMERS_TABLE = "daily_online_customers"
QUALITY_WINDOWS_TABLE = "order_quality_windows"
EARLIEST_ORDERS_TABLE = "earliest_orders"
ALERTS_TABLE = "activity_alerts"


def build_order_ingestion_job(shop: Shop, orders: DataFrame) -> StreamJob:
    """Append each new order to `accepted_orders`, or to `quarantined_orders` if its customer is null or unknown."""
    validation_status = (
        F.when(F.col("is_known"), "accepted")
        .when(F.isnull("customer_id"), "null_customer")
        .otherwise("unknown_customer")
    )
    customers = SortedSnapshot(shop.customers(), "customer_id")
    target_table = F.when(F.col("is_known"), ACCEPTED_ORDERS).otherwise(
        QUARANTINED_ORDERS_TABLE
    )
    columns_by_table = dict.fromkeys(
        [ACCEPTED_ORDERS, QUARANTINED_ORDERS_TABLE], [*orders.columns, "verdict"]
    )

    def stage_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        classified_df = _flag_known_customers(batch_df, customers).withColumn(
            "verdict", validation_status
        )
        return store.stage_split(
            classified_df, target_table, columns_by_table, append=True
        )

    return StreamJob(
        orders.dropDuplicates(["order_id"]), stage_batch, rereads_batch=True
    )


def daily_online_orders(shop: Shop, orders: DataFrame) -> StreamJob:
    """Maintain daily counts of approved online orders and their distinct customers.

    Streaming does not support distinct counts. Each batch is instead aggregated by customer and date, which
    reduces a fleet account to one row per day, and a customer is counted when that pair is first stored.
    """
    customers = SortedSnapshot(shop.customers(), "customer_id")
    customer_day_key = ["customer_id", "order_date"]

    def stage_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        customer_days_df = (
            batch_df.groupBy(*customer_day_key)
            .count()
            .join(customers.near(batch_df), "customer_id")
        )
        new_keys_df = customer_days_df.select(*customer_day_key)
        if DAILY_CUSTOMERS_TABLE in store:
            existing_keys_df = store.ever_written(
                DAILY_CUSTOMERS_TABLE, near=batch_df.select("customer_id")
            )
            new_keys_df = new_keys_df.join(
                existing_keys_df, customer_day_key, "left_anti"
            )
        new_keys_write = store.stage_upsert(
            DAILY_CUSTOMERS_TABLE, new_keys_df, customer_day_key
        )
        counts_df = customer_days_df.select("order_date", "count", F.lit(0))
        counts_df = counts_df.union(
            new_keys_write.rows.select("order_date", F.lit(0), F.lit(1))
        )
        totals_df = compute_running_totals(
            store,
            DAILY_REPORT_TABLE,
            counts_df.toDF("order_date", "n_orders", "n_customers"),
            "order_date",
        )
        return [
            new_keys_write,
            store.stage_upsert(DAILY_REPORT_TABLE, totals_df, ["order_date"]),
        ]

    eligible_df = orders.filter(is_approved_online() & is_dated()).select(
        "order_id", *customer_day_key
    )
    return StreamJob(
        eligible_df.dropDuplicates(["order_id"]).drop("order_id"),
        stage_batch,
        rereads_batch=True,
    )


def build_quality_monitoring_job(
    shop: Shop,
    orders: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Count total, incomplete, orphaned and late rows per sliding window, including duplicates."""
    metrics = {
        "n_rows": F.count("*"),
        "n_incomplete": F.count_if(
            any_null(["customer_id", "order_date", "status", "is_online"])
        ),
        "n_dangling": F.count_if(F.isnotnull("customer_id") & ~F.col("is_known")),
        "n_late": F.count_if(utc_date("recorded_at") > F.col("order_date")),
    }
    customers = SortedSnapshot(shop.customers(), "customer_id")

    def stage_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        # Duplicates are retained, so add the input partition ID to spread them across the join's salt buckets.
        increments_df = (
            _flag_known_customers(
                batch_df.withColumn("split", F.spark_partition_id()), customers
            )
            .groupBy(F.window("recorded_at", window_duration, slide_duration))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select(F.col("window.start").alias("window_start"), *metrics)
        )
        totals_df = compute_running_totals(
            store, QUALITY_WINDOWS_TABLE, increments_df, "window_start"
        )
        return [store.stage_upsert(QUALITY_WINDOWS_TABLE, totals_df, ["window_start"])]

    return StreamJob(orders.drop("order_id"), stage_batch, rereads_batch=True)


def activity_alerts(
    shop: Shop,
    orders: DataFrame,
    industries: tuple[str, ...] = HIGH_VALUE_INDUSTRIES,
    n_orders: int = HIGH_ACTIVITY_THRESHOLD,
) -> StreamJob:
    """Maintain one alert per customer in `industries`, identifying the approved order that reached `n_orders`.

    Only each customer's earliest `n_orders` orders are stored. A late-arriving order that ranks among
    them updates the alert, and duplicates have no effect.
    """
    monitored_customers = SortedSnapshot(
        shop.customers("industry", where=F.col("industry").isin(list(industries))),
        "customer_id",
    )
    columns = ["customer_id", "industry", "order_id", "recorded_at"]
    approved_df = orders.filter(is_approved()).select(
        "customer_id", "order_id", "recorded_at"
    )

    def stage_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        hot_keys = find_hot_keys(batch_df, "customer_id")
        candidates_df = lookup(
            batch_df.distinct(),
            monitored_customers.near(batch_df),
            "customer_id",
            hot_keys,
        ).select(*columns)
        if EARLIEST_ORDERS_TABLE in store:
            candidates_df = candidates_df.union(
                store.read(
                    EARLIEST_ORDERS_TABLE, matching=batch_df.select("customer_id")
                ).select(*columns)
            )
        ranked_df = top_per_group(
            candidates_df.distinct(),
            ["customer_id"],
            ["recorded_at", "order_id"],
            n_orders,
        )
        earliest_orders_write = store.stage_upsert(
            EARLIEST_ORDERS_TABLE, ranked_df, ["customer_id", "place"]
        )
        alerts_df = earliest_orders_write.rows.filter(
            F.col("place") == n_orders
        ).select(*columns)
        return [
            earliest_orders_write,
            store.stage_upsert(ALERTS_TABLE, alerts_df, ["customer_id"]),
        ]

    return StreamJob(approved_df, stage_batch, rereads_batch=True)


def _flag_known_customers(batch_df: DataFrame, customers: SortedSnapshot) -> DataFrame:
    return flag_matches(
        batch_df,
        customers.near(batch_df),
        "customer_id",
        find_hot_keys(batch_df, "customer_id"),
        "is_known",
    )
