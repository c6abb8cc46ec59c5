"""Resumable load of clean orders and items, partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.logic import any_of
from tillwise.functions.numbers import total
from tillwise.operators.joins import union_labelled
from tillwise.schemas import DATE, ORDER_ITEMS, ORDERS, TEXT
from tillwise.shop import Shop
from tillwise.sources.store import StagedWrite, TableStore

MONTH_COLUMN = "order_month"
UNDATED = "undated"
MONTHS_PER_PASS = 12


def month_partition() -> Column:
    """Return an order's partition value: the first day of its month, or "undated"."""
    return F.coalesce(month_start("order_date").cast(TEXT), F.lit(UNDATED))


def list_pending_months(store: TableStore, shop: Shop) -> list[str]:
    """Return the unpublished order months, oldest first. Distinct months are few enough to collect safely."""
    months = {
        row[0]
        for row in shop.stored(ORDERS).select(month_partition()).distinct().collect()
    }
    # If there are no orders, publish one empty partition so that the tables are still created.
    return sorted((months or {UNDATED}) - set(store.notes.get("complete_months", [])))


def load_by_month(
    store: TableStore,
    shop: Shop,
    stop_after: int | None = None,
    months_per_pass: int = MONTHS_PER_PASS,
) -> list[str]:
    """Publish and return the pending months, limited to the first `stop_after` if given.

    Each month's orders, items and completion marker are committed atomically. Completed months
    are never rewritten, and partial output from an interrupted run is never read. Each input scan
    covers `months_per_pass` months, which also bounds the work lost in a crash.
    """
    months = list_pending_months(store, shop)[:stop_after]
    for start in range(0, len(months), months_per_pass):
        batch = months[start : start + months_per_pass]
        staged = _stage_months(store, shop, batch)
        for month in batch:
            complete_months = [*store.notes.get("complete_months", []), month]
            store.commit(
                *(store.partition(write, month) for write in staged),
                complete_months=complete_months,
            )
    return months


def summarize_published_months(store: TableStore) -> DataFrame:
    """Count orders, items and units per published month. The month is null for undated orders."""
    dfs_by_table = {
        ORDERS.name: store.read(ORDERS.name).select(
            MONTH_COLUMN, F.lit(0).alias("quantity")
        ),
        ORDER_ITEMS.name: store.read(ORDER_ITEMS.name).select(MONTH_COLUMN, "quantity"),
    }
    counts = (
        union_labelled("table_name", dfs_by_table)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count_if(F.col("table_name") == ORDERS.name).alias("n_orders"),
            F.count_if(F.col("table_name") == ORDER_ITEMS.name).alias("n_items"),
            total("quantity").alias("units"),
        )
    )
    return counts.withColumn(MONTH_COLUMN, F.col(MONTH_COLUMN).try_cast(DATE))


def in_months(months: Sequence[str]) -> Column:
    """Build a filter for orders in the given month partitions that supports Parquet predicate pushdown."""
    order_date = F.col("order_date")
    return any_of(
        (
            F.isnull(order_date)
            if month == UNDATED
            else order_date.between(F.lit(month).cast(DATE), F.last_day(F.lit(month)))
        )
        for month in months
    )


def _stage_months(
    store: TableStore, shop: Shop, months: Sequence[str]
) -> list[StagedWrite]:
    orders = shop.orders(*shop.columns(ORDERS), where=in_months(months))
    orders = orders.select(*shop.columns(ORDERS), month_partition().alias(MONTH_COLUMN))
    # Rebalance so that each month gets a few well-sized files instead of one small file per task.
    staged_orders = store.stage(
        ORDERS.name,
        orders.hint("rebalance", MONTH_COLUMN),
        append=True,
        partition_by=MONTH_COLUMN,
    )

    # Items have no date column. If order ids increase over time, an id range filter lets the scan skip other months.
    order_months = staged_orders.rows.select("order_id", MONTH_COLUMN)
    in_id_range = F.col("order_id").between(
        *order_months.agg(F.min("order_id"), F.max("order_id")).first()
    )
    items = shop.items(
        *shop.columns(ORDER_ITEMS), where=in_id_range, orders=order_months
    )
    items = items.select(*shop.columns(ORDER_ITEMS), MONTH_COLUMN).hint(
        "rebalance", MONTH_COLUMN
    )
    return [
        staged_orders,
        store.stage(ORDER_ITEMS.name, items, append=True, partition_by=MONTH_COLUMN),
    ]
