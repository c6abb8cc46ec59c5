"""Reports on orders over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import all_of
from tillwise.functions.sales import is_approved_online
from tillwise.shop import Shop


def daily_online_orders(shop: Shop, order_filter: Column | None = None) -> DataFrame:
    """Count approved online orders and distinct customers per date with such orders. Null dates form one group."""
    return count_per_day(
        shop.orders("order_date", where=all_of([is_approved_online(), order_filter]))
    )


def count_per_day(orders: DataFrame) -> DataFrame:
    """Count orders and distinct customers by `order_date`. Expects one row per order."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
