"""Stratified sampling of the shop's data for tests and analyst notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import total
from tillwise.operators.ordered import scan_in_order, sum_before, sum_overall
from tillwise.schemas import CUSTOMER, ORDER_ITEMS, ORDERS
from tillwise.shop import Shop
from tillwise.sources.store import TableStore

STRATIFY_COLUMNS = ("industry", "segment")


def sample_customers(
    shop: Shop, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 / `downsample_factor` of the customer ids in each industry and segment, rounded up.

    Customers are ranked by a seeded hash of their id, so the sample is deterministic for a given
    seed, regardless of partitioning or row order.
    """
    order_by = [F.xxhash64(F.lit(seed), "customer_id"), "customer_id"]
    ranked = scan_in_order(
        shop.customers(*STRATIFY_COLUMNS),
        STRATIFY_COLUMNS,
        order_by,
        n_before=sum_before(F.lit(1)),
        size=sum_overall(F.lit(1)),
    )
    return ranked.filter(F.col("n_before") * downsample_factor < F.col("size")).select(
        "customer_id"
    )


def publish_extract(
    store: TableStore, shop: Shop, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Publish a stratified sample of customers with all their orders and items, and return counts per customer."""
    sampled_customers = shop.customers(*shop.columns(CUSTOMER)).join(
        sample_customers(shop, downsample_factor, seed), "customer_id", "left_semi"
    )
    customers = store.stage(CUSTOMER.name, sampled_customers)
    sampled_orders = shop.orders(
        *shop.columns(ORDERS), customers=customers.rows.select("customer_id")
    )
    orders = store.stage(ORDERS.name, sampled_orders.select(*shop.columns(ORDERS)))
    items = store.stage(
        ORDER_ITEMS.name,
        shop.items_of(orders.rows.select("order_id"), *shop.columns(ORDER_ITEMS)),
    )
    store.commit(customers, orders, items)

    counts_by_customer = (
        orders.rows.join(
            items.rows.groupBy("order_id").agg(F.count("*").alias("n_items")),
            "order_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_orders"), total("n_items").alias("n_items"))
    )
    sample = customers.rows.select("customer_id", *STRATIFY_COLUMNS)
    return sample.join(counts_by_customer, "customer_id", "left").fillna(
        0, ["n_orders", "n_items"]
    )
