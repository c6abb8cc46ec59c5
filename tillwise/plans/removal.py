"""Cascading deletes from orders to their items and from customers to their orders.

The retained rows are staged, validated and then published in one atomic commit, so readers never
see a row whose parent was just deleted. Rows are deduplicated before being counted or published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.changes.feed import is_delete, latest_changes
from tillwise.functions.numbers import total
from tillwise.operators.constraints import require_empty
from tillwise.operators.joins import (
    HotKeys,
    flag_matches,
    lookup,
    reduce_by_key,
    aggregate_by_key,
)
from tillwise.schemas import (
    CUSTOMER,
    CUSTOMER_UPDATES,
    ITEM_ORDER,
    ORDER_CUSTOMER,
    ORDER_ITEMS,
    ORDERS,
    Relationship,
    Table,
)
from tillwise.session import run_concurrently
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize
from tillwise.sources.store import StagedWrite, TableStore

REMOVED_ORDERS = "removed_orders"
REMOVED_ITEMS = "removed_order_items"


def remove_orphan_orders(store: TableStore, shop: Shop) -> DataFrame:
    """Publish orders and items, excluding orders with a null or unknown customer, and return the removed orders.

    Removed rows are archived in `removed_orders` and `removed_order_items` in case the customer record arrives late.
    """

    def split_and_stage(
        df: DataFrame, table: Table, is_removed: Column, removed_table: str
    ) -> list[StagedWrite]:
        target_table = F.when(is_removed, removed_table).otherwise(table.name)
        return store.stage_split(
            df,
            target_table,
            dict.fromkeys([table.name, removed_table], shop.columns(table)),
        )

    orders = shop.unique(ORDERS, *shop.columns(ORDERS), joined_by=ORDER_CUSTOMER)
    orders = flag_matches(
        orders,
        shop.customers(),
        "customer_id",
        shop.hot_keys(ORDER_CUSTOMER),
        "has_customer",
    )
    retained_orders, removed_orders = split_and_stage(
        orders, ORDERS, ~F.col("has_customer"), REMOVED_ORDERS
    )

    items = shop.unique(ORDER_ITEMS, *shop.columns(ORDER_ITEMS), joined_by=ITEM_ORDER)
    items = flag_matches(
        items, removed_orders.rows, "order_id", shop.hot_keys(ITEM_ORDER), "is_orphan"
    )
    retained_items, removed_items = split_and_stage(
        items, ORDER_ITEMS, F.col("is_orphan"), REMOVED_ITEMS
    )

    unmatched_ids = lookup(
        _distinct_customers(retained_orders.rows),
        shop.customers(),
        "customer_id",
        HotKeys(),
        "left_anti",
    )
    require_empty(unmatched_ids, "orphan orders remain after their removal")
    store.commit(retained_orders, removed_orders, retained_items, removed_items)

    aggregates = F.count("*").alias("n_items"), total("quantity").alias("units")
    order_totals = reduce_by_key(
        removed_items.rows,
        ["order_id"],
        lambda df: df.groupBy("order_id").agg(*aggregates),
    )
    removed_df = removed_orders.rows.select("order_id", "customer_id", "order_date")
    return lookup(removed_df, order_totals, "order_id", HotKeys(), "left").fillna(
        0, ["n_items", "units"]
    )


def erase_closed_customers(
    store: TableStore, shop: Shop, updates: DataFrame
) -> DataFrame:
    """Publish customers, orders and items, excluding accounts whose latest update is a delete.

    No data about closed accounts is written to the store. Returns one row per closed account
    with its deleted order and item counts.
    """
    latest_updates = reduce_by_key(
        updates, ["customer_id"], lambda df: latest_changes(df, CUSTOMER_UPDATES, [])
    )
    closed_ids = materialize(latest_updates.filter(is_delete()).select("customer_id"))
    deleted_orders = materialize(shop.orders(customers=closed_ids))

    def cascade_delete(
        relationship: Relationship, deleted_parents: DataFrame
    ) -> DataFrame:
        columns = shop.columns(relationship.child)
        children = shop.unique(relationship.child, *columns, joined_by=relationship)
        return lookup(
            children,
            deleted_parents,
            relationship.column,
            shop.hot_keys(relationship),
            "left_anti",
        ).select(*columns)

    retained = {
        CUSTOMER.name: shop.customers(*shop.columns(CUSTOMER)).join(
            closed_ids, "customer_id", "left_anti"
        ),
        ORDERS.name: cascade_delete(ORDER_CUSTOMER, closed_ids),
        ORDER_ITEMS.name: cascade_delete(ITEM_ORDER, deleted_orders),
    }
    customers, orders, items = run_concurrently(
        store.spark, lambda name: store.stage(name, retained[name]), retained
    )
    retained_ids = _distinct_customers(
        customers.rows.select("customer_id").union(orders.rows.select("customer_id"))
    )
    require_empty(
        lookup(retained_ids, closed_ids, "customer_id", HotKeys()),
        "closed accounts remain after their erasure",
    )
    store.commit(customers, orders, items)

    def count_by_customer(df: DataFrame, alias: str) -> DataFrame:
        with_counter = df.withColumn(alias, F.lit(1))
        return aggregate_by_key(
            with_counter,
            "customer_id",
            shop.hot_keys(ORDER_CUSTOMER),
            F.sum(alias).alias(alias),
        )

    order_counts = count_by_customer(deleted_orders, "n_orders")
    item_counts = count_by_customer(shop.items_of(deleted_orders), "n_items")
    accounts = flag_matches(
        closed_ids, shop.customers(), "customer_id", HotKeys(), "was_stored"
    )
    return (
        accounts.join(order_counts, "customer_id", "left")
        .join(item_counts, "customer_id", "left")
        .fillna(0)
    )


def _distinct_customers(df: DataFrame) -> DataFrame:
    return reduce_by_key(
        df.select("customer_id"), ["customer_id"], lambda ids: ids.distinct()
    )
