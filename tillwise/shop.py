"""Cleaned views of the shop's four tables.

Cleaning applies three rules:

* duplicate rows are removed;
* each product id keeps one complete row, the one with the highest list price;
* orders must reference a known customer, and items must reference a valid order and a known product.

Every accessor applies the caller's column selection and filter *before* cleaning to minimize
shuffled data. Cleaning is skipped when reading from a published clean layer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.logic import all_of
from tillwise.functions.numbers import total
from tillwise.operators.joins import (
    HotKeys,
    distinct_for_lookup,
    find_all_hot_keys,
    lookup,
    reduce_by_key,
    aggregate_by_key,
)
from tillwise.operators.partitions import estimate_partitions
from tillwise.operators.ranking import deduplicate
from tillwise.schemas import (
    CUSTOMER,
    ITEM_ORDER,
    ITEM_PRODUCT,
    ORDER_CUSTOMER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RELATIONSHIPS,
    Relationship,
    Table,
)
from tillwise.session import run_concurrently, is_broadcastable
from tillwise.sources.scratch import materialize
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_table

# Deduplication runs inside join tasks, where a few best sellers or fleet accounts would multiply memory usage.
# A parent key is therefore treated as hot once its rows fill 1/SHARES_PER_TASK of a task.
SHARES_PER_TASK = 4


def product_dedup_order(dearest: bool = True) -> list[Column]:
    """Return the sort order for deduplicating products: highest price first if `dearest`, otherwise lowest.

    Ties are broken by the other product columns, ascending from left to right with nulls last,
    so the result does not depend on input order.
    """
    price_order = (
        F.desc_nulls_last("list_price") if dearest else F.asc_nulls_last("list_price")
    )
    return [
        price_order,
        *(
            F.asc_nulls_last(name)
            for name in PRODUCTS.attributes
            if name != "list_price"
        ),
    ]


def deduplicate_product_rows(df: DataFrame, *, dearest: bool = True) -> DataFrame:
    """Keep one complete row per product id, the first according to `product_dedup_order`."""
    return reduce_by_key(
        df,
        PRODUCTS.key,
        lambda part: deduplicate(part, PRODUCTS.key, product_dedup_order(dearest)),
    )


class Shop:
    """Accessors for customers, products, orders and order items. Tables are opened lazily."""

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[Table], DataFrame],
        *,
        cleaned: bool = False,
    ):
        self.spark = spark
        self.cleaned = cleaned
        self._read = cache(reader)
        self._hot_values = cache(self._measure_hot_values)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Shop:
        """Open the clean layer published in `folder`, falling back to its raw Parquet tables."""
        store = TableStore(spark, folder)
        if store.notes.get("is_clean_layer"):
            return cls(spark, lambda table: store.read(table.name), cleaned=True)
        return cls(
            spark, lambda table: read_table(spark, folder, table.raw_name, table.schema)
        )

    @classmethod
    def open_raw(cls, spark: SparkSession, folder: str) -> Shop:
        """Open the raw tables in `folder` for auditing, preferring CSV imports over raw Parquet tables.

        Never falls back to the clean layer.
        """
        store = TableStore(spark, folder)

        def read_raw_table(table: Table) -> DataFrame:
            if table.raw_name in store:
                return store.read(table.raw_name).drop("line_id")
            return read_table(spark, folder, table.raw_name, table.schema)

        return cls(spark, read_raw_table)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame], *, cleaned: bool = False) -> Shop:
        """Create a shop from existing DataFrames."""
        return cls(
            next(iter(tables.values())).sparkSession,
            tables.__getitem__,
            cleaned=cleaned,
        )

    def without(self, *columns: str) -> Shop:
        """Return a shop with `columns` dropped, so that `cleaned_once` neither shuffles nor writes them."""
        return Shop(
            self.spark,
            lambda table: self.stored(table).drop(*columns),
            cleaned=self.cleaned,
        )

    def cleaned_once(self) -> Shop:
        """Clean all four tables and materialize them in scratch storage, for jobs that read them repeatedly."""
        if self.cleaned:
            return self
        parent_dfs = [
            self.unique(table, *self.columns(table)) for table in (CUSTOMER, PRODUCTS)
        ]
        customers, products = run_concurrently(self.spark, materialize, parent_dfs)
        orders = self.orders(
            *self.columns(ORDERS), customers=customers.select("customer_id")
        )
        orders = materialize(orders.select(*self.columns(ORDERS)))
        items = self.items(
            *self.columns(ORDER_ITEMS),
            orders=orders.select("order_id"),
            products=products.select("product_id"),
        )
        items = materialize(items.select(*self.columns(ORDER_ITEMS)))
        return Shop.of(
            {
                CUSTOMER: customers,
                PRODUCTS: products,
                ORDERS: orders,
                ORDER_ITEMS: items,
            },
            cleaned=True,
        )

    def stored(self, table: Table) -> DataFrame:
        """Return a table as stored, without applying any cleaning."""
        return self._read(table)

    def columns(self, table: Table) -> list[str]:
        """Return a table's stored column names. Tables imported from CSV have `line_id` but no `recorded_at`."""
        return self.stored(table).columns

    def hot_keys(self, relationship: Relationship) -> HotKeys:
        """Return the foreign key values that account for a large share of the child table. The result is cached."""
        return self._hot_values(relationship.child)[relationship.name]

    def unique(
        self,
        table: Table,
        *columns: str,
        where: Column | None = None,
        joined_by: Relationship | None = None,
    ) -> DataFrame:
        """Return a table's key and `columns`, deduplicated to one row per key, without checking foreign keys.

        Pass the relationship of the next join as `joined_by` so that deduplication and the join can share a shuffle.
        """
        df = self.stored(table)
        if table is PRODUCTS and not self.cleaned:
            df = deduplicate_product_rows(df)
        df = (df if where is None else df.filter(where)).select(
            *dict.fromkeys([*table.key, *columns])
        )
        if self.cleaned or table is PRODUCTS:
            return df
        hot_primary_keys = (
            self._hot_values(table)["own_key"] if estimate_partitions(df) > 1 else None
        )
        if joined_by is not None and joined_by.parent is table:
            return reduce_by_key(
                df,
                table.key,
                lambda part: part.dropDuplicates(list(table.key)),
                hot_primary_keys,
            )
        if joined_by is not None and self._can_share_shuffle(joined_by):
            return distinct_for_lookup(df, joined_by.column, self.hot_keys(joined_by))
        return reduce_by_key(
            df, table.key, lambda part: part.distinct(), hot_primary_keys
        )

    def customers(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return cleaned customers with `customer_id` and `columns`."""
        return self.unique(CUSTOMER, *columns, where=where)

    def products(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return cleaned products with `product_id` and `columns`. The filter is applied after deduplication."""
        if not columns and where is None and not self.cleaned:
            return reduce_by_key(
                self.stored(PRODUCTS).select("product_id"),
                PRODUCTS.key,
                lambda part: part.distinct(),
            )
        return self.unique(PRODUCTS, *columns, where=where)

    def orders(
        self,
        *columns: str,
        where: Column | None = None,
        customers: DataFrame | None = None,
    ) -> DataFrame:
        """Return cleaned orders with `order_id`, `customer_id` and `columns`.

        If `customers` is given, keep only matching orders and add the customer columns.
        """
        orders = self.unique(
            ORDERS, "customer_id", *columns, where=where, joined_by=ORDER_CUSTOMER
        )
        return self.attach(orders, ORDER_CUSTOMER, customers)

    def order_ids(self, where: Column | None) -> DataFrame | None:
        """Build an `orders` argument from a filter. With no filter, return None so a clean layer can skip the join."""
        return None if where is None else self.known_ids(ORDERS, where)

    def items(
        self,
        *columns: str,
        where: Column | None = None,
        orders: DataFrame | None = None,
        products: DataFrame | None = None,
    ) -> DataFrame:
        """Return cleaned order items with their key, `product_id` and `columns`.

        If `orders` or `products` is given, keep only matching items and add the joined columns.
        """
        # When the orders join only filters, Catalyst would push it down anyway.
        if (
            is_broadcastable(self.stored(PRODUCTS))
            or orders is None
            or orders.columns == ["order_id"]
        ):
            return self.attach(
                self.items_of(orders, *columns, where=where), ITEM_PRODUCT, products
            )
        # Join orders last so that each order's items stay co-located for downstream aggregation.
        items = self.unique(
            ORDER_ITEMS, "product_id", *columns, where=where, joined_by=ITEM_PRODUCT
        )
        return self.attach(
            self.attach(items, ITEM_PRODUCT, products), ITEM_ORDER, orders
        )

    def items_of(
        self, orders: DataFrame | None, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Like `items`, but without the product join, for callers that validate product ids after aggregating."""
        items = self.unique(
            ORDER_ITEMS, "product_id", *columns, where=where, joined_by=ITEM_ORDER
        )
        return self.attach(items, ITEM_ORDER, orders)

    def ordered_products(
        self, orders: DataFrame | None = None, products: DataFrame | None = None
    ) -> DataFrame:
        """Like `items`, but deduplicated to one row per order and product."""
        pairs = self.attach(self._item_links(), ITEM_PRODUCT, products)
        if estimate_partitions(pairs) == 1:
            return self.attach(pairs, ITEM_ORDER, orders).distinct()
        pairs = distinct_for_lookup(pairs, "order_id", self.hot_keys(ITEM_ORDER))
        return self.attach(pairs, ITEM_ORDER, orders)

    def purchases(
        self, by: Sequence[str], orders: DataFrame, products: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct combinations of purchased product and the order columns `by`, ignoring quantity."""
        purchases = (
            self.attach(self._item_links(), ITEM_ORDER, orders)
            .select(*by, "product_id")
            .distinct()
        )
        return self.attach(purchases, ITEM_PRODUCT, products)

    def units_sold(
        self,
        products: DataFrame,
        orders: DataFrame | None = None,
        by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Return the `products` that have order items, with total `units` grouped by the order columns `by`.

        Quantities are aggregated before the product join, which shuffles one row per product
        instead of one per item and prevents best sellers from skewing the join.
        """
        items = self.items_of(orders, "quantity")
        sales = items.select(
            *ORDER_ITEMS.key, "product_id", F.col("quantity").alias("units"), *by
        )
        units = self.product_totals(
            sales, total("units").alias("units"), by=items.select(*by).columns
        )
        return lookup(units, products, "product_id", HotKeys())

    def product_totals(
        self, items: DataFrame, *aggregates: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate items by product and the columns `by`. See `aggregate_by_key` for the supported `aggregates`."""
        if estimate_partitions(self.stored(PRODUCTS)) == 1:
            return items.groupBy("product_id", *by).agg(*aggregates)
        return aggregate_by_key(
            items, "product_id", self.hot_keys(ITEM_PRODUCT), *aggregates, also=by
        )

    def attach(
        self,
        df: DataFrame,
        relationship: Relationship,
        parent_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` to `parent_df` (by default, all valid parent ids), dropping unmatched rows."""
        if parent_df is None:
            if self.cleaned:
                return df
            parent_df = self.known_ids(relationship.parent)
        join_type = (
            "left_semi" if parent_df.columns == [relationship.column] else "inner"
        )
        return lookup(
            df, parent_df, relationship.column, self.hot_keys(relationship), join_type
        )

    def known_ids(self, table: Table, where: Column | None = None) -> DataFrame:
        """Return valid customer, product or order ids for a semi-join. Broadcastable tables may yield duplicates."""
        if is_broadcastable(self.stored(table)) and (
            where is None or table is not PRODUCTS
        ):
            df = self.stored(table).filter(all_of([where]))
            return (self.attach(df, ORDER_CUSTOMER) if table is ORDERS else df).select(
                *table.key
            )
        accessor = {
            CUSTOMER: self.customers,
            PRODUCTS: self.products,
            ORDERS: self.orders,
        }[table]
        return accessor(where=where).select(*table.key)

    def _item_links(self) -> DataFrame:
        # Duplicates do not affect the result, so deduplication is only worth a shuffle if they could cause skew.
        pairs = self.stored(ORDER_ITEMS).select("order_id", "product_id")
        return (
            reduce_by_key(pairs, pairs.columns, lambda part: part.distinct())
            if self.hot_keys(ITEM_ORDER)
            else pairs
        )

    def _can_share_shuffle(self, rel: Relationship) -> bool:
        """Return whether the join needs a shuffle and no row has enough duplicates to require deduplicating first."""
        return (
            not is_broadcastable(self.stored(rel.parent))
            and not self._hot_values(rel.child)["own_key"]
        )

    def _measure_hot_values(self, table: Table) -> dict[str, HotKeys]:
        fk_columns = {
            rel.name: F.col(rel.column) for rel in RELATIONSHIPS if rel.child is table
        }
        return find_all_hot_keys(
            self.stored(table),
            {"own_key": F.xxhash64(*table.key), **fk_columns},
            SHARES_PER_TASK,
        )
