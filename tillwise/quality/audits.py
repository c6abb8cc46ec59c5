"""Data quality audits on the stored tables: key uniqueness, nulls, referential integrity and value rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import in_year
from tillwise.operators.constraints import (
    check_not_null,
    check_relationship,
    check_unique,
    find_duplicate_keys,
    find_orphans,
)
from tillwise.operators.joins import (
    HotKeys,
    flag_matches,
    lookup,
    reduce_by_key,
    union_all,
    union_labelled,
)
from tillwise.reports.customers import REPORTING_YEAR
from tillwise.schemas import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RELATIONSHIPS,
    TABLES,
    Relationship,
)
from tillwise.shop import Shop

# Sentinel value for an unknown date of birth.
PLACEHOLDER_BIRTHDAY = date(1900, 1, 1)


def key_uniqueness(shop: Shop) -> DataFrame:
    """Count duplicate-key rows and keys with conflicting rows in each table."""
    checks = {
        table.raw_name: check_unique(shop.stored(table), table.key) for table in TABLES
    }
    return union_labelled("table_name", checks)


def repeated_keys(shop: Shop) -> DataFrame:
    """Return the duplicate keys in each table. Composite key values are slash-separated."""
    duplicates_by_table = {
        table.raw_name: find_duplicate_keys(shop.stored(table), table.key).select(
            F.concat_ws("/", *table.key).alias("key_value"), "n_rows"
        )
        for table in TABLES
    }
    return union_labelled("table_name", duplicates_by_table)


def missing_values(shop: Shop) -> DataFrame:
    """Count nulls and blank strings in each column of every table."""
    return union_labelled(
        "table_name",
        {table.raw_name: check_not_null(shop.stored(table)) for table in TABLES},
    )


def referential_integrity(shop: Shop) -> DataFrame:
    """Count child rows with zero, one or multiple parent rows for each foreign key."""
    checks = {
        fk.name: check_relationship(
            shop.stored(fk.child), shop.stored(fk.parent), fk.column
        )
        for fk in RELATIONSHIPS
    }
    return union_labelled("relationship", checks)


def dangling_references(shop: Shop) -> DataFrame:
    """Return foreign key values missing from the parent table, with counts of affected rows and orders."""

    def find_missing_ids(fk: Relationship) -> DataFrame:
        group_cols = list(dict.fromkeys([fk.column, "order_id"]))
        child_df = shop.stored(fk.child).filter(F.col(fk.column).isNotNull())
        counts_per_order = reduce_by_key(
            child_df, group_cols, lambda df: df.groupBy(*group_cols).count()
        )
        parent_keys = reduce_by_key(
            shop.stored(fk.parent),
            [fk.column],
            lambda df: df.select(fk.column).distinct(),
        )
        return (
            lookup(
                counts_per_order, parent_keys, fk.column, shop.hot_keys(fk), "left_anti"
            )
            .groupBy(F.col(fk.column).alias("missing_id"))
            .agg(F.sum("count").alias("n_rows"), F.count("order_id").alias("n_orders"))
        )

    return union_labelled(
        "relationship", {fk.name: find_missing_ids(fk) for fk in RELATIONSHIPS}
    )


def orphan_order_items(shop: Shop) -> DataFrame:
    """Return deduplicated order items with no matching order, so they can be re-entered."""
    orphans = find_orphans(
        shop.stored(ORDER_ITEMS).select(*ORDER_ITEMS.csv_schema.names),
        shop.stored(ORDERS),
        "order_id",
    )
    return orphans.distinct()


def value_rules(shop: Shop, year: int = REPORTING_YEAR) -> DataFrame:
    """Validate report assumptions about dates, quantities, prices and empty orders on deduplicated rows."""
    item_order_ids = shop.stored(ORDER_ITEMS).select("order_id").distinct()
    orders = flag_matches(
        shop.unique(ORDERS, "order_date"),
        item_order_ids,
        "order_id",
        HotKeys(),
        "has_items",
    )
    return union_all(
        [
            count_failures(
                orders,
                {
                    f"order_outside_{year}": ~in_year("order_date", year),
                    "order_without_items": ~F.col("has_items"),
                },
            ),
            count_failures(
                shop.unique(ORDER_ITEMS, "quantity"),
                {"quantity_not_positive": F.col("quantity") <= 0},
            ),
            count_failures(
                shop.stored(PRODUCTS).distinct(),
                {
                    "price_not_positive": F.col("list_price") <= 0,
                    "cost_above_price": F.col("standard_cost") > F.col("list_price"),
                },
            ),
            count_failures(
                shop.customers("dob"),
                {
                    "dob_implausible": (F.col("dob") <= PLACEHOLDER_BIRTHDAY)
                    | (F.col("dob") > date(year, 12, 31))
                },
            ),
        ]
    )


def count_failures(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count checked and failed rows per rule in one scan. A rule is true on failure and null if not evaluable."""
    findings = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(fails).alias("n_checked"),
            F.count_if(fails).alias("n_failed"),
        )
        for name, fails in rules.items()
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))
