"""Duplicate product IDs in the raw catalogue and their impact on revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.sales import sum_money, revenue
from tillwise.operators.joins import (
    find_hot_keys,
    lookup,
    reduce_by_key,
    union_labelled,
)
from tillwise.schemas import PRODUCTS
from tillwise.shop import Shop, deduplicate_product_rows


def duplicate_product_ids(shop: Shop) -> DataFrame:
    """Return duplicate product IDs with their row, version and brand counts and price range."""
    versions = (
        shop.stored(PRODUCTS)
        .groupBy(*PRODUCTS.schema.names)
        .agg(F.count("*").alias("n_copies"))
    )
    return (
        versions.groupBy("product_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.count_distinct("brand").alias("n_brands"),
            F.min("list_price").alias("min_price"),
            F.max("list_price").alias("max_price"),
        )
        .filter(F.col("n_rows") > 1)
    )


def duplicate_product_impact(shop: Shop) -> DataFrame:
    """Compare brand revenue when keeping each ID's highest-priced row, lowest-priced row or all distinct rows.

    The last is what joining sales to the raw catalogue would report. Units are pre-aggregated by
    product ID, so the join fan-out is measured without being materialized.
    """
    catalogue = shop.stored(PRODUCTS)
    products_by_rule = {
        "revenue_dearest": deduplicate_product_rows(catalogue),
        "revenue_cheapest": deduplicate_product_rows(catalogue, dearest=False),
        "revenue_all_rows": reduce_by_key(
            catalogue, catalogue.columns, lambda df: df.distinct()
        ),
    }
    units = shop.units_sold(shop.products())
    sales = lookup(
        union_labelled("rule", products_by_rule),
        units,
        "product_id",
        find_hot_keys(catalogue, "product_id"),
        "left",
    )
    return sales.groupBy("brand").agg(
        *(
            sum_money(F.when(F.col("rule") == rule, revenue("units"))).alias(rule)
            for rule in products_by_rule
        )
    )
