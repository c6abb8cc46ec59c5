"""Brand and product sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.shop import Shop

HIGH_COST_THRESHOLD = 1500
HIGH_VOLUME_THRESHOLD = 100


def high_cost_brands(
    shop: Shop,
    min_cost: float = HIGH_COST_THRESHOLD,
    min_units: int = HIGH_VOLUME_THRESHOLD,
    order_filter: Column | None = None,
) -> DataFrame:
    """Return brands that sold at least `min_units` in total of products costing more than `min_cost`."""
    units_by_brand = (
        _high_cost_sales(shop, min_cost, order_filter)
        .groupBy("brand")
        .agg(F.sum("units").alias("units"))
    )
    return units_by_brand.filter(F.col("units") >= min_units)


def high_cost_products(
    shop: Shop,
    min_cost: float = HIGH_COST_THRESHOLD,
    min_units: int = HIGH_VOLUME_THRESHOLD,
    order_filter: Column | None = None,
) -> DataFrame:
    """Return products that cost more than `min_cost` and sold at least `min_units` each."""
    sales = _high_cost_sales(shop, min_cost, order_filter)
    return sales.filter(F.col("units") >= min_units).select(
        "product_id", "brand", "units"
    )


def exclusive_brands(
    shop: Shop,
    industry: str = "Financial Services",
    other: str = "IT",
    order_filter: Column | None = None,
) -> DataFrame:
    """Return brands purchased by customers in `industry` but by none in `other`, sorted by name.

    This is a null-safe set difference. It is computed in a single aggregation over both
    industries, so order items are scanned once rather than once per side.
    """
    customers = shop.customers(
        "industry", where=F.col("industry").isin(industry, other)
    )
    purchases = shop.purchases(
        ["industry"],
        shop.orders(where=order_filter, customers=customers),
        shop.products("brand"),
    )
    return (
        purchases.groupBy("brand")
        .agg(F.bool_or(F.col("industry") == other).alias("bought_by_other"))
        .filter(~F.col("bought_by_other"))
        .select("brand")
        .orderBy(F.asc_nulls_last("brand"))
    )


def top_brands(
    shop: Shop, n_brands: int, order_filter: Column | None = None
) -> DataFrame:
    """Return the top `n_brands` non-null brands by units sold, breaking ties by ascending name."""
    products = shop.products("brand", where=F.col("brand").isNotNull())
    sales = (
        shop.units_sold(products, shop.order_ids(order_filter))
        .groupBy("brand")
        .agg(F.sum("units").alias("units"))
    )
    return sales.orderBy(F.desc("units"), "brand").limit(n_brands)


def _high_cost_sales(
    shop: Shop, min_cost: float, order_filter: Column | None
) -> DataFrame:
    products = shop.products("brand", where=F.col("standard_cost") > min_cost)
    return shop.units_sold(products, shop.order_ids(order_filter))
