"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.sales import is_approved, is_dated, sum_money, revenue
from tillwise.operators.joins import join_null_safe
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize
from tillwise.sources.store import TableStore

BUYER_SKETCHES = "brand_buyer_sketches"
# HyperLogLog sketches of 2^13 registers take 8 KiB at most and have a standard error of 1.1%.
SKETCH_PRECISION = 13

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def publish_buyer_sketches(store: TableStore, shop: Shop) -> DataFrame:
    """Publish the approved item count and a HyperLogLog sketch of buyers per brand and `month`."""
    orders = shop.orders("order_date", where=is_approved() & is_dated())
    items = shop.items(
        orders=orders, products=shop.products("brand", where=F.isnotnull("brand"))
    )
    sketches = items.groupBy("brand", month_start("order_date").alias("month")).agg(
        F.count("*").alias("n_items"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
    )
    return store.save(BUYER_SKETCHES, sketches)


def estimate_brand_buyers(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge stored sketches to estimate distinct buyers per brand and `period`, any expression over `month`."""
    return sketches.groupBy("brand", period.alias("period")).agg(
        F.sum("n_items").alias("n_items"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_order_value_quantiles(
    shop: Shop, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of approved order value per industry. Each result is an actual order's value."""
    orders = shop.orders(where=is_approved(), customers=shop.customers("industry"))
    order_values = materialize(
        shop.items("quantity", orders=orders, products=shop.products("list_price"))
        .groupBy("order_id", "industry")
        .agg(sum_money(revenue()).alias("order_value"))
    )
    # The sketch stores doubles, which lose cent precision on very large values. Join back to recover exact decimals.
    order_values = order_values.withColumn(
        "rounded", F.col("order_value").cast("double")
    )
    quantiles = F.percentile_approx(
        "rounded", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    estimates = (
        order_values.groupBy("industry")
        .agg(
            F.count("*").alias("n_orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("industry", "n_orders", F.explode("quantiles").alias("pct", "rounded"))
    )
    matched_orders = join_null_safe(
        order_values, materialize(estimates), ["industry", "rounded"]
    )
    return matched_orders.groupBy("industry", "pct", "n_orders").agg(
        F.min("order_value").alias("order_value")
    )
