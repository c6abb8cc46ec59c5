"""Market basket analysis.

A basket is the set of known products in an approved order of a known customer. No limit is
applied to basket size or product frequency.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.sales import is_approved
from tillwise.operators.centrality import page_rank
from tillwise.operators.cooccurrence import find_frequent_pairs, frequent_sets
from tillwise.operators.groups import Groups
from tillwise.operators.joins import lookup
from tillwise.shop import Shop


def build_baskets(shop: Shop) -> Groups:
    """Return one group per approved order, with its products as members."""
    order_products = shop.ordered_products(shop.order_ids(is_approved()))
    return Groups(
        order_products.withColumnsRenamed({"order_id": "group", "product_id": "member"})
    )


def bought_together(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets.

    `confidence` is the fraction of baskets with the lower product id that also contain the higher one.
    `lift` is the confidence divided by the fraction of all baskets that contain the higher one.
    """
    baskets = build_baskets(shop)
    product_counts = baskets.rows.groupBy("member").count()
    pairs = find_frequent_pairs(baskets, min_orders)
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            product_counts.toDF(side, f"n_with_{side}"),
            side,
            baskets.hot_members,
        )
    confidence = F.col("n_groups") / F.col("n_with_a")
    n_baskets = baskets.sizes.agg(F.count("*")).scalar()
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("n_groups").alias("n_orders"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_with_b") / n_baskets)).alias("lift"),
    )


def frequent_product_sets(
    shop: Shop, support_denominator: int = 1000, min_orders: int = 5
) -> DataFrame:
    """Return all itemsets with support of at least 1 / `support_denominator` and at least `min_orders` baskets."""
    baskets = build_baskets(shop)
    n_baskets = baskets.sizes.count()
    return frequent_sets(
        baskets, max(math.ceil(n_baskets / support_denominator), min_orders)
    ).select(
        F.col("members").alias("product_ids"),
        F.size("members").alias("set_size"),
        F.col("n_groups").alias("n_orders"),
        (F.col("n_groups") / n_baskets).alias("support"),
    )


def copurchase_rank(shop: Shop) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared basket count. Scores sum to 1."""
    return page_rank(build_baskets(shop)).withColumnRenamed("member", "product_id")
