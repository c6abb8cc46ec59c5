"""Impute missing product costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import coalesce_zero, total
from tillwise.functions.text import folded
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.schemas import MONEY
from tillwise.shop import Shop
from tillwise.sources.scratch import ScratchTable

# Peer groups, coarse to fine. Each level uses the previous estimate as a prior, weighted by `PRIOR_PRODUCTS`.
PEER_GROUPS = (("product_class",), ("product_class", "product_line"))
PRIOR_PRODUCTS = (1, 20)
MAX_COST = 9_999_999_999.99


def impute_standard_cost(shop: Shop) -> DataFrame:
    """Estimate the cost of every product with a positive price, and use it to fill missing costs.

    The estimate is the price times the geometric mean cost-to-price ratio of the product's peer
    group, with shrinkage towards the parent group when there are few peers. All means are
    leave-one-out, so the estimates for known costs reflect the out-of-sample error.
    `filled_cost` is capped at `MAX_COST` to fit the `MONEY` type; `estimated_cost` is not capped.
    """
    attributes = dict.fromkeys(name for group in PEER_GROUPS for name in group)
    priced = shop.products(
        *attributes, "list_price", "standard_cost", where=F.col("list_price") > 0
    )
    cost_ratio = F.col("standard_cost").cast("double") / F.col("list_price")
    # Use a decimal so that the leave-one-out subtraction is exact, with no floating-point residue.
    priced = priced.withColumn(
        "log_ratio", F.when(cost_ratio > 0, F.log(cost_ratio)).cast("decimal(12,9)")
    )
    peer_keys = {
        f"peers_{level}": F.xxhash64(*map(folded, group))
        for level, group in enumerate(PEER_GROUPS)
    }
    staged = ScratchTable(
        priced.withColumns(peer_keys), total=total("log_ratio"), n=F.count("log_ratio")
    )

    own_log_ratio = coalesce_zero("log_ratio")
    own_count = F.isnotnull("log_ratio").cast("int")
    global_mean = F.try_divide(
        (F.lit(staged.metrics["total"]) - own_log_ratio).cast("double"),
        staged.metrics["n"] - own_count,
    )
    products = staged.rows.withColumn("estimate", coalesce_zero(global_mean))
    for key, n_prior in zip(peer_keys, PRIOR_PRODUCTS):
        peer_stats = staged.rows.groupBy(key).agg(
            total("log_ratio").alias("total"), F.count("log_ratio").alias("n")
        )
        smoothed = ((F.col("total") - own_log_ratio) + n_prior * F.col("estimate")) / (
            F.col("n") - own_count + n_prior
        )
        products = lookup(products, peer_stats, key, find_hot_keys(staged.rows, key))
        products = products.withColumn("estimate", smoothed).drop("total", "n")

    estimated_cost = F.col("list_price") * F.exp("estimate")
    return products.select(
        "product_id",
        "list_price",
        "standard_cost",
        estimated_cost.alias("estimated_cost"),
        F.coalesce(
            "standard_cost", F.least(estimated_cost, F.lit(MAX_COST)).cast(MONEY)
        ).alias("filled_cost"),
    )
