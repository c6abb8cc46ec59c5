"""Resolve product ids that refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import all_of, any_null
from tillwise.operators.components import connected_components, link_by_shared_key
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.schemas import PRODUCTS, TEXT
from tillwise.shop import Shop


def product_alias_groups(shop: Shop) -> DataFrame:
    """Group product ids that have identical attributes in the raw catalogue.

    Matches are transitive, and each group is identified by its lowest product id. Rows with a null
    or empty-string attribute are too incomplete to match reliably, so they create no links.
    """
    text_columns = [
        name for name in PRODUCTS.attributes if PRODUCTS.schema[name].dataType == TEXT
    ]
    is_complete = ~any_null(PRODUCTS.attributes) & all_of(
        F.col(name) != "" for name in text_columns
    )
    match_keys = (
        shop.stored(PRODUCTS)
        .filter(is_complete)
        .select(
            F.col("product_id").alias("node"),
            F.to_json(F.struct(*PRODUCTS.attributes)).alias("key"),
        )
    )
    aliases = connected_components(link_by_shared_key(match_keys)).toDF(
        "product_id", "group_id"
    )
    group_sizes = aliases.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = shop.products().join(aliases, "product_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "product_id"))
    with_sizes = lookup(
        grouped, group_sizes, "group_id", find_hot_keys(aliases, "group_id"), "left"
    )
    return with_sizes.select(
        "product_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
