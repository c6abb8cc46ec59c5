"""Detect duplicate customer accounts and find customers with similar purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import any_null
from tillwise.functions.numbers import total
from tillwise.functions.sales import is_approved
from tillwise.functions.text import folded
from tillwise.operators.components import connected_components, link_by_shared_key
from tillwise.operators.edit_distance import find_similar_text_pairs
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.operators.set_similarity import find_similar_sets
from tillwise.schemas import ORDERS
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize


def near_duplicate_customers(shop: Shop) -> DataFrame:
    """Find customer pairs with the same date of birth and state whose names are within edit distance 2.

    Name comparison ignores case and leading or trailing spaces.
    """
    candidates = shop.customers(
        "dob", "state", "full_name", where=~any_null(["dob", "state"])
    ).select(
        F.col("customer_id").alias("id"),
        F.concat_ws(" ", "dob", "state").alias("block"),
        folded("full_name").alias("text"),
    )
    return find_similar_text_pairs(candidates.filter(F.isnotnull("text"))).toDF(
        "customer_a", "customer_b", "edits"
    )


def duplicate_customer_groups(shop: Shop) -> DataFrame:
    """Resolve each account to its person's lowest customer id, with per-person account and approved order counts.

    Two accounts are linked if they match on name and on either date of birth or address, ignoring
    case and leading or trailing spaces. Each connected component is treated as one person.
    """
    accounts = shop.customers("full_name", "dob", "address").select(
        F.col("customer_id").alias("node"),
        folded("full_name").alias("name"),
        "dob",
        folded("address").alias("address"),
    )
    keys = [
        F.when(~any_null(["name", column]), F.to_json(F.struct("name", column)))
        for column in ("dob", "address")
    ]
    roots = connected_components(
        link_by_shared_key(
            accounts.select("node", F.explode(F.array(*keys)).alias("key"))
        )
    )

    order_counts = (
        shop.unique(ORDERS, "customer_id", where=is_approved())
        .groupBy("customer_id")
        .count()
    )
    resolved = materialize(
        shop.customers()
        .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("root", "customer_id").alias("person_id"), "count"
        )
    )
    person_stats = resolved.groupBy("person_id").agg(
        F.count("*").alias("n_accounts"), total("count").alias("n_orders")
    )
    return lookup(
        resolved, person_stats, "person_id", find_hot_keys(resolved, "person_id")
    ).select("customer_id", "person_id", "n_accounts", "n_orders")


def similar_customers(
    shop: Shop, min_similarity: float = 0.7, min_products: int = 6
) -> DataFrame:
    """Find all customer pairs whose approved purchases have a Jaccard similarity of at least `min_similarity`."""
    purchases = shop.purchases(["customer_id"], shop.orders(where=is_approved()))
    sets = purchases.select(
        F.col("customer_id").alias("set"), F.col("product_id").alias("token")
    )
    return find_similar_sets(sets, min_similarity, min_products).withColumnsRenamed(
        {"a": "customer_a", "b": "customer_b"}
    )
