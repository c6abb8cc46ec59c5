"""Product families and recommendations based on communities in the customer-product graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.sales import is_approved
from tillwise.models.propensity import CUT_OFF
from tillwise.operators.communities import find_communities
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.operators.ordered import scan_in_order, sum_before
from tillwise.operators.partitions import repartition_by_key
from tillwise.operators.ranking import top_per_group
from tillwise.schemas import TEXT
from tillwise.session import get_shuffle_partitions
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize

GLOBAL_AUDIENCE = "everyone"
PAGE_SIZE = 32


def product_families(shop: Shop) -> DataFrame:
    """Group the catalogue into families of products bought by the same customers.

    `family_id` is the ID of the family's product with the most buyers. `loyalty` is the fraction of
    a product's buyers assigned to the same community as the product. A product with no sales forms
    its own family and has a null `loyalty`.
    """
    purchases = _build_purchase_edges(shop, is_approved())
    communities = find_communities(purchases)
    labelled = lookup(
        purchases,
        communities.left.toDF("left", "favourite"),
        "left",
        find_hot_keys(purchases, "left"),
    )
    members = materialize(
        lookup(labelled, communities.right, "right", find_hot_keys(purchases, "right"))
        .groupBy("right", "community")
        .agg(
            F.count("*").alias("degree"),
            F.count_if(F.col("favourite") == F.col("community")).alias("n_ties"),
        )
    )
    top_product = F.min_by("right", F.struct(-F.col("degree"), "right"))
    families = members.groupBy("community").agg(
        top_product.alias("family_id"), F.count("*").alias("family_size")
    )
    sold_products = lookup(
        members, families, "community", find_hot_keys(members, "community")
    )
    return (
        shop.products()
        .join(
            sold_products.withColumnRenamed("right", "product_id"), "product_id", "left"
        )
        .select(
            "product_id",
            F.coalesce("family_id", "product_id").alias("family_id"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
            F.coalesce("degree", F.lit(0)).alias("n_buyers"),
            (F.col("n_ties") / F.col("degree")).alias("loyalty"),
        )
    )


def recommend_products(shop: Shop, cut_off: date = CUT_OFF, n: int = 10) -> DataFrame:
    """Recommend the top `n` unpurchased products to each customer who bought before `cut_off`.

    Products are ranked by buyer count within the customer's community, falling back to the
    global ranking. For a customer who has bought k products, only the first k + `n` entries of
    a ranking are needed. The cost therefore scales with the number of purchases rather than
    customers times products, and the result is identical to scanning the full ranking.
    """
    purchases = _build_purchase_edges(
        shop, is_approved() & (F.col("order_date") < cut_off)
    )
    customer_labels = find_communities(purchases).left.select(
        "left", F.col("community").cast(TEXT).alias("taste")
    )
    pages = _build_ranking_pages(purchases, customer_labels)

    ranking_sizes = pages.groupBy(F.col("audience").alias("taste")).agg(
        F.sum(F.size("entries")).alias("n_ranked")
    )
    limits = (
        purchases.groupBy("left")
        .agg((F.count("*") + n).alias("n_needed"))
        .join(customer_labels, "left")
    )
    limits = lookup(
        limits, ranking_sizes, "taste", find_hot_keys(customer_labels, "taste")
    )
    needs_fallback = F.col("n_ranked") < F.col("n_needed")
    page_requests = materialize(
        limits.withColumn(
            "audience",
            F.explode(
                F.array_compact(
                    F.array("taste", F.when(needs_fallback, GLOBAL_AUDIENCE))
                )
            ),
        )
        .withColumn(
            "page",
            F.explode(
                F.sequence(F.lit(0), F.floor((F.col("n_needed") - 1) / PAGE_SIZE))
            ),
        )
        .select("left", "n_needed", _page_key().alias("page_key"))
        .repartition(get_shuffle_partitions(shop.spark), "left", "page_key")
    )
    # The left join stops Spark from broadcasting the requests, which would put all first-page lookups in one task.
    ranked_entries = (
        lookup(
            page_requests,
            pages,
            "page_key",
            find_hot_keys(page_requests, "page_key"),
            "left",
        )
        .select("left", "n_needed", "audience", F.inline_outer("entries"))
        .filter(F.col("rank") < F.col("n_needed"))
        .select(
            "left",
            "right",
            "rank",
            (F.col("audience") != GLOBAL_AUDIENCE).alias("is_own"),
        )
    )
    candidates = (
        repartition_by_key(ranked_entries, "left", "right", sized_for=purchases)
        .groupBy("left", "right")
        .agg(
            F.min(F.when(F.col("is_own"), F.col("rank"))).alias("own_rank"),
            F.min("rank").alias("rank"),
        )
        .join(purchases, ["left", "right"], "left_anti")
    )
    top_candidates = top_per_group(
        candidates, ["left"], [F.asc_nulls_last("own_rank"), "rank"], n
    )
    return top_candidates.select(
        F.col("left").alias("customer_id"), "place", F.col("right").alias("product_id")
    )


def _build_purchase_edges(shop: Shop, condition: Column) -> DataFrame:
    """Materialize the edges from customers (`left`) to the products they bought (`right`)."""
    purchases = shop.purchases(["customer_id"], shop.orders(where=condition))
    return materialize(
        purchases.select(
            F.col("customer_id").alias("left"), F.col("product_id").alias("right")
        )
    )


def _build_ranking_pages(purchases: DataFrame, customer_labels: DataFrame) -> DataFrame:
    """Rank purchased products by descending buyer count, per community and globally, and paginate the rankings."""
    popularity = (
        lookup(purchases, customer_labels, "left", find_hot_keys(purchases, "left"))
        .withColumn(
            "audience",
            F.explode(F.array_compact(F.array("taste", F.lit(GLOBAL_AUDIENCE)))),
        )
        .groupBy("audience", "right")
        .count()
    )
    ranked = scan_in_order(
        popularity, ["audience"], [-F.col("count"), "right"], rank=sum_before(F.lit(1))
    )
    return materialize(
        ranked.withColumn("page", F.floor(F.col("rank") / PAGE_SIZE))
        .groupBy("audience", _page_key().alias("page_key"))
        .agg(F.collect_list(F.struct("rank", "right")).alias("entries"))
    )


def _page_key() -> Column:
    return F.concat_ws("/", "audience", "page")
