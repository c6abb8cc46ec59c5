"""Product and brand performance: best sellers, brand overlap, ABC classes and unsold products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import in_year
from tillwise.functions.logic import is_true
from tillwise.functions.sales import is_approved, is_dated, revenue
from tillwise.operators.groups import Groups, symmetrize_pairs
from tillwise.operators.joins import aggregate_by_key
from tillwise.operators.ordered import scan_in_order, sum_before, sum_overall
from tillwise.operators.partitions import estimate_partitions
from tillwise.operators.ranking import top_per_group
from tillwise.reports.customers import REPORTING_YEAR
from tillwise.schemas import INT, MONEY_TOTAL, ORDER_CUSTOMER, ORDERS, PRODUCTS
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize

# Cumulative revenue thresholds, in percent, for classes A and B.
ABC_LIMITS = (80, 95)


def top_products_per_state(shop: Shop, k: int = 5) -> DataFrame:
    """Return the top `k` products by approved units per state and product line, breaking ties by lowest id."""
    orders = shop.orders(
        where=is_approved(),
        customers=shop.customers("state", where=F.isnotnull("state")),
    )
    sales = shop.units_sold(
        shop.products("product_line", where=F.isnotnull("product_line")),
        orders,
        by=["state"],
    )
    top_products = top_per_group(
        sales, ["state", "product_line"], [F.desc("units"), "product_id"], k
    )
    return top_products.select("state", "product_line", "place", "product_id", "units")


def bestseller_reach(shop: Shop, k: int = 5) -> DataFrame:
    """Count customers per product line and industry by how many of the line's top `k` products they bought."""
    sales = shop.units_sold(
        shop.products("product_line", where=F.isnotnull("product_line"))
    )
    top_products = top_per_group(
        sales, ["product_line"], [F.desc("units"), "product_id"], k
    )
    # Materialize so Spark knows the table's size and can broadcast it to filter items before any shuffle.
    top_products = materialize(top_products.select("product_id", "product_line"))
    purchases = shop.ordered_products(shop.unique(ORDERS, "customer_id"), top_products)
    product_line = F.max("product_line").alias("product_line")
    return (
        aggregate_by_key(
            purchases,
            "customer_id",
            shop.hot_keys(ORDER_CUSTOMER),
            product_line,
            also=["product_id"],
        )
        .groupBy("customer_id", "product_line")
        .agg(F.count("*").cast(INT).alias("n_products"))
        .join(shop.customers("industry"), "customer_id")
        .groupBy("product_line", "industry", "n_products")
        .agg(F.count("*").alias("n_customers"))
    )


def industry_brand_gaps(shop: Shop) -> DataFrame:
    """For every ordered pair of industries, count the brands bought by both and by only the first.

    Purchases are deduplicated by industry and brand before pairs are generated.
    """
    orders = shop.orders(
        customers=shop.customers("industry", where=F.isnotnull("industry"))
    )
    purchases = shop.purchases(
        ["industry"], orders, shop.products("brand", where=F.isnotnull("brand"))
    )
    industry_brands = materialize(purchases.select("industry", "brand").distinct())
    industries = industry_brands.groupBy("industry").agg(F.count("*").alias("n_brands"))
    # Add every industry to a null-brand sentinel group so that pairs with no shared brands are still generated.
    memberships = industry_brands.unionByName(
        industries.select("industry"), allowMissingColumns=True
    )
    brands = Groups(
        memberships.select(
            F.to_json(F.struct("brand")).alias("group"),
            F.col("industry").alias("member"),
        )
    )
    shared_counts = (
        brands.pairs().groupBy("a", "b").agg((F.count("*") - 1).alias("n_shared"))
    )
    return (
        symmetrize_pairs(shared_counts, "industry", "other_industry")
        .join(industries, "industry")
        .select(
            "industry",
            "other_industry",
            "n_shared",
            (F.col("n_brands") - F.col("n_shared")).alias("n_exclusive"),
        )
    )


def product_abc_classes(shop: Shop) -> DataFrame:
    """Rank products with approved revenue and classify by cumulative share: A (first 80%), B (next 15%), C (rest)."""
    product_revenue = (
        shop.units_sold(shop.products("list_price"), shop.order_ids(is_approved()))
        .select("product_id", revenue("units").cast(MONEY_TOTAL).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = scan_in_order(
        product_revenue,
        [],
        [-F.col("revenue"), "product_id"],
        min_slices=estimate_partitions(shop.stored(PRODUCTS)),
        n_ahead=sum_before(F.lit(1)),
        earned_ahead=sum_before("revenue"),
        earned=sum_overall("revenue"),
    )
    below_a_limit, below_b_limit = (
        F.col("earned_ahead") * 100 < F.col("earned") * limit for limit in ABC_LIMITS
    )
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("n_ahead") + 1).alias("place"),
        (
            (F.col("earned_ahead") + F.col("revenue")).cast("double") / F.col("earned")
        ).alias("running_share"),
        F.when(below_a_limit, "A")
        .when(below_b_limit, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def unsold_products(shop: Shop, year: int = REPORTING_YEAR) -> DataFrame:
    """Return products with no approved, positive-quantity sale in `year`, and their last sale date in other years."""
    orders = shop.orders("order_date", where=is_approved() & is_dated())
    items = shop.items_of(orders, where=F.col("quantity") > 0)
    sales = shop.product_totals(
        items.withColumns(
            {
                "last_sold": F.col("order_date"),
                "sold_in_year": in_year("order_date", year),
            }
        ),
        F.max("last_sold").alias("last_sold"),
        F.bool_or("sold_in_year").alias("sold_in_year"),
    )
    products = shop.products("brand", "list_price").join(sales, "product_id", "left")
    return products.filter(~is_true(F.col("sold_in_year"))).drop("sold_in_year")
