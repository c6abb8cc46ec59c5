"""Customer segmentation reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import completed_years, in_year, utc_date
from tillwise.functions.logic import all_of, any_of
from tillwise.functions.sales import is_approved, sum_money
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.reports.brands import top_brands
from tillwise.schemas import CUSTOMER, ITEM_ORDER, ORDERS
from tillwise.shop import Shop

REPORTING_YEAR = 2017
MASS_SEGMENT = "Mass Customer"
# Pairs of an industry and a LIKE pattern for the job title.
SENIOR_ROLES = (("IT", "Senior%"), ("Financial Services", "Lead%"))
HIGH_VALUE_INDUSTRIES = ("IT", "Health")
HIGH_ACTIVITY_THRESHOLD = 8
HIGH_REVENUE_THRESHOLD = 50_000


def customers_by_role(
    shop: Shop,
    roles: Sequence[Sequence[str]] = SENIOR_ROLES,
    as_of: date | str | None = None,
    min_age: int | None = None,
) -> DataFrame:
    """Return customers matching any of `roles`, with their age in whole years on `as_of` (default: today in UTC)."""
    matches_role = any_of(
        (F.col("industry") == industry) & F.col("job_title").like(title)
        for industry, title in roles
    )
    as_of_date = (
        utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of).cast("date")
    )
    customers = shop.customers(
        "industry", "job_title", "dob", where=matches_role
    ).select(
        "customer_id",
        "industry",
        "job_title",
        as_of_date.alias("as_of"),
        completed_years(F.col("dob"), as_of_date).alias("age"),
    )
    return customers if min_age is None else customers.filter(F.col("age") >= min_age)


def above_average_buyers(
    shop: Shop,
    brands: Sequence[str] | None = None,
    n_brands: int = 3,
    active: Column | None = None,
    top: int | None = None,
    order_filter: Column | None = None,
) -> DataFrame:
    """Return top-brand buyers whose valuation exceeds their state's mean, with order counts for those brands.

    Uses `brands` if given, otherwise the top `n_brands` by units sold. The mean covers *all* of a
    state's customers, regardless of purchases or the `active` customer predicate. If `top` is set,
    only that many customers with the most orders are returned.
    """
    if brands is None:
        top_brands_df = F.broadcast(top_brands(shop, n_brands, order_filter))
        products = (
            shop.products("brand")
            .join(top_brands_df, "brand", "left_semi")
            .select("product_id")
        )
    else:
        products = shop.products(where=F.col("brand").isin(list(brands)))

    has_state_and_valuation = (
        F.col("state").isNotNull() & F.col("valuation").isNotNull()
    )
    state_totals = (
        shop.customers("state", "valuation", where=has_state_and_valuation)
        .groupBy("state")
        .agg(F.sum("valuation").alias("state_total"), F.count("*").alias("state_size"))
    )
    candidates = shop.customers(
        "state", "valuation", where=all_of([has_state_and_valuation, active])
    )
    # Multiply instead of dividing to avoid rounding the mean.
    above_average_df = lookup(
        candidates, state_totals, "state", find_hot_keys(shop.stored(CUSTOMER), "state")
    ).filter(F.col("valuation") * F.col("state_size") > F.col("state_total"))

    purchases = shop.ordered_products(_order_buyers(shop, order_filter), products)
    buyers = purchases.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders")
    )
    result = above_average_df.join(buyers, "customer_id").select(
        "customer_id", "state", "valuation", "n_orders"
    )
    return (
        result
        if top is None
        else result.orderBy(F.desc("n_orders"), "customer_id").limit(top)
    )


def offline_car_owners(
    shop: Shop,
    year: int | None = REPORTING_YEAR,
    excluded_segment: str = MASS_SEGMENT,
    order_filter: Column | None = None,
) -> DataFrame:
    """Return car owners outside `excluded_segment` with no online orders in `year`, even if they never ordered.

    With `year=None`, uses the trailing 12 months up to the latest order from any known customer.
    """
    if year is None:
        in_period = F.col("order_date") > F.add_months(_latest_order_date(shop), -12)
    else:
        in_period = in_year("order_date", year)
    online_orders = shop.stored(ORDERS).filter(
        all_of([F.col("is_online"), in_period, order_filter])
    )
    owners = shop.customers(
        "full_name",
        "segment",
        where=F.col("owns_car") & (F.col("segment") != excluded_segment),
    )
    return owners.join(
        online_orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def top_product_buyers(
    shop: Shop,
    industry: str = "IT",
    line: str = "Road",
    k: int = 5,
    n: int = 2,
    exact: bool = True,
    rank_by: str = "list_price",
    order_filter: Column | None = None,
) -> DataFrame:
    """Return customers in `industry` who bought `n` distinct products from a product line's top `k`.

    With `exact=False`, `n` is a minimum. `rank_by` is a product column, or "units" to rank by
    units sold. Ties are broken by ascending product ID.
    """
    in_product_line = F.col("product_line") == line
    if rank_by == "units":
        products = shop.units_sold(
            shop.products(where=in_product_line), shop.order_ids(order_filter)
        )
    else:
        products = shop.products(rank_by, where=in_product_line)
    top_products = F.broadcast(
        products.orderBy(F.desc_nulls_last(rank_by), "product_id")
        .limit(k)
        .select("product_id")
    )

    purchases = shop.ordered_products(_order_buyers(shop, order_filter), top_products)
    buyers = purchases.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("n_products")
    )
    count_filter = F.col("n_products") == n if exact else F.col("n_products") >= n
    return shop.customers("full_name", where=F.col("industry") == industry).join(
        buyers.filter(count_filter), "customer_id"
    )


def high_value_customers(
    shop: Shop,
    industries: Sequence[str] = HIGH_VALUE_INDUSTRIES,
    min_orders: int = HIGH_ACTIVITY_THRESHOLD,
    min_revenue: float = HIGH_REVENUE_THRESHOLD,
    price: str = "list_price",
    order_filter: Column | None = None,
) -> DataFrame:
    """Return customers in `industries` with at least `min_orders` approved orders and revenue above `min_revenue`.

    Includes all sales channels but excludes orders without items. `price` is the product column
    to use as the unit price.
    """
    customers = shop.customers(
        "industry", where=F.col("industry").isin(list(industries))
    )
    orders = shop.orders(
        where=all_of([is_approved(), order_filter]), customers=customers
    )
    return (
        shop.items("quantity", orders=orders, products=shop.products(price))
        .groupBy("customer_id", "industry")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            sum_money(F.col("quantity") * F.col(price)).alias("revenue"),
        )
        .filter((F.col("n_orders") >= min_orders) & (F.col("revenue") > min_revenue))
    )


def _order_buyers(shop: Shop, order_filter: Column | None) -> DataFrame:
    return shop.unique(ORDERS, "customer_id", where=order_filter, joined_by=ITEM_ORDER)


def _latest_order_date(shop: Shop) -> Column:
    last_order_dates = (
        shop.stored(ORDERS)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"))
    )
    return (
        last_order_dates.join(shop.customers(), "customer_id", "left_semi")
        .agg(F.max("last_order"))
        .scalar()
    )
