"""Order line facts, revenue rollups and sales trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.numbers import coalesce_zero, total
from tillwise.functions.sales import is_approved, is_dated, margin, sum_money, revenue
from tillwise.operators.constraints import ConstraintViolation
from tillwise.plans.monthly_load import MONTH_COLUMN, month_partition
from tillwise.schemas import MONEY_TOTAL
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize
from tillwise.sources.store import TableStore

FACT_TABLE = "order_line_facts"
DAYS_PER_WEEK = 7
ACTIVE_WINDOW_DAYS = 28


def order_line_facts(shop: Shop) -> DataFrame:
    """Build one denormalized row per clean item, with order, customer and product attributes, revenue and margin."""
    orders = shop.orders(
        "order_date",
        "status",
        "is_online",
        customers=shop.customers("industry", "state"),
    )
    products = shop.products("brand", "product_line", "list_price", "standard_cost")
    return shop.items("quantity", orders=orders, products=products).select(
        "order_id",
        "item_no",
        "order_date",
        "status",
        "is_online",
        "customer_id",
        "industry",
        "state",
        "product_id",
        "brand",
        "product_line",
        "quantity",
        revenue().cast(MONEY_TOTAL).alias("revenue"),
        margin().cast(MONEY_TOTAL).alias("margin"),
    )


def publish_order_line_facts(store: TableStore, shop: Shop) -> DataFrame:
    """Publish the fact table partitioned by order month, after checking the row count for join loss or fan-out."""
    staged = store.stage(
        FACT_TABLE,
        order_line_facts(shop).withColumn(MONTH_COLUMN, month_partition()),
        partition_by=MONTH_COLUMN,
    )
    item_counts = (
        shop.items_of(None)
        .groupBy("product_id")
        .count()
        .join(shop.products(), "product_id", "left_semi")
    )
    n_written = staged.rows.count()
    n_items = item_counts.agg(total("count")).first()[0]
    if n_written != n_items:
        raise ConstraintViolation(
            f"table {FACT_TABLE} has {n_written} rows for {n_items} clean items"
        )
    store.commit(staged)
    return store.read(FACT_TABLE).drop(MONTH_COLUMN)


def revenue_rollup(shop: Shop) -> DataFrame:
    """Aggregate approved orders, units, revenue and margin by brand and product line, by brand, and in total.

    `grain` distinguishes a subtotal from a group whose brand or product line is null.
    """
    products = shop.products("brand", "product_line", "list_price", "standard_cost")
    items = shop.items(
        "quantity", orders=shop.orders(where=is_approved()), products=products
    )
    # Items are already partitioned by order, so the aggregation and window need no extra shuffle.
    per_order = items.groupBy("order_id", "brand", "product_line").agg(
        total("quantity").alias("units"),
        sum_money(revenue()).alias("revenue"),
        sum_money(margin()).alias("margin"),
    )
    # Flag the first row per order and per (order, brand) to make the distinct order counts additive.
    order_window = Window.partitionBy("order_id").orderBy("brand")
    row_number = F.row_number().over(order_window)
    brand_rank = F.rank().over(order_window)
    measures = [F.sum(name).alias(name) for name in ("units", "revenue", "margin")]
    totals = (
        per_order.withColumns(
            {"opens_order": row_number == 1, "opens_brand": row_number == brand_rank}
        )
        .groupBy("brand", "product_line")
        .agg(
            F.count_if("opens_order").alias("n_total"),
            F.count_if("opens_brand").alias("n_brand"),
            F.count("*").alias("n_line"),
            *measures,
        )
    )

    def by_grain(
        grand_total: Column | str, per_brand: Column | str, per_line: Column | str
    ) -> Column:
        brand_rolled_up = F.grouping("brand") == 1
        line_rolled_up = F.grouping("product_line") == 1
        return (
            F.when(brand_rolled_up, grand_total)
            .when(line_rolled_up, per_brand)
            .otherwise(per_line)
        )

    grain = by_grain("total", "brand", "line")
    n_orders = by_grain(F.sum("n_total"), F.sum("n_brand"), F.sum("n_line"))
    rollup = totals.rollup("brand", "product_line").agg(
        grain.alias("grain"), n_orders.alias("n_orders"), *measures
    )
    return rollup.select(
        "grain", "brand", "product_line", "n_orders", "units", "revenue", "margin"
    )


def monthly_brand_growth(shop: Shop) -> DataFrame:
    """Compute each brand's monthly approved revenue, growth over the previous calendar month and year-to-date total."""
    products = shop.products("brand", "list_price", where=F.isnotnull("brand"))
    orders = shop.orders("order_date", where=is_approved() & is_dated())
    monthly = (
        shop.units_sold(
            products, orders, by=[month_start("order_date").alias("order_month")]
        )
        .groupBy("brand", "order_month")
        .agg(sum_money(revenue("units")).alias("revenue"))
    )
    # After aggregation each brand has one row per month, so the window partitions are small.
    window = Window.partitionBy("brand").orderBy("order_month")
    ytd_window = Window.partitionBy("brand", F.year("order_month")).orderBy(
        "order_month"
    )
    is_consecutive = F.lag("order_month").over(window) == F.add_months(
        "order_month", -1
    )
    prev_revenue = F.col("previous_revenue")
    return (
        monthly.withColumn(
            "previous_revenue",
            coalesce_zero(F.when(is_consecutive, F.lag("revenue").over(window))),
        )
        .withColumn(
            "growth",
            F.when(
                prev_revenue > 0,
                (F.col("revenue") - prev_revenue).cast("double") / prev_revenue,
            ),
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def daily_order_trend(shop: Shop) -> DataFrame:
    """Count approved orders for every calendar day, with a rolling 7-day total and 28-day active customers.

    Each of a customer's order dates starts a span that lasts until their next one, capped at 28 days.
    A customer's spans never overlap, so summing them gives an exact distinct count, and only daily
    aggregates are exploded across the window.
    """
    order_days = (
        shop.orders("order_date", "is_online", where=is_approved() & is_dated())
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("n_orders"), F.count_if("is_online").alias("n_online"))
    )
    # Window partitions are bounded: each customer has at most one row per day.
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    spans = materialize(
        order_days.withColumn(
            "span",
            F.least(
                F.datediff(next_order_date, "order_date"), F.lit(ACTIVE_WINDOW_DAYS)
            ),
        )
        .groupBy("order_date", "span")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_orders", "n_online")),
            F.count("*").alias("n_customers"),
        )
    )
    day_offset = F.col("age")
    daily = (
        spans.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_WINDOW_DAYS - 1)))
        )
        .groupBy(F.date_add("order_date", day_offset).alias("order_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("n_orders"))).alias("n_orders"),
            F.sum(F.when(day_offset == 0, F.col("n_online"))).alias("n_online"),
            F.sum(F.when(day_offset < DAYS_PER_WEEK, F.col("n_orders"))).alias(
                "orders_7d"
            ),
            F.sum(F.when(day_offset < F.col("span"), F.col("n_customers"))).alias(
                "customers_28d"
            ),
        )
    )
    date_range = spans.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return (
        date_range.select(F.explode("days").alias("order_date"))
        .join(daily, "order_date", "left")
        .fillna(0)
    )
