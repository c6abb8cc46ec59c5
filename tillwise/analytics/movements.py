"""Revenue change attribution and order volume anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.numbers import coalesce_zero
from tillwise.functions.sales import is_approved, is_dated, sum_money, revenue
from tillwise.schemas import MONEY_TOTAL
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize


def revenue_bridge(shop: Shop) -> DataFrame:
    """Compute monthly approved revenue and break down its month-over-month change by customer activity.

    A customer is active in a month with an approved order, with or without items. The change
    is attributed to new customers, reactivation, increased spend, decreased spend and churn.
    The five components sum exactly to the total change.
    """
    orders = shop.orders("order_date", where=is_approved() & is_dated())
    orders = materialize(
        orders.select(
            "order_id", "customer_id", month_start("order_date").alias("order_month")
        )
    )
    items = shop.items("quantity", orders=orders, products=shop.products("list_price"))
    amounts = items.select("customer_id", "order_month", revenue().alias("amount"))
    monthly_spend = (
        amounts.unionByName(orders.drop("order_id"), allowMissingColumns=True)
        .groupBy("customer_id", "order_month")
        .agg(sum_money("amount").alias("spend"))
    )

    # Window partitions are bounded: each customer has at most one row per month.
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    prev_active_month, prev_spend = (
        F.lag(name).over(customer_window) for name in ("order_month", "spend")
    )
    movement = (
        F.when(F.isnull(prev_active_month), "from_new")
        .when(prev_active_month < F.add_months("order_month", -1), "from_returning")
        .when(F.col("spend") > prev_spend, "from_growth")
        .otherwise("from_decline")
    )
    retained = coalesce_zero(
        F.when(prev_active_month == F.add_months("order_month", -1), prev_spend)
    )
    components = ["from_new", "from_returning", "from_growth", "from_decline"]
    spend_delta = F.col("spend") - F.col("retained")
    totals = materialize(
        monthly_spend.withColumns({"movement": movement, "retained": retained})
        .groupBy("order_month")
        .agg(
            sum_money("spend").alias("revenue"),
            sum_money("retained").alias("retained"),
            *(
                sum_money(F.when(F.col("movement") == name, spend_delta)).alias(name)
                for name in components
            ),
        )
    )

    months = totals.agg(
        F.sequence(
            F.min("order_month"), F.max("order_month"), F.expr("INTERVAL 1 MONTH")
        ).alias("all")
    )
    prev_revenue = totals.select(
        F.add_months("order_month", 1).alias("order_month"),
        F.col("revenue").alias("before"),
    )
    month_spine = months.select(F.explode("all").alias("order_month"))
    return (
        month_spine.join(totals, "order_month", "left")
        .join(prev_revenue, "order_month", "left")
        .select(
            "order_month",
            *(coalesce_zero(name).alias(name) for name in ("revenue", *components)),
            # Churned revenue: last month's spend by customers who are inactive this month, as a negative amount.
            (coalesce_zero("retained") - coalesce_zero("before"))
            .cast(MONEY_TOTAL)
            .alias("from_lapsed"),
        )
    )


def unusual_order_days(shop: Shop, n_weeks: int = 8, min_score: float = 4) -> DataFrame:
    """Detect days on which a state's order count, across all statuses, is anomalously high or low for the weekday.

    `usual` is the median for the same weekday over the previous `n_weeks`, counting days without orders as
    0. `score` is the difference in Poisson standard deviations. Each state is scored from `n_weeks` after
    its first order through the shop's latest order, so a state whose orders stop is still detected.
    """
    orders = shop.orders(
        "order_date", where=is_dated(), customers=shop.customers("state")
    )
    counts = materialize(
        orders.groupBy("state", F.unix_date("order_date").alias("order_day")).count()
    )

    # Partitions of both windows are bounded: each state has at most one row per day.
    next_order_day = F.lead("order_day").over(
        Window.partitionBy("state").orderBy("order_day")
    )
    spans = counts.withColumn(
        "until",
        F.coalesce(
            next_order_day - 1, F.lit(counts.agg(F.max("order_day")).first()[0])
        ),
    )
    daily = spans.withColumn("day", F.explode(F.sequence("order_day", "until")))
    daily = daily.withColumn(
        "n_orders",
        F.when(F.col("day") == F.col("order_day"), F.col("count")).otherwise(0),
    )
    weekday_window = (
        Window.partitionBy("state", F.pmod("day", F.lit(7)))
        .orderBy("day")
        .rowsBetween(-n_weeks, -1)
    )
    daily = daily.withColumn(
        "earlier", F.sort_array(F.collect_list("n_orders").over(weekday_window))
    )

    baseline = (
        F.get("earlier", (n_weeks - 1) // 2) + F.get("earlier", n_weeks // 2)
    ) / 2
    score = (F.col("n_orders") - baseline) / F.sqrt(F.greatest(baseline, F.lit(1.0)))
    return daily.filter(
        (F.size("earlier") == n_weeks) & (F.abs(score) > min_score)
    ).select(
        "state",
        F.date_from_unix_date("day").alias("order_date"),
        "n_orders",
        baseline.alias("usual"),
        score.alias("score"),
    )
