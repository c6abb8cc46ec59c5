"""Analytics queries over the tables in `data_dir`. Queries that publish a table write it to `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.analytics import baskets, customers, estimates, movements, products, sales
from tillwise.shop import Shop
from tillwise.sources.store import TableStore


def order_line_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized fact table of order lines with customer, product, revenue and margin."""
    return sales.publish_order_line_facts(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue and margin by brand and product line, with subtotals and a grand total."""
    return sales.revenue_rollup(Shop.open(spark, data_dir))


def monthly_brand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's month-over-month revenue growth and year-to-date revenue."""
    return sales.monthly_brand_growth(Shop.open(spark, data_dir))


def daily_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved orders for every calendar day, with a rolling 7-day total and 28-day active customers."""
    return sales.daily_order_trend(Shop.open(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, growing, declining and lapsed customers."""
    return movements.revenue_bridge(Shop.open(spark, data_dir))


def unusual_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a state's order count is anomalously high or low for the weekday."""
    return movements.unusual_order_days(Shop.open(spark, data_dir))


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per state and product line."""
    return products.top_products_per_state(Shop.open(spark, data_dir))


def industry_brand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of industries, count the brands bought by both and by only the first."""
    return products.industry_brand_gaps(Shop.open(spark, data_dir))


def bestseller_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per product line and industry by how many best sellers they bought."""
    return products.bestseller_reach(Shop.open(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes at 80 and 95 percent of cumulative revenue."""
    return products.product_abc_classes(Shop.open(spark, data_dir))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products without an approved sale in the reporting year."""
    return products.unsold_products(Shop.open(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought in the same order, with confidence and lift."""
    return baskets.bought_together(Shop.open(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return baskets.frequent_product_sets(Shop.open(spark, data_dir))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.copurchase_rank(Shop.open(spark, data_dir))


def customer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per customer with their orders, channel, revenue and top brand."""
    summary = customers.customer_summary(Shop.open(spark, data_dir))
    return TableStore.open(spark, output_dir).save("customer_summary", summary)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(Shop.open(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(Shop.open(spark, data_dir))


def reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between orders for each repeat buyer and flag overdue buyers."""
    return customers.reorder_gaps(Shop.open(spark, data_dir))


def state_valuation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of valuations per state."""
    return customers.state_valuation_profile(Shop.open(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience sizes by age, segment and car ownership, with all subtotals."""
    return customers.audience_cube(Shop.open(spark, data_dir))


def approx_brand_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and all-time distinct buyers per brand from stored sketches."""
    sketches = estimates.publish_buyer_sketches(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )
    by_month = estimates.estimate_brand_buyers(
        sketches, F.date_format("month", "yyyy-MM")
    )
    return by_month.union(estimates.estimate_brand_buyers(sketches, F.lit("all")))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per industry."""
    return estimates.estimate_order_value_quantiles(Shop.open(spark, data_dir))
