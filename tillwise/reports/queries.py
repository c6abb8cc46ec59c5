"""Entry points for the standard reports on a data directory. `parameters` overrides a report's defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.reports.standard import Parameters, run_report
from tillwise.shop import Shop


def high_cost_brands(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return brands with a high sales volume of high-cost products."""
    return run_report("high_cost_brands", Shop.open(spark, data_dir), parameters)


def high_cost_products(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return high-cost products with a high sales volume."""
    return run_report("high_cost_products", Shop.open(spark, data_dir), parameters)


def daily_online_orders(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Count approved online orders and distinct customers per day."""
    return run_report("daily_online_orders", Shop.open(spark, data_dir), parameters)


def role_ages_today(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return senior IT staff and financial services leads with their current age."""
    return run_report("role_ages_today", Shop.open(spark, data_dir), parameters)


def role_ages_at_date(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return senior IT staff and financial services leads with their age at the start of the reporting year."""
    return run_report("role_ages_at_date", Shop.open(spark, data_dir), parameters)


def exclusive_brands(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return brands purchased by financial services customers but not by IT customers."""
    return run_report("exclusive_brands", Shop.open(spark, data_dir), parameters)


def above_average_buyers(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return buyers of the top three brands whose valuation exceeds their state's mean."""
    return run_report("above_average_buyers", Shop.open(spark, data_dir), parameters)


def offline_car_owners(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return car owners outside the mass segment with no online orders in the reporting year."""
    return run_report("offline_car_owners", Shop.open(spark, data_dir), parameters)


def offline_car_owners_rolling(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return car owners outside the mass segment with no online orders in the 12 months up to the latest order."""
    return run_report(
        "offline_car_owners_rolling", Shop.open(spark, data_dir), parameters
    )


def top_road_buyers_exactly_two(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return IT customers who bought exactly two of the five highest-priced Road products."""
    return run_report(
        "top_road_buyers_exactly_two", Shop.open(spark, data_dir), parameters
    )


def top_road_buyers_at_least_two(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return IT customers who bought at least two of the five highest-priced Road products."""
    return run_report(
        "top_road_buyers_at_least_two", Shop.open(spark, data_dir), parameters
    )


def high_value_customers(
    spark: SparkSession, data_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return IT and health customers with a high approved order count and high revenue."""
    return run_report("high_value_customers", Shop.open(spark, data_dir), parameters)
