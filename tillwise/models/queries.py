"""Model entry points that read tables from `data_dir`. Any saved model or table is written to `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import costs, forecast, lifetime, propensity, segments, tastes
from tillwise.shop import Shop
from tillwise.sources.store import TableStore


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue into families of products bought by the same customers."""
    return tastes.product_families(Shop.open(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten recommendations per buyer, excluding products they already bought."""
    recommendations = tastes.recommend_products(Shop.open(spark, data_dir))
    return TableStore.open(spark, output_dir).save("recommendations", recommendations)


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_clusters(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each buyer's probability of ordering again within three months."""
    return propensity.predict_repeat_purchase(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each new order's probability of being cancelled rather than approved."""
    return propensity.predict_cancellation(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )


def impute_online_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the sales channel of orders whose online flag is missing."""
    return propensity.impute_online_flag(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )


def impute_standard_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product costs."""
    return costs.impute_standard_cost(Shop.open(spark, data_dir))


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily approved online orders per state for the four weeks after the reporting year."""
    return forecast.forecast_daily_orders(Shop.open(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's expected margin over their remaining lifetime with the shop."""
    return lifetime.customer_lifetime_value(Shop.open(spark, data_dir))
