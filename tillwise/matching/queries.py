"""Entry points that run the matching jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.matching import customers, products
from tillwise.shop import Shop


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate customers, allowing for typos in the name."""
    return customers.near_duplicate_customers(Shop.open(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's accounts to their lowest customer id and count their combined orders."""
    return customers.duplicate_customer_groups(Shop.open(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who bought nearly the same products."""
    return customers.similar_customers(Shop.open(spark, data_dir))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids with identical attributes in the raw catalogue under their lowest id."""
    return products.product_alias_groups(Shop.open(spark, data_dir))
