"""Detect and standardize categorical values that equality filters miss due to case or surrounding spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import total
from tillwise.functions.text import folded
from tillwise.operators.joins import find_hot_keys, lookup, union_all, union_labelled
from tillwise.reports.orders import daily_online_orders
from tillwise.schemas import CUSTOMER, ORDERS, PRODUCTS, Table
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize

CATEGORY_COLUMNS = {
    CUSTOMER: ("industry", "segment", "state"),
    PRODUCTS: ("brand", "product_line"),
    ORDERS: ("status",),
}


def spelling_variants(shop: Shop) -> DataFrame:
    """Return spelling variants of categorical values, with the most frequent spelling as `standard`."""
    values = union_all(
        shop.stored(table).unpivot([], list(columns), "column_name", "spelling")
        for table, columns in CATEGORY_COLUMNS.items()
    )
    # Aggregate first so that only distinct spellings need to be normalized.
    counts = materialize(
        values.groupBy("column_name", "spelling").agg(F.count("*").alias("n_rows"))
    )
    spellings = counts.withColumn("word", folded("spelling"))
    standard_spellings = spellings.groupBy("column_name", "word").agg(
        F.min_by("spelling", F.struct(-F.col("n_rows"), "spelling")).alias("standard")
    )
    return (
        spellings.join(standard_spellings, ["column_name", "word"])
        .filter(F.col("spelling") != F.col("standard"))
        .select("column_name", "spelling", "standard", "n_rows")
    )


def with_standard_spellings(shop: Shop) -> Shop:
    """Return a `Shop` with standardized categorical values, usable as input to any report."""
    variants = materialize(spelling_variants(shop))

    def read_standardized(table: Table) -> DataFrame:
        source_df = shop.stored(table)
        if table not in CATEGORY_COLUMNS:
            return source_df
        # Duplicates are retained, so add the source partition ID to spread them across the join's salt buckets.
        df = source_df.withColumn("_split", F.spark_partition_id())
        for column in CATEGORY_COLUMNS[table]:
            mapping_df = variants.filter(F.col("column_name") == column).select(
                F.col("spelling").alias(column), "standard"
            )
            df = lookup(
                df, mapping_df, column, find_hot_keys(source_df, column), "left"
            )
            df = df.withColumn(column, F.coalesce("standard", column)).drop("standard")
        return df.select(*source_df.columns)

    return Shop(shop.spark, read_standardized, cleaned=shop.cleaned)


def misspelt_online_orders(shop: Shop) -> DataFrame:
    """Return dates whose approved online order count changes after standardizing status values."""
    reports = {"n_reported": shop, "n_standardized": with_standard_spellings(shop)}
    daily_orders = union_labelled(
        "report",
        {name: daily_online_orders(source) for name, source in reports.items()},
    )
    counts = [
        total(F.when(F.col("report") == name, F.col("n_orders"))).alias(name)
        for name in reports
    ]
    return (
        daily_orders.groupBy("order_date")
        .agg(*counts)
        .filter(F.col("n_reported") != F.col("n_standardized"))
    )
