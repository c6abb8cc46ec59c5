"""Fast data profiling for new imports, using fixed-size sketches to avoid shuffling table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import union_labelled
from tillwise.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillwise.shop import Shop

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14

PROFILED_KEYS = {
    ORDER_ITEMS: "product_id",
    PRODUCTS: "product_id",
    ORDERS: "customer_id",
}


def column_cardinality(shop: Shop) -> DataFrame:
    """Return non-null and approximate distinct counts per column, to identify key and categorical columns."""

    def profile_columns(df: DataFrame) -> DataFrame:
        # Hash values so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        hashed_df = df.select(
            *(
                F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
                for name in df.columns
            )
        )
        findings = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("n_values"),
                F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_PRECISION)).alias(
                    "approx_distinct"
                ),
            )
            for name in df.columns
        ]
        return hashed_df.agg(F.array(*findings).alias("findings")).select(
            F.inline("findings")
        )

    return union_labelled(
        "table_name",
        {table.raw_name: profile_columns(shop.stored(table)) for table in TABLES},
    )


def heavy_keys(shop: Shop, min_share: float = 0.01) -> DataFrame:
    """Return IDs that make up at least `min_share` of a key column's non-null values, such as fleet accounts."""
    heavy_hitters = {
        table.raw_name: _find_heavy_hitters(shop.stored(table), key, min_share)
        for table, key in PROFILED_KEYS.items()
    }
    return union_labelled("table_name", heavy_hitters)


def _find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find candidates with `freqItems` (no false negatives), then count only those in a second scan."""
    values = df.select(F.col(column).alias("key_value")).filter(
        F.col("key_value").isNotNull()
    )
    frequent_items = values.stat.freqItems(["key_value"], support=min_share / 2)
    # Safe to broadcast: there are at most 2 / min_share candidates.
    candidates = F.broadcast(
        frequent_items.select(F.explode("key_value_freqItems").alias("key_value"))
    )
    matched_df = values.join(candidates, "key_value", "left_semi")
    counts = matched_df.groupBy("key_value").agg(F.count("*").alias("approx_rows"))
    return counts.filter(
        F.try_divide("approx_rows", values.agg(F.count("*")).scalar()) >= min_share
    )
