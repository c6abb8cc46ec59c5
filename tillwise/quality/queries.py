"""Entry points for audits, profiles and quality gates on a directory of raw tables (Parquet or CSV imports)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.constraints import ConstraintViolation
from tillwise.operators.joins import union_labelled
from tillwise.quality import audits, catalogue, profiles, spelling
from tillwise.schemas import TABLES, Table
from tillwise.session import run_concurrently
from tillwise.shop import Shop
from tillwise.sources.store import TableStore

logger = logging.getLogger(__name__)


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs in the raw catalogue with a summary of their conflicting values."""
    return catalogue.duplicate_product_ids(Shop.open_raw(spark, data_dir))


def duplicate_product_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brand revenue across product deduplication rules."""
    return catalogue.duplicate_product_impact(Shop.open_raw(spark, data_dir))


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in each raw table, distinguishing exact duplicates from conflicts."""
    return audits.key_uniqueness(Shop.open_raw(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each raw table."""
    return audits.repeated_keys(Shop.open_raw(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column of the raw tables."""
    return audits.missing_values(Shop.open_raw(spark, data_dir))


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child rows with zero, one or multiple parent rows."""
    return audits.referential_integrity(Shop.open_raw(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced customer, order and product IDs that are missing from their parent tables."""
    return audits.dangling_references(Shop.open_raw(spark, data_dir))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with no matching order."""
    return audits.orphan_order_items(Shop.open_raw(spark, data_dir))


def value_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of report assumptions about dates, quantities and prices."""
    return audits.value_rules(Shop.open_raw(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values that differ from their standard spelling only in case or surrounding spaces."""
    return spelling.spelling_variants(Shop.open_raw(spark, data_dir))


def misspelt_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates where a misspelt status makes the daily online order count incorrect."""
    return spelling.misspelt_online_orders(Shop.open(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that make up at least 1% of a key column's non-null values."""
    return profiles.heavy_keys(Shop.open_raw(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    return profiles.column_cardinality(Shop.open_raw(spark, data_dir))


def _try_publish_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    publish: Callable[[TableStore, Mapping[Table, DataFrame]], None],
    results_table: str,
) -> DataFrame:
    output_store = TableStore.open(spark, output_dir)

    def try_publish_layer(layer: str) -> tuple[str, DataFrame]:
        source = (
            Shop.open(spark, data_dir).cleaned_once()
            if layer == "clean"
            else Shop.open_raw(spark, data_dir)
        )
        store = TableStore(spark, f"{output_store.folder}/{layer}")
        try:
            publish(store, {table: source.stored(table) for table in TABLES})
        except ConstraintViolation as exc:
            logger.warning("refused to publish from the %s layer: %s", layer, exc)
        return layer, store.read(results_table)

    return union_labelled(
        "layer", dict(run_concurrently(spark, try_publish_layer, ["raw", "clean"]))
    )
