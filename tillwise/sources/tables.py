"""Parquet input tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.schemas import ChangeFeed


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, feed: ChangeFeed) -> DataFrame:
    """Read a change feed stored in the same directory as the raw tables."""
    return read_table(spark, base_dir, feed.name, feed.schema)


def require_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the declared columns from `df`, or raise `SchemaMismatchError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*schema.names)
