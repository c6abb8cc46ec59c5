"""Catalog registration of published tables and their key metadata, so other sessions can query them by name.

Tables are registered as external. Each points to a single folder containing exactly its current
rows, so registering a new version does not move or delete any files. Other applications can see
the tables if the session is connected to a shared metastore.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.constraints import ConstraintViolation
from tillwise.operators.joins import union_labelled
from tillwise.plans.clean_layer import stage_from_raw_tables
from tillwise.schemas import PRODUCTS, RELATIONSHIPS, TABLES, TEXT
from tillwise.shop import Shop
from tillwise.sources.files import Location
from tillwise.sources.store import TableStore

IMPORTED_PRODUCTS = "product"
TABLE_NAMES = (*(table.name for table in TABLES), IMPORTED_PRODUCTS)

# Parquet tables do not support constraints, so keys are recorded in these table properties.
PRIMARY_KEY_PROPERTY = "tillwise.primary_key"
REFERENCES_PROPERTY_PREFIX = "tillwise.references."


def publish_database(store: TableStore, shop: Shop, database: str) -> None:
    """Publish the clean layer and the raw products table, and register all five tables in `database`.

    Nothing is registered if a key constraint is violated. An existing managed table or view with
    a conflicting name is not owned by this job and is never replaced.
    """
    spark = store.spark
    for name in TABLE_NAMES:
        full_name = _quote_identifier(database, name)
        if (
            spark.catalog.tableExists(full_name)
            and spark.catalog.getTable(full_name).tableType != "EXTERNAL"
        ):
            raise ConstraintViolation(
                f"{database}.{name} exists and is no external table"
            )

    clean_writes = stage_from_raw_tables(store, shop)
    store.commit(
        *clean_writes,
        store.stage(IMPORTED_PRODUCTS, shop.stored(PRODUCTS)),
        is_clean_layer=True,
    )
    location = Location(spark, f"{store.folder}/_database").qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    for table in TABLES:
        foreign_keys = {
            REFERENCES_PROPERTY_PREFIX + fk.column: fk.parent.name
            for fk in RELATIONSHIPS
            if fk.child is table
        }
        _register_table(
            store,
            database,
            table.name,
            {PRIMARY_KEY_PROPERTY: ",".join(table.key), **foreign_keys},
        )
    _register_table(store, database, IMPORTED_PRODUCTS, {PRIMARY_KEY_PROPERTY: ""})


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Look up the five tables in the catalog and return one row per column with its type, key metadata and counts."""
    return union_labelled(
        "table_name",
        {
            name: _describe_table(spark, _quote_identifier(database, name))
            for name in TABLE_NAMES
        },
    )


def _register_table(
    store: TableStore, database: str, table_name: str, properties: Mapping[str, str]
) -> None:
    (folder,) = store.folders(table_name)
    full_name = _quote_identifier(database, table_name)
    location = Location(store.spark, folder).qualified()
    properties_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
    )
    store.spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    store.spark.sql(
        f"CREATE TABLE {full_name} ({store.read(table_name).schema.toDDL()}) USING parquet"
        f" LOCATION {_quote_literal(location)} TBLPROPERTIES ({properties_sql})"
    )


def _describe_table(spark: SparkSession, full_name: str) -> DataFrame:
    df = spark.table(full_name)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())
    column_profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit(column in properties[PRIMARY_KEY_PROPERTY].split(",")).alias(
                "in_key"
            ),
            F.lit(properties.get(REFERENCES_PROPERTY_PREFIX + column))
            .cast(TEXT)
            .alias("parent_table"),
            F.count("*").alias("n_rows"),
            F.count(column).alias("n_values"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
