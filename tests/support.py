"""Helpers for writing test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.definitions import with_clean_data
from tillwise.schemas import CSV_LINES, CUSTOMER_UPDATES, ORDER_UPDATES, TABLES

SCHEMAS = {
    **{table.raw_name: table.schema for table in TABLES},
    **{feed.name: feed.schema for feed in (ORDER_UPDATES, CUSTOMER_UPDATES)},
    "csv_lines": CSV_LINES,
}


def create_large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session that treats every table as large, disabling broadcast joins and triggering skew handling.

    The session time zone has a large UTC offset.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_tables(folder: str) -> dict[str, list[tuple]]:
    """Read the input tables from `folder` in the format accepted by `write_tables`."""
    tables = {name: pq.read_table(f"{folder}/{name}.parquet") for name in SCHEMAS}
    return {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in tables.items()
    }


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may also reference the clean tables and return its rows."""
    return run_sql(folder, with_clean_data(query))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC and arrays to tuples."""

    def normalise_value(value: object) -> object:
        if isinstance(value, datetime):
            return value.replace(tzinfo=None) - value.utcoffset()
        return tuple(value) if isinstance(value, list) else value

    return [
        tuple(map(normalise_value, row.values())) for row in df.toArrow().to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine significant digits."""

    def round_floats(row: tuple) -> tuple:
        return tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )

    def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
        return Counter(
            map(
                round_floats,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the plan and return the output row count of its first scan. Requires a plan without AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
