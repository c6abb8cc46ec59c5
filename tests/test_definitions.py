"""Check each query's output schema, physical plan and row count on empty input tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support import create_large_table_session, get_physical_plan, collect_rows
from tillwise.catalog import all_queries
from tillwise.definitions import load_sql_definitions

QUERIES = all_queries()
DEFINITIONS = load_sql_definitions()
COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# These queries summarise tables or columns, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "load_and_clean_csv": 4,
    "run_all_reports": 9,
    "audit_csv_import": 72,
    "key_uniqueness_audit": 4,
    "null_audit": 28,
    "relationship_audit": 3,
    "value_rule_audit": 6,
    "approx_column_cardinality": 28,
}


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes() -> Iterator[None]:
    """Check the plan of every intermediate and final Parquet write when automatic broadcast joins are disabled."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since each is too small to saturate Spark."""

    def run_query(
        name: str, session: SparkSession, folder: str
    ) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](session, folder)
        assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[name]
        rows = collect_rows(result_df)
        if rows:
            assert_scalable(result_df)
        return result_df.columns, rows

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in cases:
        session = (
            create_large_table_session(spark)
            if case["tables"] == "odd_dir"
            else spark.newSession()
        )
        folder = request.getfixturevalue(case["tables"])
        futures[case["name"], case["tables"]] = pool.submit(
            run_query, case["name"], session, folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
