"""Test the output, input validation and idempotency of the publishing jobs."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    read_tables,
    collect_rows,
    run_sql,
    fetch_sql_rows,
    write_tables,
)
from tillwise import Shop, TableStore
from tillwise.catalog import all_queries
from tillwise.definitions import load_sql_definitions
from tillwise.operators.constraints import ConstraintViolation
from tillwise.plans import extract, monthly_load, queries, removal
from tillwise.quality.spelling import with_standard_spellings
from tillwise.schemas import CUSTOMER, CUSTOMER_UPDATES, ORDER_ITEMS, ORDERS
from tillwise.sources.tables import read_feed


def expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    return run_sql(data_dir, load_sql_definitions()[query_name])[1]


def test_spelling_standardization_preserves_duplicates_at_any_scale(
    spark, spark_at_scale, odd_dir
):
    small, large = (
        with_standard_spellings(Shop.open(session, odd_dir))
        for session in (spark, spark_at_scale)
    )
    assert_same_rows(large.stored(ORDERS), small.stored(ORDERS))
    assert large.stored(ORDERS).count() == len(read_tables(odd_dir)["raw_orders"])


def test_rejects_parameters_for_unknown_report(spark, odd_dir):
    with pytest.raises(ValueError, match="high_cost_brand$"):
        queries.run_all_reports(spark, odd_dir, parameters={"high_cost_brand": {}})


def test_monthly_load_resumes_after_crash_between_months(
    spark, odd_dir, store, monkeypatch
):
    shop = Shop.open(spark, odd_dir)
    original_commit = store.commit

    def crash_after_three_commits(*changes, **metadata):
        if store.version == 3:
            raise OSError("simulated crash")
        original_commit(*changes, **metadata)

    monkeypatch.setattr(store, "commit", crash_after_three_commits)
    with pytest.raises(OSError):
        monthly_load.load_by_month(store, shop, months_per_pass=5)

    expected = sorted(
        expected_rows(odd_dir, "resume_stopped_load"),
        key=lambda row: (row[0] is None, row[0]),
    )
    resumed_store = TableStore(spark, store.folder)
    assert_same_rows(
        monthly_load.summarize_published_months(resumed_store), expected[:3]
    )
    committed_dirs = resumed_store.folders("orders")

    assert len(monthly_load.load_by_month(resumed_store, shop)) == len(expected) - 3
    assert monthly_load.load_by_month(resumed_store, shop) == []
    assert resumed_store.folders("orders")[:3] == committed_dirs
    assert_same_rows(monthly_load.summarize_published_months(resumed_store), expected)


def test_only_orphan_orders_and_their_items_are_removed(
    spark, odd_dir, store, tmp_path
):
    shop = Shop.open(spark, odd_dir)
    removal.remove_orphan_orders(store, shop)
    orphan_sql = (
        "SELECT order_id FROM raw_orders ANTI JOIN raw_customer USING (customer_id)"
    )
    for table in (ORDERS, ORDER_ITEMS):
        expected_sql = f"SELECT DISTINCT * EXCLUDE (recorded_at) FROM {table.raw_name} WHERE order_id NOT IN ({orphan_sql})"
        assert_same_rows(
            store.read(table.name).drop("recorded_at"),
            fetch_sql_rows(odd_dir, expected_sql),
        )

    published = {table: store.read(table.name) for table in (ORDERS, ORDER_ITEMS)}
    cleaned_shop = Shop.of({CUSTOMER: shop.stored(CUSTOMER), **published})
    assert removal.remove_orphan_orders(
        TableStore(spark, tmp_path / "again"), cleaned_shop
    ).isEmpty()


def test_erasure_removes_closed_accounts_without_orphaning_items(
    spark, odd_dir, store, tmp_path
):
    updates_df = read_feed(spark, odd_dir, CUSTOMER_UPDATES)
    report = removal.erase_closed_customers(
        store, Shop.open(spark, odd_dir), updates_df
    ).collect()
    cleaned_shop = Shop.of(
        {table: store.read(table.name) for table in (CUSTOMER, ORDERS, ORDER_ITEMS)}
    )
    for table, removed_col in (
        (CUSTOMER, "was_stored"),
        (ORDERS, "n_orders"),
        (ORDER_ITEMS, "n_items"),
    ):
        [(n_before,)] = fetch_sql_rows(
            odd_dir, f"SELECT count(DISTINCT t) FROM {table.raw_name} t"
        )
        assert (
            n_before - cleaned_shop.stored(table).count()
            == sum(row[removed_col] for row in report)
            > 0
        )

    rerun_df = removal.erase_closed_customers(
        TableStore(spark, tmp_path / "again"), cleaned_shop, updates_df
    )
    assert_same_rows(rerun_df, [(row.customer_id, False, 0, 0) for row in report])


def test_fact_table_is_partitioned_by_month(spark, odd_dir, store):
    all_queries()["order_line_facts"](spark, odd_dir, store.folder)
    partitions = {
        path.name
        for path in Path(store.folder).glob("order_line_facts/*/order_month=*")
    }
    assert {"order_month=2017-03-01", "order_month=undated"} <= partitions


def test_extract_samples_ten_percent_per_stratum_with_all_orders_and_items(
    spark_at_scale, odd_dir, tmp_path
):
    population = fetch_sql_rows(
        odd_dir,
        """SELECT customer_id, industry, segment, count(DISTINCT order_id), count(item_no)
        FROM clean_customer LEFT JOIN clean_orders USING (customer_id)
        LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id) GROUP BY ALL""",
    )
    sample = collect_rows(
        queries.stratified_customer_sample(spark_at_scale, odd_dir, str(tmp_path))
    )
    assert set(sample) <= set(population)
    stratum_sizes = Counter(row[1:3] for row in population)
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(n / 10) for stratum, n in stratum_sizes.items()
    }
    assert TableStore(spark_at_scale, tmp_path).read("order_items").count() == sum(
        row[4] for row in sample
    )


def test_sample_depends_on_seed_not_row_order_or_id(spark, medium_dir, tmp_path):
    customers = read_tables(medium_dir)["raw_customer"]
    reversed_dir = write_tables(tmp_path, raw_customer=customers[::-1])
    baseline_ids, reversed_input_ids, other_seed_ids = (
        {
            row[0]
            for row in collect_rows(
                extract.sample_customers(Shop.open(spark, data_dir), seed=seed)
            )
        }
        for data_dir, seed in ((medium_dir, 1), (reversed_dir, 1), (medium_dir, 2))
    )
    assert baseline_ids == reversed_input_ids
    assert len(baseline_ids & other_seed_ids) < len(baseline_ids) / 3
    assert mean(baseline_ids) == pytest.approx(
        mean(row[0] for row in customers), rel=0.1
    )
