"""Test that incremental merges and refreshes match a full rebuild."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, write_tables
from tillwise import Shop
from tillwise.changes import queries, refresh
from tillwise.definitions import load_sql_definitions
from tillwise.schemas import ORDER_UPDATES
from tillwise.sources.tables import read_feed


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, store):
    shop = Shop.open(spark, odd_dir)
    updates_df = read_feed(spark, odd_dir, ORDER_UPDATES)
    baseline_df = refresh.publish_baseline_report(store, shop)
    for update_id_cutoff in (150, 290, 1000, 1000):
        refreshed_df = refresh.refresh_report(
            store, shop, updates_df.filter(F.col("update_id") < update_id_cutoff)
        )
    expected = run_sql(odd_dir, load_sql_definitions()["refresh_daily_online_orders"])[
        1
    ]
    assert_same_rows(refresh.compare_reports(baseline_df, refreshed_df), expected)
    assert store.version == 4
    assert_same_rows(
        queries.refresh_daily_online_orders(spark, odd_dir, store.folder), expected
    )


def test_refresh_writes_only_affected_dates_and_deletes_empty_dates(
    spark, store, tmp_path
):
    monday, tuesday, wednesday = (date(2017, 5, day) for day in (1, 2, 3))
    folder = write_tables(
        tmp_path / "raw",
        raw_customer=[(1,)],
        raw_orders=[
            (10, 1, monday, "Approved", True),
            (11, 1, tuesday, "Approved", True),
        ],
        order_updates=[
            (
                1,
                10,
                "upsert",
                datetime(2017, 6, 1, tzinfo=timezone.utc),
                1,
                wednesday,
                "Approved",
                True,
            )
        ],
    )
    shop = Shop.open(spark, folder)
    refresh.publish_baseline_report(store, shop)
    report_df = refresh.refresh_report(
        store, shop, read_feed(spark, folder, ORDER_UPDATES)
    )

    assert_same_rows(report_df, [(tuesday, 1, 1), (wednesday, 1, 1)])
    written_df = spark.read.parquet(store.folders(refresh.REPORT_TABLE)[-1])
    assert_same_rows(written_df.select("order_date"), [(monday,), (wednesday,)])
