"""Test the streaming jobs against crashes, replays and out-of-order data."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
)
from tillwise import Shop, TableStore
from tillwise.catalog import all_queries
from tillwise.definitions import load_sql_definitions
from tillwise.schemas import CUSTOMER, CUSTOMER_UPDATES, ORDER_ITEMS, ORDERS
from tillwise.streaming import orders, sessions, updates
from tillwise.streaming.job import StreamJob, read_inbox, pre_deduplicate

STREAM_QUERIES = [name for name in all_queries() if name.startswith("stream_")]
INBOX_SCHEMAS = {
    "orders": ORDERS.schema,
    "items": ORDER_ITEMS.schema,
    "updates": CUSTOMER_UPDATES.schema,
}
NOON = datetime(2017, 5, 1, 12)


def at(minutes: float) -> datetime:
    return NOON.replace(tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_order(order_id: int, minutes: float) -> tuple:
    return (order_id, 1, NOON.date(), "Approved", True, at(minutes))


class StreamingJobHarness:
    """Feed a streaming job one input file per stream at a time, restarting the job for each batch."""

    def __init__(self, store: TableStore, build_job, *streams: str):
        self.store = store
        self.inboxes = {name: Path(store.folder, "inbox", name) for name in streams}
        for inbox in self.inboxes.values():
            inbox.mkdir(parents=True)
        self.job = build_job(
            **{
                name: read_inbox(
                    store.spark, str(self.inboxes[name]), INBOX_SCHEMAS[name]
                )
                for name in streams
            }
        )

    def put(self, **rows: list[tuple]) -> None:
        for name, stream_rows in rows.items():
            temp_file = self.inboxes[name] / "_draft"
            pq.write_table(
                make_arrow_table(stream_rows, INBOX_SCHEMAS[name]), temp_file
            )
            temp_file.rename(temp_file.with_name(f"{uuid4().hex}.parquet"))

    def deliver(self, **rows: list[tuple]) -> TableStore:
        self.put(**rows)
        self.job.start(self.store.folder, state_partitions=2).awaitTermination()
        return TableStore(self.store.spark, self.store.folder)


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_exactly_once_output_with_crashes_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    original_commit = TableStore.commit
    crash_points = ["after", "before"]

    def crashing_commit(store, *changes, **metadata):
        crash_point = (
            crash_points.pop()
            if metadata.get("last_batch") == 1 and crash_points
            else None
        )
        if crash_point != "before":
            original_commit(store, *changes, **metadata)
        if crash_point:
            raise OSError("simulated crash")

    monkeypatch.setattr(TableStore, "commit", crashing_commit)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    run_query = partial(all_queries()[name], session, odd_dir, str(tmp_path))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run_query()
    assert_same_rows(run_query(), run_sql(odd_dir, load_sql_definitions()[name])[1])
    assert TableStore(spark, tmp_path).notes["last_batch"] == 2


def test_late_order_merges_two_sessions(store):
    harness = StreamingJobHarness(store, sessions.order_sessions, "orders")
    assert (
        harness.deliver(
            orders=[make_order(1, 0), make_order(2, 60), make_order(3, 90.001)]
        )
        .read(sessions.SESSIONS_TABLE)
        .count()
        == 3
    )
    merged_df = harness.deliver(
        orders=[make_order(4, 30), make_order(5, -30), make_order(2, 60)]
    ).read(sessions.SESSIONS_TABLE)
    start, end, next_start = (
        NOON + timedelta(minutes=minutes) for minutes in (-30, 60, 90.001)
    )
    assert_same_rows(
        merged_df, [(1, start, end, 4, 4), (1, next_start, next_start, 1, 1)]
    )


def test_late_order_corrects_alert(spark, store):
    shop = Shop.of(
        {
            CUSTOMER: make_df(spark, [(1, "IT")], CUSTOMER.schema),
            ORDERS: make_df(spark, [], ORDERS.schema),
        }
    )
    harness = StreamingJobHarness(
        store, partial(orders.activity_alerts, shop, n_orders=2), "orders"
    )
    batches = (
        [make_order(1, 10), make_order(1, 10)],
        [make_order(2, 20)],
        [make_order(3, 0)],
    )
    alerts = [
        collect_rows(
            harness.deliver(orders=rows).read(orders.ALERTS_TABLE).select("order_id")
        )
        for rows in batches
    ]
    assert alerts == [[], [(2,)], [(1,)]]


def test_stale_upsert_does_not_restore_deleted_customer_in_running_job(spark, store):
    harness = StreamingJobHarness(
        store, partial(updates.apply_feed, feed=CUSTOMER_UPDATES), "updates"
    )
    query = harness.job.start(
        store.folder, interval="100 milliseconds", state_partitions=2
    )
    try:
        for rows in (
            [(1, 7, "delete", at(5))],
            [(2, 7, "upsert", at(0), "IT"), (3, 8, "upsert", at(0), "Health")],
        ):
            harness.put(updates=rows)
            query.processAllAvailable()
    finally:
        query.stop()
    customers_df = TableStore(spark, store.folder).read("customer")
    assert collect_rows(customers_df.select("customer_id", "industry")) == [
        (8, "Health")
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_pre_deduplicate_removes_duplicates_and_keeps_distinct_rows(spark):
    distinct_rows = [make_order(1, 0), (2, None, None, "", None, at(0.001))]
    deduped_df = pre_deduplicate(
        make_df(
            spark, distinct_rows[:1] * 5000 + distinct_rows, ORDERS.schema
        ).coalesce(1)
    )
    assert_same_rows(deduped_df, make_df(spark, distinct_rows, ORDERS.schema))


def test_detects_lost_checkpoint(spark, store):
    store.commit(last_batch=5)
    with pytest.raises(RuntimeError, match="older than its tables"):
        StreamJob(spark.range(1), lambda store, batch: []).apply_batch(
            store, spark.range(1), 0
        )
