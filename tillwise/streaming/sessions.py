"""Sessionization of the order stream.

Spark's session windows require a watermark, which would drop late orders and delay the latest
sessions. Instead, each micro-batch is merged with the stored sessions of only the customers it contains.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.store import StagedWrite, TableStore
from tillwise.streaming.job import StreamJob

SESSIONS_TABLE = "order_sessions"
SESSION_KEY = ("customer_id", "session_start")
SESSION_GAP = timedelta(minutes=30)


def order_sessions(orders: DataFrame, gap: timedelta = SESSION_GAP) -> StreamJob:
    """Maintain one row per customer session, in which consecutive orders are at most `gap` apart."""
    valid_orders_df = orders.filter(F.isnotnull("customer_id")).select(
        "order_id", "customer_id", "is_online", "recorded_at"
    )

    def stage_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        partial_sessions_df = _build_partial_sessions(batch_df, gap).withColumn(
            "is_new", F.lit(True)
        )
        if SESSIONS_TABLE in store:
            stored_df = store.read(
                SESSIONS_TABLE, matching=batch_df.select("customer_id")
            )
            partial_sessions_df = partial_sessions_df.unionByName(
                stored_df.withColumn("is_new", F.lit(False))
            )
        return [
            store.stage_upsert(
                SESSIONS_TABLE,
                _find_changed_sessions(partial_sessions_df, gap),
                SESSION_KEY,
                deleted="is_absorbed",
            )
        ]

    return StreamJob(
        valid_orders_df.dropDuplicates(["order_id"]), stage_batch, rereads_batch=True
    )


def _build_partial_sessions(orders: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate a customer's orders per tumbling window of length `gap`, since they always share a session.

    This bounds the rows sorted per customer by the number of windows, regardless of order volume.
    """
    tumbling_window = F.window(
        "recorded_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    partial_sessions_df = orders.groupBy("customer_id", tumbling_window).agg(
        F.min("recorded_at").alias("session_start"),
        F.max("recorded_at").alias("session_end"),
        F.count("*").alias("n_orders"),
        F.count_if("is_online").alias("n_online"),
    )
    return partial_sessions_df.drop("window")


def _find_changed_sessions(partial_sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Return sessions with new orders, plus tombstones for stored sessions merged into one that starts earlier."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "is_new"
    )
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_boundary = F.when(
        F.isnull(max_previous_end) | (F.col("session_start") > max_previous_end + gap),
        F.col("session_start"),
    )
    sessionized_df = partial_sessions_df.withColumn(
        "opening", session_boundary
    ).withColumn("opened", F.max("opening").over(customer_window))

    # Each row counts towards its merged session; a stored row whose start changes also emits a tombstone for its old key.
    needs_tombstone = ~F.col("is_new") & (F.col("session_start") != F.col("opened"))
    exploded_df = sessionized_df.withColumn(
        "is_absorbed",
        F.explode(
            F.when(needs_tombstone, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    session_start = F.when(F.col("is_absorbed"), F.col("session_start")).otherwise(
        F.col("opened")
    )
    sessions_df = exploded_df.groupBy(
        "customer_id", session_start.alias("session_start"), "is_absorbed"
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_online").alias("n_online"),
        F.bool_or("is_new").alias("has_grown"),
    )
    return sessions_df.filter(F.col("has_grown") | F.col("is_absorbed")).drop(
        "has_grown"
    )
