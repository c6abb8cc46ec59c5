"""Apply a change data capture (CDC) stream to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.changes.feed import latest_changes
from tillwise.changes.merge import stage_changes
from tillwise.schemas import ChangeFeed
from tillwise.streaming.job import StreamJob


def apply_feed(updates: DataFrame, feed: ChangeFeed) -> StreamJob:
    """Merge each micro-batch of a change feed into its target table.

    The state store keeps the latest change per key, including deletes, so an older change that arrives
    out of order cannot overwrite a newer one or restore a deleted row.
    """
    return StreamJob(
        latest_changes(updates, feed),
        lambda store, batch_df: [stage_changes(store, batch_df, feed)],
        "update",
    )
