"""Window functions over groups that are too large for one task.

A Spark window sorts each group in a single task. This module instead range-partitions the rows
by (group, order) into evenly sized slices. Each measure is computed within a slice, then combined
with the same measure over one summary row per slice, which accounts for the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.operators.joins import HotKeys, join_null_safe
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    `summarize(value, sort_key)` aggregates a slice to one value, `scan(value, window)` is the
    window function itself, and `combine(local, carry)` merges the within-slice and cross-slice results.
    """

    value: Column | str
    summarize: Callable[[Column | str, Column], Column]
    scan: Callable[[Column | str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the running sum over the group's preceding rows, or 0 for the first row."""
    return WindowMeasure(
        value,
        summarize=lambda value, sort_key: F.sum(value),
        scan=lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_frame(window)), F.lit(0)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def sum_overall(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        value,
        summarize=lambda value, sort_key: F.sum(value),
        scan=lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def last_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value in the group's preceding rows."""
    return WindowMeasure(
        value,
        summarize=lambda value, sort_key: F.max_by(
            value, F.when(F.isnotnull(value), sort_key)
        ),
        scan=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def first_after(value: Column | str) -> WindowMeasure:
    """Return a measure for the value in the group's next row, like `lead`. `value` must never be null."""
    return WindowMeasure(
        value,
        summarize=F.min_by,
        scan=lambda value, window: F.lead(value).over(window),
        combine=F.coalesce,
    )


def scan_in_order(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    min_slices: int = 1,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each measure as a column, computed per group in ascending `order_by` order with nulls first.

    `order_by` must be unique within a group. An empty `group_by` treats all rows as one group.
    The slice count is the greater of the session's shuffle partition count and `min_slices`.
    """
    n_slices = max(get_shuffle_partitions(rows.sparkSession), min_slices)
    keys = [*group_by, *order_by]
    partitioned = (
        rows.repartitionByRange(n_slices, *keys)
        if min_slices > 1
        else rows.repartitionByRange(*keys)
    )
    # Range boundaries are sampled, so materialize to keep them the same for the summaries and the rows.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    sort_key = F.struct(*order_by)
    summaries = sliced.groupBy("_slice", *group_by).agg(
        *(
            measure.summarize(measure.value, sort_key).alias(name)
            for name, measure in measures.items()
        )
    )
    # A group has at most one summary per slice, so this window stays small regardless of skew.
    summary_window = Window.partitionBy(*group_by).orderBy("_slice")
    carries = summaries.select(
        "_slice",
        *group_by,
        F.count("*").over(_unbounded_frame(summary_window)).alias("_n_slices"),
        *(
            measure.scan(name, summary_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )
    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    carries = F.broadcast(carries.filter(F.col("_n_slices") > 1).drop("_n_slices"))

    partitioned_by_slice = sliced.repartitionById(n_slices, "_slice")
    local_results = _scan_whole_groups(
        partitioned_by_slice, ["_slice", *group_by], order_by, measures
    )
    return join_null_safe(local_results, carries, ["_slice", *group_by], "left").select(
        *rows.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def scan_by_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    hot_keys: HotKeys,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add measures over skewed groups, using `scan_in_order` for hot keys and a cheaper plain window for the rest."""
    if not hot_keys:
        return _scan_whole_groups(rows, [key], order_by, measures)
    non_hot_df = _scan_whole_groups(
        rows.filter(~hot_keys.contains(key)), [key], order_by, measures
    )
    return non_hot_df.unionByName(
        scan_in_order(rows.filter(hot_keys.contains(key)), [key], order_by, **measures)
    )


def _scan_whole_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {
            name: measure.scan(measure.value, window)
            for name, measure in measures.items()
        }
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
