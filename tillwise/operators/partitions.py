"""Repartitioning that scales the partition count with input size.

A session uses one shuffle partition count for tables of all sizes, and adaptive query execution
only coalesces partitions. Per-task hash tables and sorts would otherwise grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

# Target compressed input size per task. It expands 20-30x as rows in a hash table and a sort.
BYTES_PER_TASK = 6 << 20
# Above this count, shuffle overhead costs more than the spills it avoids.
MAX_PARTITIONS = 50_000


def estimate_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count for the largest input, rounded up to full task waves, or 1 if it fits one task."""
    n_partitions = min(
        math.ceil(max(map(_estimate_scan_bytes, dfs)) / BYTES_PER_TASK), MAX_PARTITIONS
    )
    if n_partitions <= 1:
        return 1
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return math.ceil(n_partitions / parallelism) * parallelism


def repartition_by_key(
    rows: DataFrame, *keys: Column | str, sized_for: DataFrame | None = None
) -> DataFrame:
    """Repartition by non-skewed `keys` to bound the task size of the next aggregation or join.

    The partition count fits the larger of `rows` and `sized_for`. If that is 1, `rows` is returned unchanged.
    """
    n_partitions = (
        estimate_partitions(rows)
        if sized_for is None
        else estimate_partitions(rows, sized_for)
    )
    return rows.repartition(n_partitions, *keys) if n_partitions > 1 else rows


def _estimate_scan_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's leaf relations. Spark's own estimate for a join would multiply them."""
    if rows.isStreaming:
        return 0
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < unknown_size)
