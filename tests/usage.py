"""Collect a job's task-level shuffle metrics from the running application's status store."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows


class ShuffleMetrics(NamedTuple):
    """A job's result `rows`, total shuffle records written, and maximum shuffle records read by one task."""

    rows: list[tuple]
    shuffled_rows: int
    largest_task: int


def measure_shuffle_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> ShuffleMetrics:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = collect_rows(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    records_written, max_records_read = 0, 0
    for stage in stages:
        tasks = status_store.taskList(stage, 0, 10_000)
        for metrics in (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ):
            if metrics.isDefined():
                records_written += metrics.get().shuffleWriteMetrics().recordsWritten()
                max_records_read = max(
                    max_records_read, metrics.get().shuffleReadMetrics().recordsRead()
                )
    return ShuffleMetrics(rows, records_written, max_records_read)
