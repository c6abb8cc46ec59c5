"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results and the state of iterative jobs are materialized as Parquet. This truncates
the lineage, survives executor loss, and gives Spark accurate size statistics for
choosing between broadcast and shuffle joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwise.session import get_shuffle_partitions
from tillwise.sources.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_PER_NARROW_FILE = 32


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder under the shared root that is deleted on application exit."""
    return Location(spark, get_shared_root(spark)).create_temporary_child(
        f"tillwise-{label}"
    )


class ScratchTable:
    """A DataFrame materialized in a temporary folder, with optional Parquet writer `options`.

    `rows` reads the data back. `metrics` holds the values of the aggregates passed as keyword
    arguments, which are observed during the write without a second pass.
    """

    def __init__(
        self,
        rows: DataFrame,
        options: Mapping[str, str] | None = None,
        **metrics: Column,
    ):
        self._folder = create_temporary_folder(rows.sparkSession, "table")
        self._path = f"{self._folder}/rows"
        self._schema = rows.schema
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**(options or {})).parquet(self._path)
        self.rows = self.read_in(rows.sparkSession)
        self.metrics = observation.get if metrics else {}

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the table using any session of the same application."""
        return spark.read.schema(self._schema).parquet(self._path)

    def drop(self) -> None:
        """Delete the table's files to free space early. The table cannot be read afterwards."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files."""
    return ScratchTable(rows).rows


def compact_for_write(rows: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame, such as ids and counts, to avoid writing small files.

    Shuffle partitions are sized for the widest table, so narrow rows would produce a tiny file per partition.
    Each task writes several partitions instead, but the task count is never reduced below the number of cores.
    """
    spark = rows.sparkSession
    n_files = get_shuffle_partitions(spark) // PARTITIONS_PER_NARROW_FILE
    return rows.coalesce(max(n_files, spark.sparkContext.defaultParallelism))
