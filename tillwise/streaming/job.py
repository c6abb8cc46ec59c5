"""Run streaming jobs with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.session import session_settings, get_shuffle_partitions
from tillwise.sources.scratch import ScratchTable
from tillwise.sources.store import StagedWrite, TableStore

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Input bytes per shuffle partition, used to limit micro-batch size when processing a backlog.
BATCH_BYTES_PER_PARTITION = 32 * 2**20


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from `inbox_dir` and its subdirectories."""
    batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox_dir, recursiveFileLookup=True)


def pre_deduplicate(stream_df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch to reduce skew from heavily duplicated rows.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so all duplicates of a row
    would go to one task. This step is stateless and can be added to a job with an existing checkpoint.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and a callback that stages each micro-batch's writes to the output tables.

    Set `rereads_batch` if `stage` reads its batch more than once, so that the batch is materialized first.
    """

    rows: DataFrame
    stage: Callable[[TableStore, DataFrame], Sequence[StagedWrite]]
    output_mode: str = "append"
    rereads_batch: bool = False

    def start(
        self,
        output_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, storing its tables and checkpoint in `output_dir`.

        With a trigger `interval` such as "1 minute", the job runs until stopped. Otherwise it processes
        all available data and exits. `state_partitions` only takes effect on the first run.
        """
        spark = self.rows.sparkSession
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply_batch(
                    TableStore(spark, output_dir), batch_df, batch_id
                )
            )
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with session_settings(spark, {**STATE_SETTINGS, **partition_settings}):
            return writer.start()

    def apply_batch(
        self, store: TableStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Commit a micro-batch's writes together with its ID, unless it was already committed before a restart."""
        last_committed_id = store.notes.get("last_batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {store.folder} is older than its tables"
            )
        if batch_id == last_committed_id:
            # Evaluate the replayed batch anyway to keep the state store in sync with the tables.
            batch_df.write.format("noop").mode("append").save()
        elif self.rereads_batch:
            scratch_table = ScratchTable(batch_df)
            store.commit(
                *self.stage(store, scratch_table.read_in(store.spark)),
                last_batch=batch_id,
            )
            scratch_table.drop()
        else:
            store.commit(*self.stage(store, batch_df), last_batch=batch_id)
        store.compact()


def compute_running_totals(
    store: TableStore, table: str, increments_df: DataFrame, key: str
) -> DataFrame:
    """Add `increments_df` to the stored totals in `table`, returning only the keys present in the increments."""
    combined_df = increments_df.withColumn("_is_touched", F.lit(True))
    if table in store:
        combined_df = combined_df.unionByName(
            store.read(table).select(*increments_df.columns), allowMissingColumns=True
        )
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.columns if name != key
    ]
    return (
        combined_df.groupBy(key)
        .agg(*sum_exprs, F.bool_or("_is_touched").alias("_keep"))
        .filter("_keep")
        .drop("_keep")
    )
