"""ORC storage for token ids, supporting parallel reads and lookups by document id.

A store is a directory with two tables. `shards` has one row per document, sorted by ascending
`doc_id` within and across files. ORC run-length encodes the ids, keeps min/max `doc_id` statistics
for each file, stripe and row group, and adds a Bloom filter to each row group. `manifest` is
written last and records each shard's start offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.tasks import BATCH_BYTES, text_or_empty, split_text_batches
from tillwise.llm.tokenizer import Vocabulary
from tillwise.operators.batches import Batches, map_batches

SHARD_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


class TokenStore:
    """A token store in the directory `path`, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        stripe_bytes: int = 16 << 20,
        row_group: int = 1000,
    ) -> TokenStore:
        """Tokenize `documents` (`doc_id`, `text`) and write them to this store, which must not exist yet.

        A stripe is the smallest unit a task reads, and a row group the smallest unit a lookup reads.
        A null or empty text is stored as just the end-of-document token. Null ids sort first, and
        rows with duplicate ids are all stored, ordered by text. Other columns are ignored.
        Empty input produces an empty store.
        """

        def encode_partition(batches: Batches) -> Iterator[Sequence]:
            shard = TaskContext.get().partitionId()
            n_written = 0
            for batch in split_text_batches(batches, 2 * BATCH_BYTES):
                ids, offsets = vocabulary.encode(batch["text"])
                id_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view("<i4")
                )
                yield batch["doc_id"], np.full(
                    len(id_lists), shard
                ), n_written + offsets[:-1], np.diff(offsets), id_lists
                n_written += len(ids)

        # Sort before tokenizing: texts are smaller than token ids, and sampling the range bounds skips tokenization.
        texts = (
            documents.select("doc_id", "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        orc_options = {
            "compression": "zstd",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": row_group,
            "orc.row.index.stride": row_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        encoded = map_batches(
            texts.select("doc_id", text_or_empty()), encode_partition, SHARD_SCHEMA
        )
        encoded.write.options(**orc_options).orc(f"{self.path}/shards")
        self._describe_shards().write.orc(f"{self.path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard with its `doc_id` range, document and token counts, and global token offset."""
        return self._spark.read.schema(MANIFEST_SCHEMA).orc(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

        Filters on `doc_id` are pushed down to ORC, where statistics and Bloom filters skip stripes
        and row groups that cannot match. The `ids` column is decoded only when selected.
        """
        # Small enough to broadcast: the manifest has one row per write task.
        shard_starts = F.broadcast(self.manifest().select("shard", "start"))
        global_offset = (F.col("start") + F.col("shard_offset")).alias("start")
        return (
            self._shards()
            .join(shard_starts, "shard")
            .select("doc_id", global_offset, "n_tokens", "ids")
        )

    def find(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the `read` rows for a few documents, scanning only the row groups that may contain them."""
        return self.read().filter(F.col("doc_id").isin(list(doc_ids)))

    def _shards(self) -> DataFrame:
        return self._spark.read.schema(SHARD_SCHEMA).orc(f"{self.path}/shards")

    def _describe_shards(self) -> DataFrame:
        shard_stats = (
            self._shards()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        return shard_stats.withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        )
