"""Helpers for passing texts and grouped rows to NumPy and Arrow code in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.batches import Batches, ship_library
from tillwise.session import get_shuffle_partitions

# Bytes of text per batch. A task's intermediate arrays are a few dozen times this size.
BATCH_BYTES = 1 << 21
# Batch size for operations with no per-batch lookups, which gain nothing from larger batches.
SMALL_BATCH_BYTES = 1 << 19


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded batches of whole texts. Nulls are treated as empty strings."""
    ship_library(SparkSession.active())

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        _release_freed_memory()
        return pa.concat_arrays(
            [
                func(texts[start:stop])
                for start, stop in _iter_batch_bounds(texts, SMALL_BATCH_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply_in_batches, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Return a `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def split_text_batches(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each holds about `max_bytes` of the `text` column. Individual texts are never split."""
    for batch in batches:
        _release_freed_memory()
        for start, stop in _iter_batch_bounds(batch["text"], max_bytes):
            yield batch[start:stop]


def repartition_and_sort(
    df: DataFrame, keys: Sequence[Column | str], *sort_cols: Column | str
) -> DataFrame:
    """Repartition by `keys`, then sort each partition by `keys` and `sort_cols`.

    The partition count is fixed because the cost is in the downstream computation. Adaptive query
    execution would size the partitions by the small amount of input data.
    """
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *sort_cols)


def iter_key_runs(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches into runs of equal, non-null `keys`. A key that spans batches yields multiple runs."""
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        key_changed = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in key_columns]
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]
        ):
            yield tuple(column[start] for column in key_columns), batch.slice(
                start, stop - start
            )


def _release_freed_memory() -> None:
    """Release Arrow's unused pool memory. NumPy cannot use it, so a reused worker would hold both libraries' peaks."""
    pa.default_memory_pool().release_unused()


def _iter_batch_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    # Add 256 bytes per row to account for overhead that does not depend on text length.
    batch_indices = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 256, dtype=np.int64) // max_bytes
    )
    return pairwise(
        [0, *(np.flatnonzero(np.diff(batch_indices)) + 1).tolist(), len(texts)]
    )
