"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

`tokenize_into_pieces` tokenizes, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates each sequence. Only the length histogram is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import binary_array, concat_ranges
from tillwise.llm.packing_plan import MAX_PATTERN_DEPTH, Layout, plan_layouts
from tillwise.llm.tasks import BATCH_BYTES, text_or_empty, split_text_batches
from tillwise.llm.tokenizer import Vocabulary
from tillwise.operators.batches import Batches, map_batches
from tillwise.operators.ordered import scan_in_order, sum_before
from tillwise.sources.scratch import ScratchTable

SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
    "fitted",
)


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian uint32 token ids, and `start` is the piece's token offset in the
    document. Every piece but a document's last has `capacity` tokens. A null or empty text yields
    one piece containing the end token. Every row is treated as a document, even if it is a
    duplicate or has a null id. Other columns are ignored.
    """

    def tokenize_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_text_batches(batches, 2 * BATCH_BYTES):
            token_ids, offsets = vocabulary.encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * capacity, np.diff(bounds), binary_array(
                token_ids, bounds
            )

    texts = documents.select("doc_id", text_or_empty())
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_depth: int = MAX_PATTERN_DEPTH
) -> DataFrame:
    """Add `sequence_id`, `offset` and `from_pattern` to rows that have `doc_id`, `piece` and `length`.

    The pieces of a sequence are contiguous from offset 0. `from_pattern` is false for sequences
    of pieces left over by the fitted patterns. Pieces of equal length are assigned in `doc_id`
    and `piece` order, and duplicate rows each get their own slot. All input columns are preserved,
    except that those named like the new ones are replaced. Empty input gives an empty result.
    Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    keyed = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    staged = ScratchTable(keyed.withColumn("serial", F.monotonically_increasing_id()))
    layouts = plan_layouts(_compute_length_histogram(staged.rows, capacity), max_depth)

    # Lengths may be heavily skewed, so rank pieces in slices rather than in one window per length.
    # Rank only the keys, so that the wide rows are stored once and shuffled at most once.
    keys = staged.rows.drop("row")
    ranked = scan_in_order(
        keys, ["length"], ["doc_id", "piece", "serial"], rank=sum_before(F.lit(1))
    )

    # Safe to broadcast: each layout nearly exhausts a length or a pattern, so the capacity bounds the table size.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_slots(layouts)))
    rank, length = F.col("rank"), F.col("length")
    with_slots = ranked.join(
        slots,
        (length == slots.slot_length)
        & (rank >= slots.first_rank)
        & (rank < slots.end_rank),
    )
    placement_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        "from_pattern": F.col("fitted") == 1,
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in placement_columns
    ]
    placements = with_slots.select(
        "serial", *(column.alias(name) for name, column in placement_columns.items())
    )
    return (
        staged.rows.select("serial", "row")
        .join(placements, "serial")
        .select(*passthrough_columns, *placement_columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus the `doc_ids` and `offsets` for an attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _slots(layouts: Sequence[Layout]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each length of each layout."""
    slots, n_assigned, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in Counter(layout.lengths).items():
            first_rank = n_assigned[length]
            n_assigned[length] += per_sequence * layout.repeats
            slots.append(
                (
                    length,
                    first_rank,
                    n_assigned[length],
                    per_sequence,
                    sequence_id,
                    offset,
                    layout.fitted,
                )
            )
            offset += per_sequence * length
        sequence_id += layout.repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )
