"""A hash index over a large vocabulary. Lookup cost is driven by the query size, not the vocabulary size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Number of vocabulary words hashed per batch.
WORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class WordIndex:
    """An index of distinct `words`. `hashes` is sorted ascending, and `places` maps each to its position in `words`."""

    words: pa.Array
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordIndex:
        hashes = np.empty(len(words), np.uint64)
        for start in range(0, len(words), WORD_BATCH_SIZE):
            hashes[start : start + WORD_BATCH_SIZE] = hash_words(
                words[start : start + WORD_BATCH_SIZE]
            )
        sort_order = np.argsort(hashes).astype(np.int32)
        return cls(words, hashes[sort_order], sort_order)

    def find(self, queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `queries` found in the vocabulary, and their positions in `words`."""
        query_hashes = hash_words(queries)
        positions = np.full(len(queries), -1)
        pending = np.argsort(query_hashes)
        slots = np.searchsorted(self.hashes, query_hashes[pending])
        # Confirm each match by comparing the words, probing the next slot on a hash collision.
        while len(pending):
            has_candidate = slots < len(self.hashes)
            has_candidate[has_candidate] = (
                self.hashes[slots[has_candidate]]
                == query_hashes[pending[has_candidate]]
            )
            pending = pending[has_candidate]
            slots = slots[has_candidate]
            candidates = self.places[slots]
            is_match = pc.equal(
                queries.take(pending), self.words.take(candidates)
            ).to_numpy(zero_copy_only=False)
            positions[pending[is_match]] = candidates[is_match]
            pending = pending[~is_match]
            slots = slots[~is_match] + 1
        matched_indices = np.flatnonzero(positions >= 0)
        return matched_indices, positions[matched_indices]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, processing them in 8-byte chunks."""
    buffer, offsets = byte_view(words)
    uint64_windows = np.ndarray(
        len(buffer) + 1, "<u8", np.pad(buffer, (0, 8)), strides=(1,)
    )
    n_chunks = np.diff(offsets) // 8 + 1
    chunk_starts = np.repeat(offsets[:-1], n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining_bytes = (np.repeat(offsets[1:], n_chunks) - chunk_starts).astype(
        np.uint64
    )
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    chunks = uint64_windows[chunk_starts] & masks.take(
        remaining_bytes.view(np.int64), mode="clip"
    )
    return np.add.reduceat(
        mix64(chunks + remaining_bytes * GOLDEN_GAMMA),
        lengths_to_offsets(n_chunks)[:-1],
    )
