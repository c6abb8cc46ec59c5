"""Tokenization with a `tokenizers` vocabulary file, using a cache to avoid re-encoding repeated words.

Texts are split into segments at boundaries where the tokenizer would split them anyway. Each worker
caches token ids by segment, so only cache misses go through the tokenizer.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwise.llm.arrays import binary_array, byte_view, lengths_to_offsets

# Cache size limit per worker. Above it, the newer half is evicted, since the older half holds the common segments.
MAX_REMEMBERED_BYTES = 48 << 20
# The cache is stored in blocks of at least this size, so appending never copies the entire cache.
BLOCK_BYTES = 1 << 20
CACHE_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.list_(pa.uint32())})
SEGMENTS_PER_CALL = 64

# Byte lookup tables for ASCII letters and digits, and for UTF-8 lead bytes of characters that are never whitespace.
IS_ALPHANUMERIC = np.isin(np.arange(256), list((ascii_letters + digits).encode()))
STARTS_WORD = IS_ALPHANUMERIC | np.isin(
    np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Word delimiters. Excludes the apostrophe, which can be part of a word, and the pipe, which occurs in special tokens.
WORD_ENDS = "\n" + punctuation.replace("'", "").replace("|", "")
ENDS_WORD = np.isin(np.arange(256), list(WORD_ENDS.encode()))

# Covers every kind of split point. Splitting is disabled if it changes how the tokenizer encodes this text.
PROBE_TEXT = "It's one of the 1,000.5 tests,  of New York.\nÉté à  Köln... e.g.\n\n  x.com, 'tis 東京 ok \n"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Load and broadcast a tokenizer file from a local `folder` (default: TOKENIZER_DIR). Executors need no copy."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
        ) as file:
            return cls(spark.sparkContext.broadcast(file.read()), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text boundary offsets."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class SegmentEncoder:
    """A caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._blocks: list[pa.RecordBatch] = []
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE_TEXT, "a".join(WORD_ENDS), *added_tokens])
        self.cuts_texts = True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.cuts_texts = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = byte_view(texts)
        is_split_point = (
            _find_safe_split_points(content)
            if self.cuts_texts
            else np.zeros(len(content) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = (
            binary_array(content, split_points).cast(pa.binary()).dictionary_encode()
        )
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _ids_of(self, unique_segments: pa.Array) -> pa.ListArray:
        """Look up each segment's token ids in the cache, tokenizing and caching any misses."""
        cache = pa.Table.from_batches(self._blocks, CACHE_SCHEMA)
        match_indices = pc.index_in(cache["segment"], value_set=unique_segments)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_segments)), hit_indices)
        result_order = np.empty(len(unique_segments), np.int64)
        result_order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(unique_segments)
        )

        new_segments = unique_segments.take(miss_indices)
        new_ids = self._tokenize(new_segments)
        self._remember(pa.record_batch([new_segments, new_ids], schema=CACHE_SCHEMA))
        return pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        ).take(result_order)

    def _remember(self, block: pa.RecordBatch) -> None:
        if self._blocks and self._blocks[-1].nbytes < BLOCK_BYTES:
            block = pa.concat_batches([self._blocks.pop(), block])
        self._blocks.append(block)
        if (
            sum(cached_block.nbytes for cached_block in self._blocks)
            > MAX_REMEMBERED_BYTES
        ):
            del self._blocks[len(self._blocks) // 2 :]

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        strings = segments.cast(pa.string())
        ids = array("I")
        lengths = np.zeros(len(strings), np.int64)
        for start in range(0, len(strings), SEGMENTS_PER_CALL):
            batch = (
                strings[start : start + SEGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.array(ids, np.uint32)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> SegmentEncoder:
    return SegmentEncoder(definition)


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask marking each space before a word and each newline or punctuation mark directly after one."""
    is_alphanumeric, starts_word, ends_word = (
        np.frombuffer(content.tobytes().translate(table.tobytes()), bool)
        for table in (IS_ALPHANUMERIC, STARTS_WORD, ENDS_WORD)
    )
    is_split_point = np.zeros(len(content) + 1, bool)
    is_split_point[:-2] = (content[:-1] == ord(" ")) & starts_word[1:]
    is_split_point[1:-1] |= is_alphanumeric[:-1] & ends_word[1:]
    return is_split_point
