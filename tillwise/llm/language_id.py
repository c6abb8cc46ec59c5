"""Language identification with one Bloom filter of byte 4-grams per language.

The filters share their hash functions and are stored bit-sliced: each slot holds one bit per
language. The bitwise AND of an n-gram's slots is therefore a mask of all languages that contain it.
A text is assigned the language that matches the largest fraction of its n-grams, after correcting
for the false positive rate of that language's filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
)
from tillwise.llm.tasks import (
    SMALL_BATCH_BYTES,
    map_texts,
    text_or_empty,
    split_text_batches,
)
from tillwise.operators.batches import Batches, map_batches
from tillwise.sources.scratch import ScratchTable, compact_for_write

UNDETERMINED = "und"
NGRAM_BYTES = 4
HASH_FACTORS = (GOLDEN_GAMMA, *MIX_MULTIPLIERS)
SLOTS_PER_NGRAM = 10
MAX_LANGUAGES = 1024
# Number of text slices whose n-gram counts are pre-aggregated on the worker before being emitted.
SLICES_PER_TALLY = 16

# Maps every ASCII byte other than a lowercase letter to a space.
LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_lowercase else ord(" ")
    for byte in range(256)
)
MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, ordered by descending amount of training text per language.

    `planes[p, slot]` holds the bits of languages 8p to 8p + 7.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of `lang` and `score`, the fraction of the full text's n-grams found in that language.

        Null texts and texts without letters get `und` with score 0, as do all texts if no language was
        trained. Ties and texts too short for an n-gram resolve to the language with the most training text.
        """
        broadcast_filters = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast_filters.value.identify_batch(texts),
            "struct<lang:string,score:double>",
        )

    def identify_batch(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack([self.shares(texts), np.zeros(len(texts))])
        best_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores[np.arange(len(texts)), best_indices])],
            ["lang", "score"],
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        ngrams, ngram_counts = _extract_ngrams(texts)
        slots = list(_slots(ngrams, self.planes.shape[1]))
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, ngram_counts)
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        for plane_index, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            mask_counts = np.bincount(
                bin_offsets + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, 8 * plane_index : 8 * plane_index + 8] = mask_counts @ MASK_TO_BITS
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def train_language_filters(
    examples: DataFrame, min_frequency: float = 1e-5, min_ratio: float = 0.2
) -> LanguageFilters:
    """Build the Bloom filters from the n-gram counts of all (`text`, `lang`) rows.

    In a large corpus, quotations and label noise put nearly every n-gram in every language. An n-gram
    is therefore added to a language's filter only if its relative frequency is at least `min_frequency`
    and at least `min_ratio` times that in any other language. This also bounds the size of each filter.

    Rows with a null `lang` or no n-grams are skipped, duplicate rows are counted each time, and
    other columns are ignored. Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    labelled = examples.filter(F.isnotnull("lang")).select("lang", text_or_empty())
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram long, n long"
    )
    counts = ScratchTable(
        compact_for_write(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
    )
    totals = counts.rows.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = tuple(
        row.lang
        for row in totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"column lang has more than {MAX_LANGUAGES} values")

    frequency = F.col("n") / F.col("total")
    threshold = F.greatest(
        F.lit(min_frequency),
        min_ratio * F.max(frequency).over(Window.partitionBy("gram")),
    )
    frequent_ngrams = (
        counts.rows.join(F.broadcast(totals), "lang")
        .withColumn("typical", frequency >= threshold)
        .filter("typical")
    )
    n_slots = 1 << int(SLOTS_PER_NGRAM / min_frequency).bit_length()

    def build_filter(ngrams: pa.Table) -> pa.Table:
        is_set = np.zeros(n_slots, bool)
        for slots in _slots(ngrams["gram"].to_numpy(), n_slots):
            is_set[slots] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
        )

    planes = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    filters = (
        frequent_ngrams.select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    for language, packed in filters.collect():
        language_index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[language_index // 8] |= bits << (language_index % 8)
        false_positive_rates[language_index] = bits.mean() ** len(HASH_FACTORS)
    counts.drop()
    return LanguageFilters(languages, planes, false_positive_rates)


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose `text` is identified as one of `languages` (default: any) with at least `min_score`.

    Rows are returned unchanged. A language unseen in training can share a third of its n-grams with
    a trained language in the same script, so `min_score` must be higher than that.
    """
    allowed_languages = list(filters.languages if languages is None else languages)
    scored = documents.select(
        F.struct("*").alias("row"), filters.identify("text").alias("found")
    )
    return scored.filter(
        F.col("found.lang").isin(allowed_languages)
        & (F.col("found.score") >= min_score)
    ).select("row.*")


def _count_ngrams(batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        for language in batch["lang"].unique():
            text_slices = split_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))], SMALL_BATCH_BYTES
            )
            partial_counts = (
                np.unique(_extract_ngrams(text_slice["text"])[0], return_counts=True)
                for text_slice in text_slices
            )
            while chunk := list(islice(partial_counts, SLICES_PER_TALLY)):
                all_ngrams, counts = map(np.concatenate, zip(*chunk))
                ngrams, inverse_indices = np.unique(all_ngrams, return_inverse=True)
                yield pa.repeat(language, len(ngrams)), ngrams, np.bincount(
                    inverse_indices, counts
                ).astype(np.int64)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams and their count per text, after lowercasing and padding words with single spaces."""
    prefix, suffix, separator = (
        pa.scalar(padding, texts.type) for padding in (" ", " ", "")
    )
    text_bytes, offsets = byte_view(
        pc.binary_join_element_wise(prefix, pc.utf8_lower(texts), suffix, separator)
    )
    normalized = np.frombuffer(
        text_bytes.tobytes().translate(LETTER_TRANSLATION_TABLE), np.uint8
    )
    is_space = normalized == ord(" ")
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    lengths = np.diff(
        offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    )
    normalized = np.append(
        normalized[~is_repeated_space], np.zeros(NGRAM_BYTES, np.uint8)
    )

    windows = np.ndarray(len(normalized) - NGRAM_BYTES, "<u4", normalized, strides=(1,))
    n_incomplete = np.minimum(lengths, NGRAM_BYTES - 1)
    return (
        np.delete(
            windows,
            concat_ranges(lengths_to_offsets(lengths)[1:] - n_incomplete, n_incomplete),
        ),
        lengths - n_incomplete,
    )


def _slots(ngrams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' slot indices for each multiply-shift hash function. `n_slots` must be a power of two."""
    ngrams = ngrams.astype(np.uint64)
    for factor in HASH_FACTORS:
        slots = ngrams * factor
        slots >>= np.uint64(65 - n_slots.bit_length())
        yield slots.view(np.int64)
