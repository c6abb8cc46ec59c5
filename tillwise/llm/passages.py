"""Split texts into passages and extract a fixed-length feature vector for each."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    byte_view,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    split_words,
)

PASSAGE_BYTES = 512

# ASCII character classes. Two extra classes cover all other ASCII bytes and all non-ASCII bytes.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        N_CHARACTER_CLASSES - 2 + (byte > 127),
    )
    for byte in range(256)
)
WORD_LENGTHS = 16
WORD_BUCKETS = 64
N_FEATURES = N_CHARACTER_CLASSES**2 + WORD_LENGTHS + WORD_BUCKETS + 3


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `N_FEATURES` values in [0, 1] per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most `PASSAGE_BYTES`; an empty text has one empty passage.
    Features are the square roots of the relative frequencies of character-class bigrams, word lengths,
    hashed words, words repeated within the passage and word trigrams repeated within the text,
    followed by the square root of the passage size as a fraction of `PASSAGE_BYTES`.
    """
    content, text_offsets = byte_view(texts)
    text_bytes = np.diff(text_offsets)
    n_passages = np.maximum(-(-text_bytes // PASSAGE_BYTES), 1)
    passage_to_text = parent_indices(lengths_to_offsets(n_passages))
    starts = (
        text_offsets[passage_to_text]
        + concat_ranges(0, n_passages)
        * text_bytes[passage_to_text]
        // n_passages[passage_to_text]
    )
    bounds = np.append(starts, len(content))

    fill_ratio = np.diff(bounds) / PASSAGE_BYTES
    features = [
        _character_bigram_features(content, bounds),
        _word_features(content, bounds, passage_to_text),
        fill_ratio,
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32), lengths_to_offsets(
        n_passages
    )


def _character_bigram_features(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sizes = np.diff(bounds)
    classes = np.frombuffer(content.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    prev_classes = np.roll(classes, 1)
    prev_classes[bounds[:-1][sizes > 0]] = BYTE_TO_CLASS[ord(" ")]
    return (
        _count_per_passage(
            parent_indices(bounds),
            prev_classes * N_CHARACTER_CLASSES + classes,
            len(sizes),
            N_CHARACTER_CLASSES**2,
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _word_features(
    content: np.ndarray, bounds: np.ndarray, passage_to_text: np.ndarray
) -> np.ndarray:
    words = split_words(binary_array(content, bounds).view(pa.large_string()))
    n_passages = len(passage_to_text)
    passage_ids = parent_indices(words.offsets)
    hashes = words.hashes()
    lengths = np.minimum(np.diff(byte_view(words.vocabulary)[1]), WORD_LENGTHS)[
        words.codes
    ]

    text_ids = passage_to_text[passage_ids].astype(np.uint64)
    trigram_starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    trigrams = (
        ((hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:])
        * GOLDEN_GAMMA
        + text_ids[2:]
    )[trigram_starts]
    counts = [
        _count_per_passage(passage_ids, lengths - 1, n_passages, WORD_LENGTHS),
        _count_per_passage(
            passage_ids, hashes.view(np.int64) % WORD_BUCKETS, n_passages, WORD_BUCKETS
        ),
        _count_duplicates(
            hashes + passage_ids.astype(np.uint64), passage_ids, n_passages
        ),
        _count_duplicates(trigrams, passage_ids[trigram_starts], n_passages),
    ]
    return np.column_stack(counts) / np.maximum(np.diff(words.offsets), 1)[:, None]


def _count_per_passage(
    passage_ids: np.ndarray, values: np.ndarray, n_passages: int, n_values: int
) -> np.ndarray:
    return np.bincount(
        passage_ids * n_values + values, minlength=n_passages * n_values
    ).reshape(n_passages, n_values)


def _count_duplicates(
    keys: np.ndarray, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count previously seen keys per passage. The passage id is packed into the low bits so one sort suffices."""
    passage_mask = np.uint64((1 << 23) - 1)
    sorted_keys = np.sort(mix64(keys) & ~passage_mask | passage_ids.astype(np.uint64))
    duplicates = sorted_keys[1:][(sorted_keys[1:] ^ sorted_keys[:-1]) <= passage_mask]
    return np.bincount(
        (duplicates & passage_mask).astype(np.int64), minlength=n_passages
    )
