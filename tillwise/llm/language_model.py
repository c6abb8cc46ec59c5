"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are ASCII-lowercased and split on ASCII whitespace, and an end token is appended to each.
The network predicts units. Every word that meets a minimum count is a unit with its own input and
output embedding, so the network grows with the vocabulary. Tasks on the same machine read it from
one shared file, and each copies only the embeddings it trains.

Rare and unseen words are hashed by prefix into buckets (the spelling units). A bucket's probability
is split among its words with add-one smoothing, with one extra count reserved for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    Words,
    byte_view,
    lengths_to_offsets,
    parent_indices,
    mix64,
    split_words,
)
from tillwise.llm.log_bilinear import Parameters, Predictor, Trainer, build_trigrams
from tillwise.llm.shared_arrays import SharedArrays
from tillwise.llm.tasks import (
    repartition_and_sort,
    iter_key_runs,
    text_or_empty,
    split_text_batches,
)
from tillwise.llm.vectors import pack_arrays, unpack_arrays
from tillwise.llm.word_index import WordIndex
from tillwise.operators.batches import Batches, map_batches
from tillwise.sources.files import Location
from tillwise.sources.scratch import (
    ScratchTable,
    compact_for_write,
    materialize,
    create_temporary_folder,
)

# Words never contain whitespace, so a space is a safe end-of-text sentinel.
END_TOKEN = " "
SPELLING_UNITS = 256
SPELLING_BYTES = 3
# The most frequent words each get a singleton class, so their tokens skip the within-class softmax.
SINGLE_WORD_CLASSES = 128
# Other words are assigned to classes within frequency-rank bands, whose bounds grow by this factor.
BAND_GROWTH = 8
# Weight rows per shuffled block when averaging the per-task model replicas.
BLOCK_ROWS = 4096
# A task flushes its buffered word counts to the shuffle once they exceed this size.
MAX_PENDING_BYTES = 24 << 20


@dataclass(frozen=True)
class Lexicon:
    """Words that have their own unit, with their counts, ordered by class. The spelling units form the last class."""

    words: pa.Array
    counts: np.ndarray
    class_offsets: np.ndarray
    index: WordIndex

    @classmethod
    def of(cls, counts: pa.Table) -> Lexicon:
        """Build a lexicon by grouping all (`word`, `n`) rows into classes of similar frequency and spelling.

        Both the number of classes and their size grow with the square root of the vocabulary size.
        """
        ranked = counts.sort_by([("n", "descending"), ("word", "ascending")])
        start = min(SINGLE_WORD_CLASSES, len(ranked))
        bands, class_sizes = [ranked[:start]], [1] * start
        while start < len(ranked):
            band = ranked[start : start * BAND_GROWTH].sort_by("word")
            # More classes add cost for every token, while larger classes only add cost for this band's tokens.
            class_size = 4 * math.isqrt(len(band))
            class_sizes += [
                min(class_size, len(band) - offset)
                for offset in range(0, len(band), class_size)
            ]
            bands.append(band)
            start += len(band)
        ordered = pa.concat_tables(bands)
        words = ordered["word"].combine_chunks()
        return cls(
            words,
            ordered["n"].to_numpy(),
            lengths_to_offsets([*class_sizes, SPELLING_UNITS]),
            WordIndex.of(words),
        )

    @property
    def n_units(self) -> int:
        return len(self.words) + SPELLING_UNITS

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit ID and count of each distinct word. The count is 0 for words not in the lexicon."""
        matched, word_ids = self.index.find(vocabulary)
        units = len(self.words) + _hash_word_prefixes(vocabulary)
        counts = np.zeros(len(vocabulary), np.int64)
        units[matched], counts[matched] = word_ids, self.counts[word_ids]
        return units, counts


@dataclass(frozen=True)
class StoredNetwork:
    """A broadcastable handle to model parameters whose weight tables are stored in a shared folder."""

    outline: Parameters
    tables: SharedArrays

    @classmethod
    def write(cls, folder: Location, parameters: Parameters) -> StoredNetwork:
        return cls(
            replace(parameters, tables={}),
            SharedArrays.write(folder, parameters.tables),
        )

    def open(self) -> Parameters:
        return replace(self.outline, tables=self.tables.open())


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `n_tokens` tokens. `counts` has a (`word`, `n`) row for each of `n_words` distinct words."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Lexicon
    unit_masses: np.ndarray
    network: StoredNetwork

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each (`doc_id`, `text`) row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the log10 probability of the whole text, and `base_score` is the add-one unigram
        baseline. `n_known` counts the tokens seen in training. Null or empty text consists of just the
        end token. Rows with a null or duplicate ID are scored independently. Other columns are ignored.
        """
        partial_scores = materialize(
            self._score_in_tasks(documents).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        # Common words would be hot keys in this join, but they were already counted map-side.
        matched_words = partial_scores.select("serial", F.inline("rare")).join(
            self.counts, "word"
        )
        rare_totals = matched_words.groupBy("serial").agg(
            F.sum("times").alias("n_rare"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare"),
        )
        log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
        return partial_scores.join(rare_totals, "serial", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens") * math.log10(self.n_tokens + self.n_words + 1)
            ).alias("base_score"),
            (log_counts + F.col("log_units")).alias("score"),
        )

    def _score_in_tasks(self, documents: DataFrame) -> DataFrame:
        """Compute each score map-side, except for the rare-word count terms. Rare words are emitted for a join."""
        broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.lexicon, np.log(self.unit_masses), self.network)
        )

        def score_partition(batches: Batches) -> Iterator[Sequence]:
            lexicon, log_masses, network = broadcast.value
            predictor = Predictor.of(network.open())
            for batch in split_text_batches(batches):
                tokens = _tokenize(batch["text"])
                units, counts = (
                    values[tokens.codes]
                    for values in lexicon.look_up(tokens.vocabulary)
                )
                log_probs = predictor.log_probabilities(
                    build_trigrams(units, tokens.offsets, lexicon.n_units)
                )
                terms = (
                    np.sign(counts),
                    np.log10(counts + 1),
                    (log_probs - log_masses[units]) / math.log(10),
                )
                sums = [np.add.reduceat(term, tokens.offsets[:-1]) for term in terms]
                yield batch["doc_id"], np.diff(
                    tokens.offsets
                ), *sums, _count_words_per_text(tokens, counts == 0)

        schema = (
            "doc_id long, n_tokens long, n_common long, log_counts double, log_units double,"
            " rare array<struct<word:string,times:long>>"
        )
        return map_batches(
            documents.select("doc_id", text_or_empty()), score_partition, schema
        )


def train_language_model(
    documents: DataFrame,
    min_count: int = 3,
    vector_size: int = 16,
    n_rounds: int = 2,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in the `text` column and train the network on them for one epoch.

    Documents are hashed into `n_rounds` shards, one per round. In each round, every task trains its
    own model replica, and each vector is averaged over the replicas that updated it. The weights
    therefore depend slightly on the input partitioning, although the counts do not.

    Every word seen at least `min_count` times gets its own unit, with no cap on vocabulary size. Rarer
    words train the spelling units, which also cover unseen words. Null text is treated as empty and rows
    are not deduplicated. With empty input, all words are unseen and all units are equally likely.
    """
    texts = documents.select(text_or_empty())
    partial_counts = map_batches(
        texts, _count_words, "word string, spelling int, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "spelling").agg(F.sum("n").alias("n"))
    )
    lexicon = Lexicon.of(
        counts.filter(F.col("n") >= min_count).select("word", "n").toArrow()
    )

    n_tokens, n_words = np.zeros((2, SPELLING_UNITS), np.int64)
    rare_counts = counts.filter(F.col("n") < min_count)
    for bucket, token_count, word_count in (
        rare_counts.groupBy("spelling").agg(F.sum("n"), F.count("*")).collect()
    ):
        n_tokens[bucket], n_words[bucket] = token_count, word_count
    masses = np.concatenate([lexicon.counts + 1, n_tokens + n_words + 1])

    frequencies = masses / masses.sum()
    parameters = Parameters.initial(
        frequencies, vector_size, seed, lexicon.class_offsets
    )
    for shard_id in range(n_rounds):
        shard = documents.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_rounds)) == shard_id
        ).select(text_or_empty())
        _train(shard, parameters, lexicon, frequencies, [seed, shard_id])
    totals = int(lexicon.counts.sum() + n_tokens.sum()), len(lexicon.words) + int(
        n_words.sum()
    )
    network = StoredNetwork.write(
        create_temporary_folder(documents.sparkSession, "network"), parameters
    )
    return LanguageModel(counts.select("word", "n"), *totals, lexicon, masses, network)


def _train(
    texts: DataFrame,
    parameters: Parameters,
    lexicon: Lexicon,
    frequencies: np.ndarray,
    seed: list[int],
) -> None:
    """Train one replica per task and apply the averaged updates to `parameters` in place.

    Each row's update is weighted by its squared gradients, so tasks that never saw a word do not dilute it.
    """
    folder = create_temporary_folder(texts.sparkSession, "network")
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (StoredNetwork.write(folder, parameters), lexicon, frequencies)
    )

    def train_partition(batches: Batches) -> Iterator[Sequence]:
        network, task_lexicon, noise_distribution = broadcast.value
        trainer = Trainer(
            network.open(), noise_distribution, [*seed, TaskContext.get().partitionId()]
        )
        for batch in split_text_batches(batches):
            tokens = _tokenize(batch["text"])
            units = task_lexicon.look_up(tokens.vocabulary)[0][tokens.codes]
            trainer.learn(build_trigrams(units, tokens.offsets, task_lexicon.n_units))
        for name, start_row, weights, deltas in trainer.changes(BLOCK_ROWS):
            yield [name], [start_row], [pack_arrays(weights, deltas.astype(np.float16))]

    schema = "name string, first long, moves binary"
    blocks = repartition_and_sort(
        map_batches(texts, train_partition, schema), ["name", "first"]
    )
    averaged = ScratchTable(
        compact_for_write(map_batches(blocks, _average_updates, schema))
    )
    for name, start_row, packed in averaged.rows.toLocalIterator():
        (deltas,) = unpack_arrays(packed)
        parameters.tables[name][start_row : start_row + len(deltas)] += deltas
    averaged.drop()
    broadcast.destroy()
    folder.remove()


def _average_updates(batches: Batches) -> Iterator[Sequence]:
    for (name, start_row), runs in groupby(
        iter_key_runs(batches, "name", "first"), lambda run: run[0]
    ):
        sums, total = 0, 0
        for packed in (packed for _, rows in runs for packed in rows["moves"]):
            weights, deltas = unpack_arrays(packed.as_py())
            dense_deltas = np.zeros((len(weights), deltas.shape[1]))
            dense_deltas[weights > 0] = deltas
            sums = sums + weights[:, None] * dense_deltas
            total = total + weights
        yield [name], [start_row], [
            pack_arrays(
                (sums / np.where(total > 0, total, 1)[:, None]).astype(np.float16)
            )
        ]


def _tokenize(texts: pa.Array) -> Words:
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    terminated = np.insert(codes, offsets[1:], len(vocabulary))
    return Words(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
        terminated,
        offsets + np.arange(len(offsets)),
    )


def _count_words(batches: Batches) -> Iterator[Sequence]:
    def merge_counts(tables: list[pa.Table]) -> Sequence:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        words = sums["word"].combine_chunks()
        return words, _hash_word_prefixes(words), sums["n_sum"].combine_chunks()

    pending = []
    for batch in split_text_batches(batches):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
        pending.append(
            pa.table({"word": tokens.vocabulary, "n": counts}).filter(counts > 0)
        )
        if sum(table.nbytes for table in pending) > MAX_PENDING_BYTES:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _hash_word_prefixes(words: pa.Array) -> np.ndarray:
    """Hash each word to a bucket by its leading bytes, a good signal of a rare word's language and type."""
    content, offsets = byte_view(words)
    keys = np.zeros(len(words), np.uint64)
    for position in range(SPELLING_BYTES):
        byte_indices = offsets[:-1] + position
        keys = keys << np.uint64(8) | content.take(byte_indices, mode="clip") * (
            byte_indices < offsets[1:]
        )
    return (mix64(keys) % np.uint64(SPELLING_UNITS)).astype(np.int64)


def _count_words_per_text(tokens: Words, mask: np.ndarray) -> pa.ListArray:
    """Return per-text word counts for the tokens selected by `mask`."""
    vocab_size = len(tokens.vocabulary)
    keys, counts = np.unique(
        parent_indices(tokens.offsets)[mask] * vocab_size + tokens.codes[mask],
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [tokens.vocabulary.take(keys % vocab_size), pa.array(counts)], ["word", "times"]
    )
    offsets = np.searchsorted(keys, np.arange(len(tokens.offsets)) * vocab_size)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
