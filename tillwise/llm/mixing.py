"""Mix sources by temperature sampling: upsample small sources and downsample large ones within a token budget.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 preserves
the original shares and exponent 0 makes them uniform. Bisection finds the exponent that reaches a
target entropy of the weights or, failing that, the lowest one that satisfies the epoch limit.

Each source is split into blocks of documents, and each epoch visits them in a new random order
until the source's budget is exhausted. Computing this schedule shuffles only IDs and token counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import SALT_COLUMN, HotKeys, find_hot_keys, lookup
from tillwise.operators.ordered import scan_in_order, sum_before
from tillwise.sources.scratch import compact_for_write, materialize

# Each pass over the sources evaluates the midpoints of several bisection steps at once.
STEPS_PER_PASS = 8
N_PASSES = 3


@dataclass(frozen=True)
class MixingTarget:
    """Target entropy, epoch limit and token budget for a mixture.

    `entropy_bits` is the target entropy of the weights. If it is None, the target is interpolated
    from the corpus entropy towards that of uniform weights by the fraction `flattening`. Each source
    is capped at `max_epochs` times its token count. `budget_epochs` is the size of the mixture
    as a multiple of the corpus size.
    """

    flattening: float = 0.9
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_epochs: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.budget_epochs <= self.max_epochs:
            raise ValueError("budget_epochs must be above 0 and at most max_epochs")


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. `sources` has the `source`, `tokens`, `weight` and `budget` of each source.

    `rows` holds each input row, unchanged, once per epoch in which it is sampled. `documents` adds a
    zero-based `epoch` and a `block_key`, replacing any existing columns with those names. Sorting by
    `block_key` gives a training order that interleaves blocks from all sources and epochs.
    """

    exponent: float
    sources: DataFrame
    rows: DataFrame
    documents: DataFrame


def count_word_tokens(text_column: str = "text") -> Column:
    """Count whitespace-delimited words, plus one for the end-of-text token."""
    return F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)) + 1


def mix_sources(
    documents: DataFrame,
    target: MixingTarget = MixingTarget(),
    token_count: Column | None = None,
    block_tokens: int = 1 << 15,
    seed: int = 0,
) -> Mixture:
    """Sample a mixture from rows with `doc_id` and `source`. `token_count` defaults to `count_word_tokens()`.

    The final epoch includes a document if more than half of it fits, so each source meets its
    budget to within half a document.

    A null source is treated as a regular source. Every document counts as at least one token, even
    if its text is null or empty. Rows with the same source and ID, including nulls, are kept or
    dropped together. Empty input produces empty output.
    """
    keyed = documents.select(
        F.to_json(F.struct("source")).alias("key"),
        "source",
        "doc_id",
        F.greatest(
            count_word_tokens() if token_count is None else token_count, F.lit(1)
        )
        .cast("long")
        .alias("size"),
        F.struct("*").alias("row"),
    )
    sizes = materialize(keyed.drop("row"))
    totals = materialize(
        compact_for_write(
            sizes.groupBy("key", "source").agg(F.sum("size").alias("tokens"))
        )
    )
    exponent, normaliser, n_tokens = _solve_exponent(totals, target)

    weight = F.pow("tokens", exponent) / normaliser
    budget = F.least(
        F.round(weight * (target.budget_epochs * n_tokens)),
        F.floor(F.col("tokens") * target.max_epochs),
    )
    sources = totals.withColumns({"weight": weight, "budget": budget.cast("long")})
    schedule = sources.select(
        "key",
        F.ceil(F.col("tokens") / block_tokens).alias("n_blocks"),
        F.expr("budget div tokens").alias("last_epoch"),
        (F.col("budget") % F.col("tokens")).alias("remainder"),
    )

    hot_keys = find_hot_keys(sizes, "key")
    schedule = materialize(
        compact_for_write(
            schedule.join(
                _find_epoch_cutoffs(sizes, schedule, hot_keys, seed), "key", "left"
            )
        )
    )
    n_epochs = F.col("last_epoch") + F.when(
        _place("last_epoch", seed) <= F.col("last_place"), 1
    ).otherwise(0)
    sampled = _join_schedule(
        keyed.select("key", "doc_id", "row"), schedule, hot_keys
    ).filter(n_epochs > 0)
    exploded = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1))
    )

    added_columns = {
        "epoch": F.col("epoch").cast("int"),
        "block_key": _place("epoch", seed)["block_key"],
    }
    input_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_columns
    ]
    mixed = exploded.select(
        *input_columns, *(column.alias(name) for name, column in added_columns.items())
    )
    return Mixture(exponent, sources.drop("key"), exploded.select("row.*"), mixed)


def _solve_exponent(
    totals: DataFrame, target: MixingTarget
) -> tuple[float, float, float]:
    """Return the exponent, the normaliser (sum of `tokens ** exponent`) and the total token count.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases, so
    the solution is the lowest exponent at which neither exceeds its target.
    """
    n_sources, min_tokens, n_tokens = totals.agg(
        F.count("*"), F.min("tokens"), F.sum("tokens")
    ).first()
    if not n_sources:
        return 1.0, 1.0, 0.0
    low = 0.0
    high = 1.0
    target_entropy = target.entropy_bits
    for _ in range(N_PASSES):
        exponents = np.linspace(low, high, 2**STEPS_PER_PASS + 1)
        normalisers, entropies = _evaluate_exponents(totals, exponents)
        if target_entropy is None:
            target_entropy = entropies[-1] + target.flattening * (
                math.log2(n_sources) - entropies[-1]
            )
        epochs = (
            min_tokens ** (exponents - 1)
            / normalisers
            * target.budget_epochs
            * n_tokens
        )
        is_feasible = (entropies <= target_entropy + 1e-12) & (
            epochs <= target.max_epochs
        )
        first_feasible = np.append(is_feasible[:-1], True).argmax()
        low = exponents[max(first_feasible - 1, 0)]
        high = exponents[first_feasible]
    return float(high), float(normalisers[first_feasible]), float(n_tokens)


def _evaluate_exponents(
    totals: DataFrame, exponents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normaliser and the entropy of the weights for each candidate exponent."""
    exponent_array = F.from_json(F.lit(str(exponents.tolist())), "array<double>")
    trials = totals.select(
        "tokens", F.posexplode(exponent_array).alias("trial", "exponent")
    )
    raw_weight = F.pow("tokens", "exponent")
    sums = trials.groupBy("trial").agg(
        F.sum(raw_weight), F.sum(raw_weight * F.log2(raw_weight))
    )
    _, normalisers, weighted_logs = np.array(sorted(sums.collect())).T
    return normalisers, np.log2(normalisers) - weighted_logs / normalisers


def _place(epoch_column: str, seed: int) -> Column:
    """Build a document's sort key for an epoch: its block's shuffled position, then its position in the block."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    block_key = F.xxhash64(
        "key", F.pmod(doc_hash, "n_blocks"), epoch_column, F.lit(seed)
    )
    return F.struct(block_key.alias("block_key"), doc_hash.alias("draw"))


def _find_epoch_cutoffs(
    sizes: DataFrame, schedule: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Find the sort key at which each source exhausts its budget in its final, partial epoch."""
    with_sort_key = _join_schedule(sizes, schedule, hot_keys).withColumn(
        "place", _place("last_epoch", seed)
    )
    doc_sizes = with_sort_key.groupBy("key", "remainder", "place").agg(
        F.sum("size").alias("size")
    )
    running_totals = scan_in_order(
        doc_sizes, ["key"], ["place"], spent=sum_before("size")
    )
    selected = running_totals.filter(
        2 * F.col("spent") + F.col("size") < 2 * F.col("remainder")
    )
    return selected.groupBy("key").agg(F.max("place").alias("last_place"))


def _join_schedule(df: DataFrame, schedule: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each row to its source's schedule. In a shuffle join, large sources are salted by `doc_id` to avoid skew."""
    return lookup(
        df.withColumn(
            SALT_COLUMN, F.pmod(F.hash("doc_id"), hot_keys.lane_count("key"))
        ),
        schedule,
        "key",
        hot_keys,
    )
