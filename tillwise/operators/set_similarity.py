"""Exact set similarity self-join using Jaccard similarity.

Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). With tokens sorted by ascending frequency, two similar sets must share a token between the
probing prefix of the larger set and the shorter indexing prefix of the smaller set. Each set is
assigned to a bucket per probing prefix token, flagged with `leads` if the token is also in its
indexing prefix, and compared only with the smaller sets flagged in the same bucket. Oversized
buckets, such as that of a best-selling product, are split by the second shared token, then the
third, and so on, without losing any matching pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import HotKeys, find_hot_keys, lookup, union_all
from tillwise.operators.ordered import scan_by_key, sum_before
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import ScratchTable, materialize

# A bucket is oversized if it needs more comparisons than a self-join of this many sets.
MAX_BUCKET_SIZE = 256


def find_similar_sets(
    df: DataFrame,
    threshold: float,
    min_size: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all set pairs `a` < `b` whose Jaccard `similarity` is at least `threshold`.

    `df` must contain distinct (`set`, `token`) rows. Sets with fewer than `min_size` tokens are
    ignored. `n_shared` is the intersection size. Sets are never collected into a single row, so
    there is no limit on their size.
    """
    ratio = Fraction(str(threshold))
    tokens = materialize(df.select("set", "token"))
    hot_sets = find_hot_keys(tokens, "set")
    min_overlap = math.ceil(ratio * min_size)
    prefixes = materialize(
        _build_prefixes(tokens, hot_sets, ratio, min_size, min_overlap)
    )
    candidates = materialize(
        _find_candidate_pairs(
            _build_buckets(prefixes, hot_sets, min_overlap, max_bucket_size),
            ratio,
            max_bucket_size,
        )
    )

    union_size = F.col("both_sizes") - F.col("n_shared")
    return (
        lookup(tokens.withColumnRenamed("set", "a"), candidates, "a", hot_sets)
        .join(tokens.withColumnRenamed("set", "b"), ["b", "token"], "left_semi")
        .groupBy("a", "b", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") * ratio.denominator >= union_size * ratio.numerator)
        .select(
            "a", "b", "n_shared", (F.col("n_shared") / union_size).alias("similarity")
        )
    )


def _build_prefixes(
    tokens: DataFrame,
    hot_sets: HotKeys,
    ratio: Fraction,
    min_size: int,
    min_overlap: int,
) -> DataFrame:
    """Return each set's least frequent tokens with their `position`.

    `slack` is the maximum number of the set's tokens that a similar set can be missing.
    `lead_slack` is the same bound when the other set is at least as large.
    """

    def scale_size(fraction: Fraction) -> Column:
        return F.call_function(
            "div", F.col("size") * fraction.numerator, F.lit(fraction.denominator)
        )

    token_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("token"), F.lit(64))
    )
    set_stats = (
        tokens.groupBy("set")
        .agg(F.count("*").alias("size"), F.bit_xor(token_bit).alias("parity"))
        .filter(F.col("size") >= min_size)
        .withColumns(
            {
                "slack": scale_size(1 - ratio),
                "lead_slack": scale_size((1 - ratio) / (1 + ratio)),
            }
        )
    )
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    enriched = lookup(
        lookup(tokens, frequencies, "token", find_hot_keys(tokens, "token")),
        set_stats,
        "set",
        hot_sets,
    )
    ranked = scan_by_key(
        enriched, "set", ["frequency", "token"], hot_sets, position=sum_before(F.lit(1))
    )
    return ranked.filter(
        (F.col("position") < F.col("slack") + min_overlap) & (F.col("frequency") > 1)
    ).drop("frequency")


def _build_bucket_entries(prefixes: DataFrame, n_shared: int) -> DataFrame:
    """Return candidates for the next shared token after `n_shared` matches, with `leads` marking the indexing prefix."""
    n_skipped = F.col("position") - n_shared
    return prefixes.filter(n_skipped <= F.col("slack")).withColumn(
        "leads", n_skipped <= F.col("lead_slack")
    )


def _comparison_count() -> Column:
    """Return an aggregate that counts the pairwise comparisons in a bucket."""
    return (F.count_if("leads") * (F.count("*") - 1.0)).alias("comparisons")


def _build_buckets(
    prefixes: DataFrame, hot_sets: HotKeys, min_overlap: int, max_bucket_size: int
) -> DataFrame:
    """Assign sets to buckets so that every similar pair shares a `bucket` where `leads` is true for the smaller set."""
    # Bucket each pair by the smaller set's size class to keep very large sets out of the buckets of small sets.
    min_size_class, max_size_class = (
        F.floor(F.log2(size) / 2)
        for size in (F.col("size") - F.col("slack"), F.col("size"))
    )
    entries = (
        _build_bucket_entries(prefixes, 0)
        .withColumn("size_class", F.explode(F.sequence(min_size_class, max_size_class)))
        .withColumn("bucket", F.xxhash64("size_class", "token"))
    )
    finalized = []
    for n_shared in range(1, min_overlap):
        split_result = _split_oversized_buckets(
            entries, prefixes, hot_sets, n_shared, max_bucket_size
        )
        if split_result is None:
            break
        unsplit, entries = split_result
        finalized.append(unsplit)
    return union_all(
        df.select("bucket", "leads", "set", "size", "parity")
        for df in (*finalized, entries)
    )


def _split_oversized_buckets(
    entries: DataFrame,
    prefixes: DataFrame,
    hot_sets: HotKeys,
    n_shared: int,
    max_bucket_size: int,
) -> tuple[DataFrame, DataFrame] | None:
    """Split oversized buckets, whose sets already share `n_shared` tokens, by the next shared token.

    Returns the unsplit entries and the sub-bucket entries, or None if no bucket is oversized.
    A bucket is split only if that reduces the number of comparisons, which may not be the case
    when its sets are all similar to each other.
    """
    n_next_tokens = F.col("slack") + n_shared - F.col("position")
    bucket_stats = entries.groupBy("bucket").agg(
        _comparison_count(), F.sum(n_next_tokens).alias("n_new_entries")
    )
    is_split_candidate = F.col("comparisons") > F.greatest(
        "n_new_entries", F.lit(max_bucket_size**2)
    )
    oversized = ScratchTable(
        bucket_stats.filter(is_split_candidate).select("bucket", "comparisons"),
        n=F.count("*"),
    )
    if not oversized.metrics["n"]:
        return None

    hot_buckets = find_hot_keys(entries, "bucket")
    parent_entries = lookup(
        entries, oversized.rows, "bucket", hot_buckets, "left_semi"
    ).select(
        "set", F.col("bucket").alias("parent"), F.col("position").alias("last_position")
    )
    child_entries = materialize(
        lookup(
            _build_bucket_entries(prefixes, n_shared), parent_entries, "set", hot_sets
        )
        .filter(F.col("position") > F.col("last_position"))
        .withColumn("bucket", F.xxhash64("parent", "token"))
        .drop("last_position")
    )
    split_costs = (
        child_entries.groupBy("parent", "bucket")
        .agg(_comparison_count())
        .groupBy("parent")
        .sum("comparisons")
    )
    bucket_costs = split_costs.toDF("bucket", "after_split").join(
        oversized.rows, "bucket"
    )
    buckets_to_split = materialize(
        bucket_costs.filter(F.col("after_split") < F.col("comparisons")).select(
            "bucket"
        )
    )
    return (
        lookup(entries, buckets_to_split, "bucket", hot_buckets, "left_anti"),
        lookup(
            child_entries,
            buckets_to_split.toDF("parent"),
            "parent",
            hot_buckets,
            "left_semi",
        ).drop("parent"),
    )


def _find_candidate_pairs(
    entries: DataFrame, ratio: Fraction, max_bucket_size: int
) -> DataFrame:
    """Return distinct pairs `a` < `b` that share a bucket and pass the cheap size and parity filters.

    `both_sizes` is the sum of the two set sizes.
    """
    entries = materialize(entries)
    n_salts = F.ceil(F.count("*") / max_bucket_size).cast("int").alias("n_lanes")
    active_buckets = (
        entries.groupBy("bucket")
        .agg(_comparison_count(), n_salts)
        .filter(F.col("comparisons") > 0)
    )
    entries = lookup(
        entries, active_buckets, "bucket", find_hot_keys(entries, "bucket")
    )

    def salt_and_repartition(df: DataFrame, salt: Column, alias: str) -> DataFrame:
        salted = df.select(
            "bucket", salt.alias("lane"), F.struct("size", "set", "parity").alias(alias)
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), "bucket", "lane"
        )

    smaller = salt_and_repartition(
        entries.filter("leads"),
        F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)),
        "smaller",
    )
    larger = salt_and_repartition(entries, F.pmod(F.hash("set"), "n_lanes"), "larger")
    id_columns = ("smaller.set", "larger.set")
    size_sum = F.col("smaller.size") + F.col("larger.size")
    # The Hamming distance between the parity bitmaps is a lower bound on the size of the symmetric difference.
    hamming_distance = F.bit_count(
        F.col("smaller.parity").bitwiseXOR(F.col("larger.parity"))
    )
    min_difference = F.greatest(
        F.col("larger.size") - F.col("smaller.size"), hamming_distance
    )
    max_difference_ratio = (1 - ratio) / (1 + ratio)
    return (
        smaller.join(larger.hint("merge"), ["bucket", "lane"])
        .filter(F.col("smaller") < F.col("larger"))
        .filter(
            min_difference * max_difference_ratio.denominator
            <= size_sum * max_difference_ratio.numerator
        )
        .select(
            F.least(*id_columns).alias("a"),
            F.greatest(*id_columns).alias("b"),
            size_sum.alias("both_sizes"),
        )
        .distinct()
    )
