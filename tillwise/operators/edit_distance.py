"""An exact similarity self-join on texts within a Levenshtein distance of two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.groups import Groups
from tillwise.operators.joins import find_hot_keys, lookup, with_group_size
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import ScratchTable, materialize

MAX_EDITS = 2
# Up to this bucket size, an all-pairs comparison is cheaper than generating finer signatures.
MAX_ALL_PAIRS_BLOCK_SIZE = 256
# The number of deletion signatures is quadratic in text length, so longer texts use segment signatures.
MAX_SHORT_TEXT_LENGTH = 32


def find_similar_text_pairs(
    records: DataFrame, max_all_pairs_size: int = MAX_ALL_PAIRS_BLOCK_SIZE
) -> DataFrame:
    """Given (`id`, `block`, `text`) rows, return all ID pairs `a` < `b` in the same block within two `edits`.

    An edit inserts, deletes or replaces one code point. Texts are deduplicated first. In a large
    block, only texts that share a signature are compared. Any two texts within two edits share
    one, so this scales to any block size without missing pairs.
    """
    keyed = materialize(records.select("id", "block", "text")).withColumn(
        "spelling", _block_text_key("block", "text")
    )
    texts = materialize(keyed.select("block", "text").distinct())
    similar_texts = (
        Groups(build_candidate_buckets(texts, max_all_pairs_size))
        .pairs()
        .filter(F.abs(F.length("a.text") - F.length("b.text")) <= MAX_EDITS)
        .withColumn("edits", F.levenshtein("a.text", "b.text", MAX_EDITS))
        .filter((F.col("edits") > 0) & (F.col("a.block") == F.col("b.block")))
        .select(
            _block_text_key("a.block", "a.text"),
            _block_text_key("b.block", "b.text"),
            "edits",
        )
        .toDF("spelling", "other_spelling", "edits")
        .distinct()
    )

    ids = keyed.select("spelling", "id")
    hot_keys = find_hot_keys(keyed, "spelling")
    left_matches = lookup(ids, similar_texts, "spelling", hot_keys).select(
        "other_spelling", "id", "edits"
    )
    fuzzy_matches = lookup(
        ids, left_matches.toDF("spelling", "other", "edits"), "spelling", hot_keys
    ).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "edits"
    )
    exact_matches = (
        Groups(ids.toDF("group", "member"))
        .pairs()
        .select("a", "b", F.lit(0).alias("edits"))
    )
    return fuzzy_matches.union(exact_matches)


def build_candidate_buckets(
    texts: DataFrame, max_all_pairs_size: int = MAX_ALL_PAIRS_BLOCK_SIZE
) -> DataFrame:
    """Bucket materialized, distinct (`block`, `text`) rows so that any two within two edits share a bucket.

    A small block is one bucket. Larger blocks are split by segment signatures, at most twelve per text.
    Deletion signatures are far more numerous, so they are generated only for buckets that remain oversized.
    """

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.select(
            F.xxhash64("block", "signature").alias("group"),
            F.struct("block", "text").alias("member"),
        )

    blocks = with_group_size(texts, "block", "size")
    block_buckets = assign_buckets(
        blocks.filter(F.col("size").between(2, max_all_pairs_size)).withColumn(
            "signature", F.lit("")
        )
    )
    segments = ScratchTable(
        assign_buckets(
            _segment_signatures(blocks.filter(F.col("size") > max_all_pairs_size))
        ),
        n=F.count("*"),
    )
    if not segments.metrics["n"]:
        return block_buckets

    sized = with_group_size(segments.rows, "group", "size")
    length = F.length("member.text")
    segment_buckets = sized.filter(
        (F.col("size") > 1)
        & ((F.col("size") <= max_all_pairs_size) | (length > MAX_SHORT_TEXT_LENGTH))
    )
    oversized = sized.filter(F.col("size") > max_all_pairs_size).select("member.*")
    oversized = oversized.repartition(
        get_shuffle_partitions(texts.sparkSession), "block", "text"
    ).distinct()
    return block_buckets.union(segment_buckets.drop("size")).union(
        assign_buckets(_deletion_signatures(oversized))
    )


def _block_text_key(block_col: str, text_col: str) -> Column:
    """Build a length-prefixed composite key from the block and text columns."""
    return F.concat_ws(":", F.length(block_col), block_col, text_col)


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate every variant with up to two code points deleted. Texts within two edits share a variant."""
    length = F.length("text")

    def delete_at(text: Column, position_col: str) -> Column:
        return F.overlay(text, F.lit(""), F.col(position_col), F.lit(1))

    # A position past the end deletes nothing.
    return (
        texts.filter(length <= MAX_SHORT_TEXT_LENGTH + MAX_EDITS)
        .withColumn("first", F.explode(F.sequence(F.lit(1), length + 1)))
        .withColumn(
            "second", F.explode(F.sequence("first", F.greatest("first", length)))
        )
        .withColumn("signature", delete_at(delete_at(F.col("text"), "first"), "second"))
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Generate segment signatures for every possible length of the shorter text in a matching pair.

    If the shorter text is split into three segments, two edits leave at least one intact. Some intact
    segment has no more edits on either side of it than there are segments on that side, which bounds
    the shifts to try (Li et al., "Pass-Join", 2011).
    """
    length = F.length("text")
    n_segments = MAX_EDITS + 1
    start, end = (
        F.floor(F.col("shorter") * (F.col("part") + offset) / n_segments).cast("int")
        for offset in (0, 1)
    )
    segment = F.substring("text", start + F.col("shift") + 1, end - start)
    return (
        texts.withColumn(
            "shorter",
            F.explode(F.sequence(F.greatest(length - MAX_EDITS, F.lit(0)), length)),
        )
        .withColumn("part", F.explode(F.lit(list(range(n_segments)))))
        .withColumn("shift", F.explode(F.sequence(-F.col("part"), "part")))
        .filter(
            F.abs(length - F.col("shorter") - F.col("shift"))
            <= MAX_EDITS - F.col("part")
        )
        .filter((start + F.col("shift") >= 0) & (end + F.col("shift") <= length))
        .withColumn("signature", F.concat_ws(":", "shorter", "part", segment))
    )
