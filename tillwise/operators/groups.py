"""Group memberships, such as products in baskets, and pair generation for groups of any size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import HotKeys, find_hot_keys, lookup, reduce_by_key
from tillwise.operators.partitions import estimate_partitions
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import ScratchTable, materialize

# Maximum number of members collected into one array. Approximate, since hash buckets are uneven.
MAX_SMALL_GROUP_SIZE = 256


class Groups:
    """Materialized (`group`, `member`) rows, split by group size.

    `small` holds the rows of groups with at most `max_small` rows. `large` holds the remaining
    rows with their group's `size`, and is None if there are no large groups.
    """

    def __init__(self, rows: DataFrame, max_small: int = MAX_SMALL_GROUP_SIZE):
        self.rows = materialize(rows.select("group", "member"))
        self.max_small = max_small
        self.hot_groups = find_hot_keys(self.rows, "group")

    @cached_property
    def hot_members(self) -> HotKeys:
        return find_hot_keys(self.rows, "member")

    @cached_property
    def sizes(self) -> DataFrame:
        """One row per `group` with its `size`."""
        return reduce_by_key(
            self.rows,
            ["group"],
            lambda df: df.groupBy("group").agg(F.count("*").alias("size")),
        )

    @cached_property
    def large_sizes(self) -> DataFrame | None:
        large = ScratchTable(
            self.sizes.filter(F.col("size") > self.max_small), n=F.count("*")
        )
        return large.rows if large.metrics["n"] else None

    @property
    def small(self) -> DataFrame:
        if self.large_sizes is None:
            return self.rows
        return lookup(
            self.rows, self.large_sizes, "group", self.hot_groups, "left_anti"
        )

    @property
    def large(self) -> DataFrame | None:
        return (
            None
            if self.large_sizes is None
            else lookup(self.rows, self.large_sizes, "group", self.hot_groups)
        )

    def small_pairs(self) -> DataFrame:
        """Return (`group`, `a`, `b`) with a < b for small groups: fewer than `max_small` pairs per membership."""
        return _explode_pairs(
            self._spread(self.small, "group").groupBy("group").agg(_collect_members())
        )

    def pairs(self) -> DataFrame:
        """Return (`group`, `a`, `b`) with a < b for both small and large groups.

        The output is quadratic in group size, so callers should first prune or split their groups
        until only the pairs they need remain. Large groups are split into chunks, and each pair
        of chunks can be processed by a separate task.
        """
        if self.large is None:
            return self.small_pairs()
        n_chunks = F.ceil(F.col("size") / self.max_small).cast("int")
        chunks = self.large.groupBy(
            "group",
            n_chunks.alias("n_chunks"),
            F.pmod(F.hash("member"), n_chunks).alias("chunk"),
        ).agg(_collect_members())
        chunk_pairs = chunks.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
        )
        lower = chunk_pairs.filter(F.col("chunk") < F.col("other")).select(
            "group", "chunk", "other", "members"
        )
        upper = chunk_pairs.filter(F.col("chunk") > F.col("other")).select(
            "group",
            F.col("other").alias("chunk"),
            F.col("chunk").alias("other"),
            F.col("members").alias("partners"),
        )
        join_keys = ["group", "chunk", "other"]
        cross_chunk_pairs = (
            self._spread(lower, *join_keys)
            .join(self._spread(upper, *join_keys).hint("merge"), join_keys)
            .select("group", F.explode("members").alias("member"), "partners")
            .select("group", "member", F.explode("partners").alias("partner"))
            .select(
                "group",
                F.least("member", "partner").alias("a"),
                F.greatest("member", "partner").alias("b"),
            )
        )
        return self.small_pairs().union(_explode_pairs(chunks)).union(cross_chunk_pairs)

    def _spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        # Set the partition count explicitly, since AQE would coalesce based on the small pre-explode input.
        return rows.repartition(
            max(get_shuffle_partitions(rows.sparkSession), estimate_partitions(rows)),
            *keys,
        )


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each (`a`, `b`) pair in both directions, as columns `src_col` and `dst_col`."""
    directions = [
        F.struct(F.col(src).alias(src_col), F.col(dst).alias(dst_col))
        for src, dst in ("ab", "ba")
    ]
    return pairs.select(
        F.inline(F.array(*directions)),
        *(name for name in pairs.columns if name not in ("a", "b")),
    )


def _collect_members() -> Column:
    return F.sort_array(F.collect_set("member")).alias("members")


def _explode_pairs(chunks: DataFrame) -> DataFrame:
    exploded = chunks.filter(F.size("members") > 1).select(
        "group", "members", F.posexplode("members").alias("index", "a")
    )
    remaining_members = F.slice("members", F.col("index") + 2, F.size("members"))
    return exploded.select("group", "a", F.explode(remaining_members).alias("b"))
