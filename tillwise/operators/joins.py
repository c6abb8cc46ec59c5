"""Skew-aware joins and aggregations, using hot key detection and salting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import all_of
from tillwise.operators.partitions import repartition_by_key, estimate_partitions
from tillwise.session import is_broadcastable, get_shuffle_partitions

# Hot key detection assumes at least this many shuffle partitions.
MIN_PARTITIONS = 32
# Rows sampled per share (an average partition's row count): enough to estimate it to about 10%.
SAMPLE_ROWS_PER_SHARE = 100
# Salt buckets per share. Smaller buckets limit the skew when several hash to the same partition.
SALTS_PER_SHARE = 4

SALT_COLUMN = "_lane"


@dataclass(frozen=True)
class HotKeys:
    """Key values that would overload a single task. `lanes` maps each to its number of salt buckets."""

    lanes: Mapping[int | str | None, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def __or__(self, other: HotKeys) -> HotKeys:
        keys = {*self.lanes, *other.lanes}
        return HotKeys(
            {key: max(self.lanes.get(key, 1), other.lanes.get(key, 1)) for key in keys}
        )

    def contains(self, key: str) -> Column:
        """Return a boolean column that is true where the row's key is hot."""
        is_hot_value = F.col(key).isin(
            [value for value in self.lanes if value is not None]
        )
        return (
            F.isnull(key) | is_hot_value
            if None in self.lanes
            else F.isnotnull(key) & is_hot_value
        )

    def lane_count(self, key: str) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        n_salts = F.when(F.col(key).isNull(), self.lanes.get(None, 1))
        non_null_salts = {
            value: count for value, count in self.lanes.items() if value is not None
        }
        if non_null_salts:
            position = F.array_position(F.lit(list(non_null_salts)), F.col(key)).cast(
                "int"
            )
            n_salts = n_salts.when(
                self.contains(key),
                F.element_at(F.lit(list(non_null_salts.values())), position),
            )
        return n_salts.otherwise(1)


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of an ID or string key that have more rows than an average partition.

    `df` should be materialized, since its key column is scanned. The result only affects how work is
    distributed, so a sample is enough, and it has at most one entry per shuffle partition.
    A DataFrame small enough to broadcast cannot overload a task and is not scanned.
    """
    return find_all_hot_keys(df, {key: F.col(key)})[key]


def find_all_hot_keys(
    df: DataFrame, keys: Mapping[str, Column], shares_per_task: int = 1
) -> dict[str, HotKeys]:
    """Find hot keys for several named key expressions of the same type, using a single sample.

    Keys that nearly fill a task still overload it if they hash to the same partition. For large tables,
    `shares_per_task` above 1 lowers the threshold to a fraction of a task, so those keys are salted too.
    """
    salt_counts = {name: {} for name in keys}
    if not is_broadcastable(df):
        n_shares = max(
            get_shuffle_partitions(df.sparkSession),
            estimate_partitions(df) * shares_per_task,
            MIN_PARTITIONS,
        )
        rows_per_share = max(df.count() / n_shares, 1)
        fraction = min(SAMPLE_ROWS_PER_SHARE / rows_per_share, 1.0)
        sample = df.select(*(key.alias(name) for name, key in keys.items())).sample(
            fraction, seed=0
        )
        values = sample.unpivot([], list(keys), "_name", "_value")
        # The sample grows with the table, so it may also need more partitions than the session default.
        if estimate_partitions(df) > get_shuffle_partitions(df.sparkSession):
            values = repartition_by_key(values, "_name", "_value")
        counts = values.groupBy("_name", "_value").count()
        hot_counts = counts.filter(F.col("count") > fraction * rows_per_share).orderBy(
            F.desc("count")
        )
        for name, value, n_sampled in hot_counts.limit(n_shares * len(keys)).collect():
            salt_counts[name][value] = math.ceil(
                n_sampled / (fraction * rows_per_share) * SALTS_PER_SHARE
            )
    return {
        name: HotKeys(salts_by_value) for name, salts_by_value in salt_counts.items()
    }


def find_hot_keys_from_counts(
    counts: DataFrame, n_rows: int, max_count: int | None
) -> HotKeys:
    """Find hot keys from materialized (key, exact count) rows. Runs a job only if `max_count` indicates skew."""
    rows_per_share = max(
        n_rows / max(get_shuffle_partitions(counts.sparkSession), MIN_PARTITIONS),
        SAMPLE_ROWS_PER_SHARE,
    )
    if (max_count or 0) <= rows_per_share:
        return HotKeys()
    hot_counts = counts.filter(counts[1] > rows_per_share).collect()
    return HotKeys(
        {
            value: math.ceil(count / rows_per_share * SALTS_PER_SHARE)
            for value, count in hot_counts
        }
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "inner",
    also: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, on `key` and any extra join keys in `also`.

    No broadcast is forced: Spark chooses one if `lookup_df` is small enough. Otherwise hot keys
    are salted: their rows are split across salt buckets, and only their lookup rows are replicated
    to each bucket. The salt is a hash of the row, so it is deterministic across task retries.
    Identical rows get the same salt, so duplicates should be removed or aggregated first.

    `lookup_df` is repartitioned to suit the larger side, and Spark shuffles `df` to match.
    """
    on = [key, *also]
    if (not hot_keys and estimate_partitions(df, lookup_df) == 1) or is_broadcastable(
        lookup_df
    ):
        return df.drop(SALT_COLUMN).join(lookup_df, on, how)
    if not hot_keys:
        return df.drop(SALT_COLUMN).join(
            repartition_by_key(lookup_df, *on, sized_for=df), on, how
        )
    replicated = lookup_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), hot_keys.lane_count(key) - 1))
    )
    return (
        _deal(df, key, hot_keys)
        .join(
            repartition_by_key(replicated, *on, SALT_COLUMN, sized_for=df),
            [*on, SALT_COLUMN],
            how,
        )
        .drop(SALT_COLUMN)
    )


def distinct_for_lookup(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate rows within the shuffle that a `lookup` on `key` needs, avoiding a separate shuffle.

    Pass the result directly to that lookup, which consumes the salt column. There is no map-side
    aggregation, so duplicates of a single row must not make up a large share of the input.
    """
    df, on = (_deal(df, key, hot_keys), [key, SALT_COLUMN]) if hot_keys else (df, [key])
    return (
        repartition_by_key(df, *on)
        if estimate_partitions(df) > 1
        else df.repartition(*on)
    ).distinct()


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply `agg_func`, which aggregates by `keys`, to a materialized DataFrame with mostly distinct keys.

    Map-side aggregation of such keys would hold a whole input split in memory without shrinking the shuffle,
    so it is used only for hot keys. `hot_keys` identifies them by `xxhash64` and is computed if omitted.
    """
    if estimate_partitions(df) == 1:
        return agg_func(df)
    if hot_keys is None:
        hot_keys = find_all_hot_keys(df, {"key": F.xxhash64(*keys)})["key"]
    if not hot_keys:
        return agg_func(repartition_by_key(df, *keys))
    is_hot = F.xxhash64(*keys).isin(list(hot_keys.lanes))
    return agg_func(repartition_by_key(df.filter(~is_hot), *keys)).union(
        agg_func(df.filter(is_hot))
    )


def aggregate_by_key(
    df: DataFrame, key: str, hot_keys: HotKeys, *aggs: Column, also: Sequence[str] = ()
) -> DataFrame:
    """Aggregate an unmaterialized DataFrame by `key` and the low-cardinality columns `also`, with bounded task size.

    Hot keys are pre-aggregated per salt bucket. Each of `aggs` must therefore be aliased to its
    input column's name and be able to merge its own partial results, like sum or max.
    """
    if hot_keys and estimate_partitions(df) > 1:
        df = (
            repartition_by_key(_deal(df, key, hot_keys), key, SALT_COLUMN)
            .groupBy(key, SALT_COLUMN, *also)
            .agg(*aggs)
        )
    return repartition_by_key(df, key).groupBy(key, *also).agg(*aggs)


def flag_matches(
    df: DataFrame, keys_df: DataFrame, key: str, hot_keys: HotKeys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key is in `keys_df`, whose keys must be distinct."""
    joined = lookup(
        df, keys_df.select(key, F.lit(True).alias(flag_col)), key, hot_keys, "left"
    )
    return joined.select(
        *df.drop(SALT_COLUMN).columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def with_group_size(df: DataFrame, key: str, size_col: str) -> DataFrame:
    """Add the row count per `key` to a materialized DataFrame as `size_col`, without using a window."""
    return lookup(
        df,
        df.groupBy(key).agg(F.count("*").alias(size_col)),
        key,
        find_hot_keys(df, key),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The key columns come from `left`."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = all_of(F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys)
    return left.join(renamed, condition, how).drop(*(f"_right_{key}" for key in keys))


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no null-safe key match in `right`. Expects one row per key in `left`."""
    if estimate_partitions(left) == 1 or is_broadcastable(right.select(*keys)):
        return join_null_safe(left, right, keys, "left_anti")
    join_key = F.struct(*keys).alias("_key")
    return lookup(
        left.select("*", join_key),
        right.select(join_key),
        "_key",
        HotKeys(),
        "left_anti",
    ).drop("_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def _deal(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    if SALT_COLUMN in df.columns:
        return df
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.hash(*df.columns), hot_keys.lane_count(key))
    )
