"""Top-k selection and deduplication per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    A very large group does not overload one task: for `k` up to 1000, Spark plans a partial
    `WindowGroupLimit`, so each map task shuffles at most `k` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, unlike `dropDuplicates`, which keeps an arbitrary row."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
