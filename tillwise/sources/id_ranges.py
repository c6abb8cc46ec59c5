"""Data skipping for looking up a small batch of ids in a large, sorted table.

Parquet stores min/max statistics for every page. The batch's ids are summarized as a
bounded number of ranges, and the scan skips all pages outside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import is_broadcastable
from tillwise.sources.scratch import ScratchTable

# Parquet writer options for tables that are looked up by id.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
MAX_RANGES = 256


def build_id_range_filter(df: DataFrame, ids_df: DataFrame) -> Column:
    """Build a pushdown predicate for `df` that matches at least the ids in `ids_df`.

    `ids_df` must be materialized and have a single integer column.
    """
    if is_broadcastable(df):
        return F.lit(True)
    (id_col,) = ids_df.columns
    min_id, max_id = ids_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.floor(
        (F.col(id_col).cast("double") - min_id) * (MAX_RANGES / (max_id - min_id + 1))
    )
    ranges = [
        row[1:]
        for row in ids_df.dropna()
        .groupBy(bucket)
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    ]
    if 2 * sum(end - start + 1 for start, end in ranges) > max_id - min_id:
        # Too few pages would be skipped to justify testing every row against each range.
        return F.col(id_col).between(min_id, max_id)
    return F.expr(
        " OR ".join(
            f"({id_col} >= {start}L AND {id_col} <= {end}L)" for start, end in ranges
        )
    )


class SortedSnapshot:
    """A materialized table snapshot, sorted by id for batch lookups."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._rows = ScratchTable(rows.orderBy(key), SMALL_PAGE_OPTIONS).rows

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Prune the snapshot by id range, returning a superset of the rows the materialized `batch_df` references."""
        return self._rows.filter(
            build_id_range_filter(self._rows, batch_df.select(self._key))
        )
