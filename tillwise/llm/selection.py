"""Filter wide rows against a list of ids using semi and anti joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import ScratchTable, compact_for_write

# At eight bytes each, broadcasting this many ids is far cheaper than shuffling the texts.
MAX_BROADCAST_IDS = 4_000_000


class IdList:
    """A materialized list of distinct `doc_id`s and its count. The ids are broadcast only up to `MAX_BROADCAST_IDS`."""

    def __init__(self, ids: DataFrame):
        id_table = ScratchTable(compact_for_write(ids.select("doc_id")), n=F.count("*"))
        self.count = id_table.metrics["n"]
        self._ids = (
            F.broadcast(id_table.rows)
            if self.count <= MAX_BROADCAST_IDS
            else id_table.rows
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is in the list."""
        return df.join(self._ids, df["doc_id"] == self._ids["doc_id"], "left_semi")

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is null or not in the list."""
        return df.join(self._ids, df["doc_id"] == self._ids["doc_id"], "left_anti")
