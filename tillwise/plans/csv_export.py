"""CSV export with round-trip validation against the source tables."""

from __future__ import annotations

from uuid import uuid4

from tillwise.operators.constraints import require_same_rows
from tillwise.schemas import TABLES, Table
from tillwise.session import run_concurrently
from tillwise.shop import Shop
from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.sources.store import StagedWrite, TableStore


def export_and_reload(store: TableStore, shop: Shop) -> str:
    """Export each table to CSV, reload it as a typed table, and validate it against its source.

    The reloaded tables are published under the raw table names, and only if all four match.
    Returns the new export folder, which has one subfolder of CSV files per table.
    """
    csv_folder = f"{store.folder}/csv/{uuid4().hex}"

    def stage_round_trip(table: Table) -> StagedWrite:
        source_df = shop.stored(table)
        path = f"{csv_folder}/{table.raw_name}"
        write_csv(source_df, path)
        staged = store.stage(
            table.raw_name, read_csv(store.spark, path, source_df.schema)
        )
        require_same_rows(staged.rows, source_df, table.raw_name)
        return staged

    store.commit(
        *run_concurrently(store.spark, stage_round_trip, TABLES), csv_folder=csv_folder
    )
    return csv_folder
