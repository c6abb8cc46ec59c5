"""Atomic publishing of multiple Parquet tables.

Parquet folders cannot be swapped atomically, and overwriting one destroys the old table before
the new one is complete. Jobs therefore *stage* rows in new folders, validate them, and then *commit*
a small JSON manifest that lists the folders of every table. Readers use the latest commit, so
they see all of a job's changes or none, and a failed job changes nothing.

    <folder>/_commits/0000000002.json
    <folder>/orders/load=<id>/part-....parquet

A store supports one writer at a time and any number of readers. Nothing in it is ever deleted;
`TableStore.unused_folders` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.constraints import ConstraintViolation
from tillwise.operators.joins import anti_join_null_safe
from tillwise.schemas import FLAG, ID, TABLES, schema_of
from tillwise.session import run_concurrently
from tillwise.sources.files import Location
from tillwise.sources.id_ranges import SMALL_PAGE_OPTIONS, build_id_range_filter
from tillwise.sources.scratch import create_temporary_folder
from tillwise.sources.tables import SchemaMismatchError

# Metadata columns on upserted rows: the commit version and a tombstone flag.
CHANGE_COLUMNS = schema_of(_version=ID, _deleted=FLAG)

MAX_CHANGE_FOLDERS = 16


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed. `rows` reads it back for validation.

    `keeps` is the number of the table's existing folders to retain: 0 overwrites the table
    and None retains them all. If `key` is set, the rows are upserted on that key.
    """

    table: str
    folder: str
    rows: DataFrame
    keeps: int | None = 0
    key: tuple[str, ...] = ()
    partition_by: str | None = None


class TableStore:
    """The tables published in a folder, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = self._newest_version()
        commit = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = commit.get("tables", {})

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None) -> TableStore:
        """Open the store in `folder`. If none is given, create a temporary store deleted on application exit."""
        return cls(spark, folder or str(create_temporary_folder(spark, "output")))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return a table's Parquet folders, oldest first."""
        return [f"{self.folder}/{folder}" for folder in self._entry(table)["folders"]]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def is_upserted(self, table: str) -> bool:
        """Return whether the table has received upserts since it was last overwritten."""
        return bool(self._entry(table)["key"])

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the ids in the single key column of `matching`."""
        entry = self._entry(table)
        folders = self.folders(table)
        schema = self.schema(table)
        filter_ids = (
            (lambda rows: rows)
            if matching is None
            else _make_id_filter(self._scan(folders, schema), matching)
        )
        if not entry["key"]:
            base_path = f"{self.folder}/{table}" if entry["partition_by"] else None
            return filter_ids(self._scan(folders, schema, base_path)).select(
                *schema.names
            )
        rows = filter_ids(self._scan_changes(table, folders[:1]))
        if len(folders) > 1:
            # Aggregate only the changes. The base folder, usually by far the largest, is just filtered.
            changes = _get_latest_changes(
                filter_ids(self._scan_changes(table, folders[1:])), entry["key"]
            )
            rows = anti_join_null_safe(rows, changes, entry["key"]).unionByName(changes)
        return rows.filter(~F.col("_deleted").eqNullSafe(True)).select(*schema.names)

    def ever_written(self, table: str, near: DataFrame) -> DataFrame:
        """Return a superset of the rows with an id in `near`, without merging changes.

        Only valid for tables whose keys are never deleted.
        """
        rows = self._scan(self.folders(table), self.schema(table))
        return rows.filter(build_id_range_filter(rows, near))

    def create_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view named `<prefix><table>`."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(f"{prefix}{table}")

    def stage(
        self,
        table: str,
        rows: DataFrame,
        *,
        append: bool = False,
        partition_by: str | None = None,
    ) -> StagedWrite:
        """Stage rows that will overwrite a table or be appended to it."""
        folder = self._write(table, rows, partition_by)
        staged_df = self._scan([f"{self.folder}/{folder}"], rows.schema)
        return StagedWrite(
            table, folder, staged_df, None if append else 0, partition_by=partition_by
        )

    def stage_split(
        self,
        rows: DataFrame,
        target: Column,
        table_columns: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> list[StagedWrite]:
        """Stage each row for the table named by `target`, in one pass. `table_columns` lists each table's columns."""
        all_columns = dict.fromkeys(
            name for columns in table_columns.values() for name in columns
        )
        temp_folder = Location(self.spark, self.folder).create_temporary_child("_split")
        rows.select(*all_columns, target.alias("target")).write.parquet(
            f"{temp_folder}/rows", partitionBy="target"
        )
        staged_writes = []
        for table, columns in table_columns.items():
            folder = self._new_folder(table)
            partition = Location(self.spark, f"{temp_folder}/rows/target={table}")
            partition.create_folder()
            Location(self.spark, f"{self.folder}/{table}").create_folder()
            partition.move_to(Location(self.spark, f"{self.folder}/{folder}"))
            staged_df = self._scan(
                [f"{self.folder}/{folder}"], rows.select(*columns).schema
            )
            staged_writes.append(
                StagedWrite(table, folder, staged_df, None if append else 0)
            )
        temp_folder.remove()
        return staged_writes

    def stage_upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        deleted: str | None = None,
    ) -> StagedWrite:
        """Stage an upsert with one row per changed key, without rewriting existing data.

        `deleted` names a boolean column that marks the keys to delete. It is not added to
        the table's schema.
        """
        changes = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.withColumn("_deleted", F.lit(False))
        )
        changes = changes.withColumn("_version", F.lit(self.version + 1).cast(ID))
        return self._stage_changes(table, changes, key, keeps=None)

    def partition(self, staged: StagedWrite, value: str) -> StagedWrite:
        """Return one partition of a staged write so that it can be committed separately."""
        folder = f"{staged.folder}/{staged.partition_by}={value}"
        Location(self.spark, f"{self.folder}/{folder}").create_folder()
        return replace(
            staged,
            folder=folder,
            rows=staged.rows.filter(F.col(staged.partition_by) == value),
        )

    def with_staged(self, *changes: StagedWrite) -> TableStore:
        """Return a view for reading the tables as if `changes` were committed. Added rows must match the schema."""
        view = copy(self)
        view._tables = dict(self._tables)
        for change in changes:
            retained = (
                view._tables[change.table]["folders"][: change.keeps]
                if change.table in view
                else []
            )
            dtypes = (
                {f.name: f.dataType.simpleString() for f in view.schema(change.table)}
                if retained
                else {}
            )
            if retained and dtypes != dict(change.rows.dtypes):
                raise SchemaMismatchError(
                    f"{change.table} has the columns {dtypes}, not {dict(change.rows.dtypes)}"
                )
            view._tables[change.table] = {
                "schema": (
                    view.schema(change.table) if retained else change.rows.schema
                ).jsonValue(),
                "key": list(change.key),
                "partition_by": change.partition_by,
                "folders": [*retained, change.folder],
            }
        return view

    def commit(self, *changes: StagedWrite, **notes: Any) -> None:
        """Atomically commit staged writes, together with the job's progress metadata in `notes`.

        Readers rely on a clean layer's key constraints. To modify its tables, a job must validate
        those constraints and confirm this by passing `is_clean_layer` again.
        """
        protected = {table.name for table in TABLES} & {
            change.table for change in changes
        }
        if (
            protected
            and self.notes.get("is_clean_layer")
            and "is_clean_layer" not in notes
        ):
            raise ConstraintViolation(
                f"{self.folder} is a clean layer; {min(protected)} cannot change unchecked"
            )
        self._record(*changes, **notes)

    def publish(self, tables: Mapping[str, DataFrame], **notes: Any) -> None:
        """Overwrite multiple tables in a single commit."""
        self.commit(
            *run_concurrently(
                self.spark, lambda table: self.stage(table, tables[table]), tables
            ),
            **notes,
        )

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit(self.stage(table, rows))
        return self.read(table)

    def unpublish(self, *tables: str) -> None:
        """Exclude these tables, if present, from the next commit. Their files are not deleted."""
        self._tables = {
            table: entry for table, entry in self._tables.items() if table not in tables
        }

    def compact(self, max_folders: int = MAX_CHANGE_FOLDERS) -> None:
        """Compact the newest folders of appended and upserted tables with more than `max_folders` change folders.

        A folder is rewritten only once the later ones have outgrown it, which keeps the cost of
        frequent small changes nearly independent of table size.
        """
        for table, entry in self._tables.items():
            folders, key = self.folders(table), entry["key"]
            if entry["partition_by"] or len(folders) <= max_folders + 1:
                continue
            sizes = [Location(self.spark, folder).size() for folder in folders]
            n_kept = next(
                (n for n, size in enumerate(sizes[:-1]) if size <= sum(sizes[n + 1 :])),
                len(sizes) - 2,
            )
            if not key:
                rows = self._scan(folders[n_kept:], self.schema(table))
                self._record(replace(self.stage(table, rows), keeps=n_kept))
                continue
            changes = _get_latest_changes(
                self._scan_changes(table, folders[n_kept:]).repartitionByRange(*key),
                key,
            )
            changes = changes.fillna({"_deleted": False, "_version": 0})
            # A tombstone is only needed while an older folder may still contain its key.
            self._record(
                self._stage_changes(
                    table,
                    changes if n_kept else changes.filter("NOT _deleted"),
                    key,
                    n_kept,
                )
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: those of overwritten tables and of abandoned or still-running loads."""
        referenced = {
            folder.split("/")[1]
            for entry in self._tables.values()
            for folder in entry["folders"]
        }
        load_paths = Location(self.spark, f"{self.folder}/*/load=*").matches()
        return [path for path in load_paths if path.rsplit("/", 1)[1] not in referenced]

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._tables:
            raise KeyError(f"no table {table} is published in {self.folder}")
        return self._tables[table]

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/_commits/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while self._commit_file(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._commit_file(version + step).exists()
        return version

    def _record(self, *changes: StagedWrite, **notes: Any) -> None:
        version = self.version + 1
        notes = {**self.notes, **notes}
        tables = self.with_staged(*changes)._tables
        self._commit_file(version).create_text(
            json.dumps({"version": version, "notes": notes, "tables": tables})
        )
        self.version, self.notes, self._tables = version, notes, tables

    def _new_folder(self, table: str) -> str:
        return f"{table}/load=v{self.version + 1}-{uuid4().hex}"

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: str,
    ) -> str:
        folder = self._new_folder(table)
        rows.write.options(**options).parquet(
            f"{self.folder}/{folder}", partitionBy=partition_by
        )
        return folder

    def _stage_changes(
        self, table: str, changes: DataFrame, key: Sequence[str], keeps: int | None
    ) -> StagedWrite:
        folder = self._write(
            table, changes.sortWithinPartitions(*key), **SMALL_PAGE_OPTIONS
        )
        staged_df = self._scan([f"{self.folder}/{folder}"], changes.schema)
        return StagedWrite(
            table,
            folder,
            staged_df.filter(~F.col("_deleted")).drop(*CHANGE_COLUMNS.names),
            keeps,
            tuple(key),
        )

    def _scan(
        self, folders: Sequence[str], schema: StructType, base_path: str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return (
            (reader.option("basePath", base_path) if base_path else reader)
            .parquet(*folders)
            .select(*schema.names)
        )

    def _scan_changes(self, table: str, folders: Sequence[str]) -> DataFrame:
        return self._scan(
            folders,
            StructType(
                [*StructType.fromJson(self._entry(table)["schema"]), *CHANGE_COLUMNS]
            ),
        )


def _make_id_filter(
    df: DataFrame, ids_df: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    range_filter = build_id_range_filter(df, ids_df)
    return lambda rows: rows.filter(range_filter).join(
        ids_df.distinct(), ids_df.columns, "left_semi"
    )


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    latest = F.max_by(
        F.struct(*(col for col in changes.columns if col not in key)),
        F.coalesce("_version", F.lit(0)),
    )
    return changes.groupBy(*key).agg(latest.alias("row")).select(*key, "row.*")
