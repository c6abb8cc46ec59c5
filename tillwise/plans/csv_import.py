"""Exactly-once ingestion of CSV files into typed raw tables.

Alongside a typed table such as `raw_orders`, the store keeps rejected lines in
`raw_orders_rejects` and tracks loaded files in `raw_orders_files`. All three are updated in one
atomic commit, so a file is either fully loaded and recorded or not loaded at all.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import is_true
from tillwise.operators.joins import find_hot_keys, lookup, union_all
from tillwise.schemas import TABLES, Table
from tillwise.session import run_concurrently
from tillwise.sources.csv_lines import (
    escape_file_paths,
    ignored_files,
    parse_lines,
    placeholder_lines,
    read_lines,
    classify_files,
    split_fields,
    unquote,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.store import StagedWrite, TableStore

IGNORED_FILES = "ignored_files"
REJECT_COLUMNS = (
    "line_id",
    "file_name",
    "kind",
    "line_no",
    "reason",
    "column_name",
    "content",
)


def rejects_table_name(table: Table) -> str:
    return f"{table.raw_name}_rejects"


def files_table_name(table: Table) -> str:
    return f"{table.raw_name}_files"


def stage_import(
    store: TableStore, lines: DataFrame, table: Table, *, append: bool = False
) -> list[StagedWrite]:
    """Parse a table's lines once and stage the typed rows and the rejected lines, in that order."""
    is_rejected = F.col("reason").isNotNull()
    parsed = parse_lines(lines, table).withColumn(
        "content", F.when(is_rejected, F.col("content"))
    )
    target_table = F.when(is_rejected, rejects_table_name(table)).otherwise(
        table.raw_name
    )
    columns_by_table = {
        table.raw_name: ["line_id", *table.csv_schema.names],
        rejects_table_name(table): REJECT_COLUMNS,
    }
    return store.stage_split(parsed, target_table, columns_by_table, append=append)


def import_delivery(store: TableStore, lines: DataFrame, table: Table) -> DataFrame:
    """Append the files in `lines` that have not been loaded yet, and return the full raw table."""
    store.commit(*_stage_new_files(store, lines, table))
    store.compact()
    return store.read(table.raw_name)


def import_backlog(
    store: TableStore, lines: DataFrame, table: Table, n_batches: int = 2
) -> DataFrame:
    """Import a backlog in batches of whole files, oldest first, so that a failure loses at most one batch of work."""
    lines = lines.filter(F.col("kind") == table.csv_kind)
    files = materialize(
        lines.groupBy("file_name").agg(F.min("line_id").alias("arrival"))
    )
    min_arrival, max_arrival = files.agg(F.min("arrival"), F.max("arrival")).first()
    hot_keys = find_hot_keys(lines, "file_name")
    for batch_number in range(1, n_batches if min_arrival != max_arrival else 1):
        eligible_files = files.filter(
            F.col("arrival")
            <= min_arrival + (max_arrival - min_arrival) * batch_number // n_batches
        )
        import_delivery(
            store,
            lookup(lines, eligible_files, "file_name", hot_keys, "left_semi"),
            table,
        )
    return import_delivery(store, lines, table)


def import_folder(store: TableStore, folder: str) -> int:
    """Import the new CSV files in `folder` for all tables in one commit, and return the number of new files.

    Previously loaded files are skipped by name without being opened. Files that do not match
    the delivery naming convention are listed in the `ignored_files` table.
    """
    spark = store.spark
    delivery_files, unrecognized_files = classify_files(spark, folder)
    files_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(delivery_files, pa.string())})
    )
    for table in TABLES:
        if files_table_name(table) in store:
            files_df = files_df.join(
                store.read(files_table_name(table)), "file_name", "left_anti"
            )
    # Safe to collect: the driver needs the full file list to plan the scan anyway.
    new_files = [row.file_name for row in files_df.collect()]
    if unrecognized_files or IGNORED_FILES in store:
        store.save(
            IGNORED_FILES, ignored_files(placeholder_lines(spark, unrecognized_files))
        )
    if new_files:
        last_line_id = store.notes.get("last_line_id", 0)
        lines = read_lines(
            spark, escape_file_paths(folder, new_files), first_line_id=last_line_id + 1
        )
        staged = run_concurrently(
            spark, lambda table: _stage_new_files(store, lines, table), TABLES
        )
        store.commit(
            *(write for writes in staged for write in writes),
            last_line_id=last_line_id + lines.count(),
        )
        store.compact()
    return len(new_files)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return every line that cannot be imported, with its location, rejection reason and original text."""
    return union_all(
        parse_lines(lines, table)
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
        for table in TABLES
    )


def delivery_receipts(lines: DataFrame) -> DataFrame:
    """Summarize each file for its sender, with a header check and accepted and rejected line counts.

    Fields are read by position, so a header mismatch is the only way to detect swapped columns
    of the same type. Unrecognized files are also included, with zero accepted lines.
    """
    findings = [ignored_files(lines).withColumn("finding", F.lit("ignored"))]
    for table in TABLES:
        header = F.transform(split_fields(F.col("content")), unquote)
        is_expected_header = F.when(
            F.col("line_no") == 1, header == F.lit(table.csv_schema.names)
        )
        table_lines = lines.filter(F.col("kind") == table.csv_kind)
        findings.append(
            table_lines.select(
                "file_name",
                "kind",
                F.when(is_expected_header, "header").alias("finding"),
            )
        )
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
        findings.append(
            parse_lines(lines, table).select(
                "file_name", "kind", outcome.alias("finding")
            )
        )
    return (
        union_all(findings)
        .groupBy("file_name", "kind")
        .agg(
            is_true(F.bool_or(F.col("finding") == "header")).alias("header_matches"),
            F.count_if(F.col("finding") == "accepted").alias("n_accepted"),
            F.count_if(F.col("finding") == "rejected").alias("n_rejected"),
        )
    )


def _stage_new_files(
    store: TableStore, lines: DataFrame, table: Table
) -> list[StagedWrite]:
    lines = lines.filter(F.col("kind") == table.csv_kind)
    if files_table_name(table) in store:
        loaded_files = store.read(files_table_name(table)).select("file_name")
        lines = lookup(
            lines,
            loaded_files,
            "file_name",
            find_hot_keys(lines, "file_name"),
            "left_anti",
        )
    files = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return [
        *stage_import(store, lines, table, append=True),
        store.stage(files_table_name(table), files, append=True),
    ]
