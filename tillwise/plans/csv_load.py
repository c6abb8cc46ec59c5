"""End-to-end job that loads CSV files and publishes the clean layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import any_null
from tillwise.operators.joins import find_hot_keys, union_all, union_labelled
from tillwise.operators.ordered import scan_by_key, sum_before
from tillwise.plans.clean_layer import (
    FATE,
    orphans_table,
    stage_clean_layer,
    surplus_table,
)
from tillwise.plans.csv_import import IGNORED_FILES, REJECT_COLUMNS, stage_import
from tillwise.schemas import PRODUCTS, TABLES, TEXT, Table
from tillwise.session import run_concurrently
from tillwise.shop import Shop, product_dedup_order
from tillwise.sources.csv_lines import ignored_files, filter_record_lines
from tillwise.sources.store import StagedWrite, TableStore

QUARANTINE = "quarantine"
LOAD_OUTCOMES = ("malformed", "null_key", "duplicate", "orphan", "published")


def load_and_clean(store: TableStore, lines: DataFrame) -> DataFrame:
    """Import and clean the CSV lines of all four tables, and return line counts by kind and outcome.

    A single commit publishes the four clean tables, the typed raw tables, `quarantine` (the
    text, `fate` and `reason` of every unpublished line) and `ignored_files` (unrecognized files).
    Nothing is published if a primary or foreign key constraint is violated. Rows keep their
    `line_id`.
    """
    imports = dict(
        zip(
            TABLES,
            run_concurrently(
                store.spark, lambda table: stage_import(store, lines, table), TABLES
            ),
        )
    )
    raw_shop = Shop.of(
        {table: raw_write.rows for table, (raw_write, _) in imports.items()}
    )
    clean_writes = _stage_clean(store, raw_shop)

    malformed = [
        rejects.rows.withColumn("fate", F.lit("malformed"))
        for _, rejects in imports.values()
    ]
    dropped = union_all(_get_dropped_lines(table, clean_writes) for table in TABLES)
    dropped_with_reason = lines.join(dropped, "line_id").withColumns(
        {"reason": F.col("fate"), "column_name": F.lit(None).cast(TEXT)}
    )
    audit_tables = {
        QUARANTINE: union_all(
            [*malformed, dropped_with_reason.select(*REJECT_COLUMNS, "fate")]
        ),
        IGNORED_FILES: ignored_files(lines),
    }
    audit_writes = run_concurrently(
        store.spark, lambda name: store.stage(name, audit_tables[name]), audit_tables
    )

    store.commit(
        *(raw_write for raw_write, _ in imports.values()),
        *clean_writes.values(),
        *audit_writes,
        is_clean_layer=True,
    )
    return union_labelled(
        "kind",
        {table.csv_kind: _count_load_outcomes(store, lines, table) for table in TABLES},
    )


def clean_imports(store: TableStore) -> None:
    """Build the clean layer from the raw tables loaded by `import_folder` and publish it to the same store."""
    raw_shop = Shop.of({table: store.read(table.raw_name) for table in TABLES})
    store.commit(*_stage_clean(store, raw_shop).values(), is_clean_layer=True)


def _stage_clean(store: TableStore, raw_shop: Shop) -> dict[str, StagedWrite]:
    return stage_clean_layer(
        store,
        {table: _flag_duplicates(raw_shop.stored(table), table) for table in TABLES},
        raw_shop.hot_keys,
    )


def _flag_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Flag null keys and duplicates, keeping the most expensive row per key for products and the earliest otherwise."""
    keyed = df.withColumn(
        "_key", F.when(~any_null(table.key), F.concat_ws("/", *table.key))
    )
    order_by = [*(product_dedup_order() if table is PRODUCTS else []), "line_id"]
    ranked = scan_by_key(
        keyed,
        "_key",
        order_by,
        find_hot_keys(keyed, "_key"),
        n_better=sum_before(F.lit(1)),
    )
    drop_reason = F.when(F.isnull("_key"), "null_key").when(
        F.col("n_better") > 0, "duplicate"
    )
    return ranked.select(*df.columns, drop_reason.alias(FATE))


def _get_dropped_lines(table: Table, clean_writes: dict[str, StagedWrite]) -> DataFrame:
    """Return `line_id` and `fate` for well-formed but unpublished lines, read from the surplus and orphan tables."""
    dropped = clean_writes[surplus_table(table)].rows.select("line_id", FATE)
    if orphans_table(table) in clean_writes:
        dropped = dropped.union(
            clean_writes[orphans_table(table)].rows.select("line_id", F.lit("orphan"))
        )
    return dropped


def _count_load_outcomes(
    store: TableStore, lines: DataFrame, table: Table
) -> DataFrame:
    outcomes = union_all(
        [
            filter_record_lines(lines, table).select(F.lit("lines").alias("fate")),
            store.read(QUARANTINE)
            .filter(F.col("kind") == table.csv_kind)
            .select("fate"),
            store.read(table.name).select(F.lit("published").alias("fate")),
        ]
    )
    return outcomes.agg(
        *(
            F.count_if(F.col("fate") == outcome).alias(f"n_{outcome}")
            for outcome in ("lines", *LOAD_OUTCOMES)
        )
    )
