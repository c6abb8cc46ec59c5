"""Null, uniqueness and foreign key check results in one table, for comparing the raw and clean layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import any_null
from tillwise.functions.numbers import total
from tillwise.operators.constraints import check_not_null, check_relationship
from tillwise.operators.joins import union_all, union_labelled
from tillwise.schemas import RELATIONSHIPS, TABLES, Table
from tillwise.shop import Shop
from tillwise.sources.store import TableStore

FINDINGS_TABLE = "findings"


def publish_findings(store: TableStore) -> DataFrame:
    """Validate a load's raw and clean tables and write the findings to the same store.

    Writes one row per `layer`, `kind`, `check_name` and `subject`, including passing checks. Primary
    and foreign keys containing nulls are reported only by the "not_null" check.
    """
    layers = {
        "raw": Shop.open_raw(store.spark, store.folder),
        "clean": Shop.open(store.spark, store.folder),
    }
    findings = {
        layer: union_labelled(
            "kind", {table.csv_kind: _check_table(shop, table) for table in TABLES}
        )
        for layer, shop in layers.items()
    }
    return store.save(FINDINGS_TABLE, union_labelled("layer", findings))


def _check_table(shop: Shop, table: Table) -> DataFrame:
    df = shop.stored(table)
    null_counts = check_not_null(df, table.csv_schema.names)
    key_counts = df.filter(~any_null(table.key)).groupBy(*table.key).count()
    n_duplicate_rows = total(F.when(F.col("count") > 1, F.col("count")))
    checks = [
        null_counts.select(
            F.array(
                _build_finding(
                    "not_null", F.col("column_name"), F.col("n_rows"), F.col("n_nulls")
                )
            )
        ),
        key_counts.agg(
            F.array(
                _build_finding(
                    "unique",
                    F.lit(",".join(table.key)),
                    total("count"),
                    n_duplicate_rows,
                )
            )
        ),
    ]
    for fk in (fk for fk in RELATIONSHIPS if fk.child is table):
        n_checked = (
            F.col("n_no_parent") + F.col("n_one_parent") + F.col("n_many_parents")
        )
        failures = {
            "has_parent": F.col("n_no_parent"),
            "unambiguous_parent": F.col("n_many_parents"),
        }
        findings = [
            _build_finding(name, F.lit(fk.column), n_checked, n_failed)
            for name, n_failed in failures.items()
        ]
        checks.append(
            check_relationship(df, shop.stored(fk.parent), fk.column).select(
                F.array(*findings)
            )
        )
    return union_all(check.toDF("findings") for check in checks).select(
        F.inline("findings")
    )


def _build_finding(
    name: str, subject: Column, n_checked: Column, n_failed: Column
) -> Column:
    fields = {
        "check_name": F.lit(name),
        "subject": subject,
        "n_checked": n_checked,
        "n_failed": n_failed,
    }
    return F.struct(*(value.alias(field) for field, value in fields.items()))
