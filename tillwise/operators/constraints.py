"""Primary key, null and referential integrity checks for any DataFrame.

`check_*` functions return metrics, and `require_*` functions raise on a violation.
Rows are aggregated by key before joining, so a hot key reduces to a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions.logic import any_null
from tillwise.functions.numbers import total
from tillwise.functions.text import is_blank
from tillwise.operators.joins import HotKeys, find_hot_keys, lookup, reduce_by_key


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint that must hold before publishing."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their row count as `n_rows`."""
    return _count_rows_per_key(df, keys).filter(F.col("n_rows") > 1)


def find_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return the rows of a materialized `child` whose non-null foreign key has no match in `parent`."""
    non_null_df = child.filter(F.col(on).isNotNull())
    hot_keys = find_hot_keys(non_null_df, on)
    if hot_keys:
        # Duplicate rows are retained, so add the input partition ID to spread them across salt buckets.
        non_null_df = non_null_df.withColumn("_split", F.spark_partition_id())
    return lookup(
        non_null_df, parent.select(on).distinct(), on, hot_keys, "left_anti"
    ).select(*child.columns)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics, separating exact duplicates from keys with conflicting rows."""

    def count_versions(subset: DataFrame) -> DataFrame:
        versions = subset.groupBy(*subset.columns).agg(F.count("*").alias("n_rows"))
        return versions.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_versions")
        )

    return reduce_by_key(df, keys, count_versions).agg(
        total("n_rows").alias("n_rows"),
        F.count("*").alias("n_keys"),
        total(F.col("n_rows") - 1).alias("n_surplus"),
        total(F.col("n_rows") - F.col("n_versions")).alias("n_copies"),
        F.count_if(F.col("n_versions") > 1).alias("n_conflicting_keys"),
    )


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its null and blank string counts, computed in a single scan."""
    dtypes = dict(df.dtypes)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_nulls"),
            (
                F.count_if(is_blank(name))
                if dtypes[name] == "string"
                else F.lit(0).cast("long")
            ).alias("n_blank"),
        )
        for name in columns or df.columns
    ]
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def check_relationship(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return one row counting the child rows with a null foreign key and with zero, one or many parent rows."""
    parent_counts = _count_rows_per_key(parent, [on]).withColumnRenamed(
        "n_rows", "n_parents"
    )
    cases = {
        "n_null_key": F.col(on).isNull(),
        "n_no_parent": F.col(on).isNotNull() & F.col("n_parents").isNull(),
        "n_one_parent": F.col("n_parents") == 1,
        "n_many_parents": F.col("n_parents") > 1,
    }
    joined_counts = lookup(
        _count_rows_per_key(child, [on]), parent_counts, on, HotKeys(), "left"
    )
    return joined_counts.agg(
        *(
            total(F.when(case, F.col("n_rows"))).alias(name)
            for name, case in cases.items()
        )
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of metrics where `passed` is true if no key is null or duplicated."""
    counts = _count_rows_per_key(df, keys).agg(
        total("n_rows").alias("n_rows"),
        total(F.when(any_null(keys), F.col("n_rows"))).alias("n_null_keys"),
        F.count_if(~any_null(keys) & (F.col("n_rows") > 1)).alias("n_repeated_keys"),
    )
    return counts.withColumn(
        "passed", (F.col("n_null_keys") == 0) & (F.col("n_repeated_keys") == 0)
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return one row of metrics where `passed` is true if every non-null foreign key has a parent."""
    counts = check_relationship(child, parent, on)
    return counts.select(
        sum(F.col(name) for name in counts.columns).alias("n_rows"),
        F.col("n_no_parent").alias("n_dangling"),
        (F.col("n_no_parent") == 0).alias("passed"),
    )


def find_invalid_line_blocks(
    lines: DataFrame, parent: DataFrame, on: str, number_col: str
) -> DataFrame:
    """Return the blocks where a line has a null or duplicate key (`on`, integer `number_col`), or no parent.

    Both constraints are checked in one shuffle. A parent's lines are aggregated into one bitmask per
    `block` of 64 line numbers, so a parent with very many lines is distributed across tasks.
    """
    block = F.col("block")
    line_block = F.shiftright(number_col, 6)
    # Replicate every line to block 0, which holds its parent row.
    exploded = lines.select(
        on,
        number_col,
        F.explode(F.array_distinct(F.array(line_block, F.lit(0)))).alias("block"),
    )
    bit = F.when(
        block == line_block,
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col(number_col).bitwiseAND(63)
        ),
    )
    flags = exploded.select(
        on, "block", bit.alias("bit"), F.lit(False).alias("is_parent")
    )
    flags = flags.union(
        parent.select(on, F.lit(0), F.lit(None), F.lit(True)).filter(F.isnotnull(on))
    )
    has_duplicates = (F.count("bit") > F.bit_count(F.bit_or("bit"))).alias("repeats")
    has_parent = F.bool_or("is_parent").alias("has_parent")
    blocks = reduce_by_key(
        flags,
        [on, "block"],
        lambda df: df.groupBy(on, "block").agg(has_duplicates, has_parent),
    )
    is_orphan = (block == 0) & ~F.col("has_parent")
    return blocks.filter(any_null([on, "block"]) | F.col("repeats") | is_orphan).select(
        on, "block"
    )


def format_primary_key_failure(result: Row, name: str, keys: Sequence[str]) -> str:
    """Format the error message for a failed `check_primary_key`."""
    return (
        f"table {name} breaks its primary key ({', '.join(keys)}): "
        f"{result.n_null_keys} rows with a null key, {result.n_repeated_keys} repeated keys"
    )


def format_foreign_key_failure(result: Row, name: str, on: str) -> str:
    """Format the error message for a failed `check_foreign_key`."""
    return f"relationship {name} is broken: {result.n_dangling} rows refer to a missing {on}"


def require_primary_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return `df`, or raise `ConstraintViolation` if any key is null or duplicated."""
    result = check_primary_key(df, keys).first()
    if not result.passed:
        raise ConstraintViolation(format_primary_key_failure(result, name, keys))
    return df


def require_foreign_key(
    child: DataFrame, parent: DataFrame, on: str, name: str
) -> DataFrame:
    """Return `child`, or raise `ConstraintViolation` if any non-null foreign key has no parent."""
    result = check_foreign_key(child, parent, on).first()
    if not result.passed:
        raise ConstraintViolation(format_foreign_key_failure(result, name, on))
    return child


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with `message` if `violations` has any rows."""
    if not violations.isEmpty():
        raise ConstraintViolation(message)


def require_same_rows(target: DataFrame, source: DataFrame, name: str) -> DataFrame:
    """Return `target`, or raise `ConstraintViolation` if its rows differ from `source`, counting duplicates.

    Compares row counts and sums of 64-bit row hashes, which avoids shuffling the rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *source.columns, *(F.col(column).isNull() for column in source.columns)
    )
    signed = (
        target.select(F.lit(1), row_hash)
        .union(source.select(F.lit(-1), row_hash))
        .toDF("sign", "hash")
    )
    count_diff, hash_diff = signed.agg(
        total("sign"), total(F.col("sign") * F.col("hash").cast("decimal(20,0)"))
    ).first()
    if count_diff or hash_diff:
        raise ConstraintViolation(
            f"table {name} differs from its source ({count_diff:+d} rows)"
        )
    return target


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return reduce_by_key(
        df, keys, lambda subset: subset.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
