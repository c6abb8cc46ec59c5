r"""Strict line-by-line parsing of CSV input files.

Spark's CSV reader is lenient: it accepts stray quotes and extra decimal places, and does not track
line numbers. Data providers need precise errors to fix their files, so input is read as
numbered lines and validated with built-in expressions, without a shuffle.

The dialect has one record per line, ending in LF or CRLF. Commas separate fields. A field may
be fully enclosed in double quotes and may then contain commas and doubled quotes. An unquoted empty
field is null and `""` is an empty string. Nothing is trimmed, and `\` is an ordinary character.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillwise.operators.joins import HotKeys, find_hot_keys, lookup
from tillwise.operators.ordered import scan_by_key, scan_in_order, sum_before
from tillwise.schemas import CSV_LINES, DATE, FLAG, ID, INT, TABLES, TEXT, Table
from tillwise.sources.files import Location
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

LINES_TABLE = "csv_lines"
KINDS = tuple(table.csv_kind for table in TABLES)
UNRECOGNISED = "unrecognised"

# Possessive quantifiers avoid backtracking and recursion on long or malformed lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

# Required format for each type. Values must also be in range, and dates must be valid calendar dates.
TYPE_PATTERNS = {
    ID: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    FLAG: r"true|false",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# File names consist of the kind and an optional number or date suffix: orders.csv, orders_00012.csv.gz.
FILE_KIND_PATTERN = rf"^({'|'.join(KINDS)})(?:[_-][0-9].*)?\.csv(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?$"


def open_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read input lines from a folder's landing table `csv_lines.parquet`, falling back to its CSV files.

    Files with unrecognised names are not opened. Each is represented by an empty placeholder
    line of kind "unrecognised", so that it appears in receipts and reports.
    """
    if Location(spark, table_path(folder, LINES_TABLE)).exists():
        return read_table(spark, folder, LINES_TABLE, CSV_LINES)
    input_files, unrecognised_files = classify_files(spark, folder)
    if not input_files:
        # Fail fast, or a wrong folder name would replace the published tables with empty ones.
        raise FileNotFoundError(
            f"there are no CSV files in {folder} that are named after their kind"
        )
    return read_lines(spark, escape_file_paths(folder, input_files)).union(
        placeholder_lines(spark, unrecognised_files)
    )


def classify_files(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Return a folder's recognised and unrecognised file names, logging a warning for each unrecognised file."""
    file_names = Location(spark, folder).file_names()
    unrecognised_files = [
        name for name in file_names if not re.match(FILE_KIND_PATTERN, name)
    ]
    for name in unrecognised_files:
        logger.warning(
            "%s/%s is not named like a CSV delivery and is left out", folder, name
        )
    return sorted(set(file_names) - set(unrecognised_files)), unrecognised_files


def escape_file_paths(folder: str, file_names: Sequence[str]) -> list[str]:
    """Build file paths, escaping glob characters in the file names so that Spark matches them literally."""
    return [
        folder + "/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in file_names
    ]


def placeholder_lines(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Return one empty placeholder line per unrecognised file."""
    file_name = F.explode(F.lit(list(file_names)).cast("array<string>"))
    lines = spark.range(1, numPartitions=1).select(
        "id", file_name, F.lit(UNRECOGNISED), F.lit(1), F.lit("")
    )
    return lines.toDF(*CSV_LINES.names)


def ignored_files(lines: DataFrame) -> DataFrame:
    """Return the `file_name` and `kind` of every file that belongs to none of the four tables."""
    return (
        lines.filter(~F.col("kind").isin(*KINDS)).select("file_name", "kind").distinct()
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], first_line_id: int = 1
) -> DataFrame:
    """Read CSV files as lines, numbered in file name order.

    Large files are read as parallel splits. Each line gets its position within its split, and
    cumulative line counts give each split's offset within its file and within the whole input.
    """
    text_df = spark.read.text(list(paths), lineSep="\n")
    lines = materialize(
        text_df.select(
            source_file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.concat_ws("@", "_metadata.file_name", "_metadata.file_block_start").alias(
                "split"
            ),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("content"),
        )
    )
    splits = lines.groupBy("split", "file_name", "split_start").agg(
        F.min("position").alias("first_position"), F.count("*").alias("n_lines")
    )
    splits = scan_by_key(
        splits,
        "file_name",
        ["split_start"],
        HotKeys(),
        earlier_in_file=sum_before("n_lines"),
    )
    splits = scan_in_order(
        splits, [], ["file_name", "split_start"], earlier_in_all=sum_before("n_lines")
    )
    split_offsets = materialize(
        splits.select("split", "first_position", "earlier_in_file", "earlier_in_all")
    )
    index_in_split = F.col("position") - F.col("first_position")
    return lookup(lines, split_offsets, "split", find_hot_keys(lines, "split")).select(
        (F.col("earlier_in_all") + index_in_split + first_line_id).alias("line_id"),
        "file_name",
        F.regexp_extract("file_name", FILE_KIND_PATTERN, 1).alias("kind"),
        (F.col("earlier_in_file") + index_in_split + 1).cast(INT).alias("line_no"),
        "content",
    )


def source_file_name() -> Column:
    """Return each row's source file name, decoding the URI escapes that Spark adds."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def filter_record_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the data lines for `table`, excluding headers and empty lines."""
    return lines.filter(
        (F.col("kind") == table.csv_kind)
        & (F.col("line_no") != 1)
        & ~F.col("content").isin("", "\r")
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the data lines for `table`, adding typed columns and a rejection reason.

    `reason` is null for a valid line, otherwise the first failed check among "quoting",
    "field_count" and "type". For type errors, `column_name` is the leftmost invalid field.
    """
    schema = table.csv_schema
    # Exploding a one-element array stops Catalyst from inlining the split into every downstream filter.
    split = filter_record_lines(lines, table).withColumn(
        "_fields", F.explode(F.array(split_fields(F.col("content"))))
    )
    raw = split.withColumns(
        {
            f"_{name}": unquote(F.get("_fields", index))
            for index, name in enumerate(schema.names)
        }
    )
    typed = raw.withColumns(
        {
            field.name: _cast_strict(F.col(f"_{field.name}"), field.dataType)
            for field in schema
        }
    )

    invalid_columns = [
        F.when(F.isnotnull(f"_{name}") & F.isnull(name), name) for name in schema.names
    ]
    validated = typed.withColumn(
        "column_name",
        F.when(F.size("_fields") == len(schema), F.coalesce(*invalid_columns)),
    )
    reason = (
        F.when(F.isnull("_fields"), "quoting")
        .when(F.size("_fields") != len(schema), "field_count")
        .when(F.isnotnull("column_name"), "type")
    )
    return validated.select(
        *lines.columns, reason.alias("reason"), "column_name", *schema.names
    )


def split_fields(content: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    line = F.when(
        content.endswith("\r"), F.left(content, F.length(content) - 1)
    ).otherwise(content)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an unquoted empty field."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _cast_strict(value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return value
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]+(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        pattern = TYPE_PATTERNS[data_type]
    return F.when(value.rlike(rf"\A(?:{pattern})\z"), value.try_cast(data_type))
