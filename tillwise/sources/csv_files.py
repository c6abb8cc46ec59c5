"""Lossless typed CSV I/O that preserves nulls, empty strings, surrounding whitespace and line breaks."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.schemas import INSTANT, TEXT
from tillwise.session import run_concurrently
from tillwise.sources.files import Location

LINE_END = "\r\n"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
ROWS_PER_PARTITION_ID = 2**33


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header, failing on a header mismatch or a malformed line.

    Quoted line breaks make a file unsplittable, so reads are parallelized by file. Pass
    `multi_line=False` to split large files that contain no quoted line breaks.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        # If unset, this defaults to NUL, and a quoted NUL would be treated as an escape character.
        charToEscapeQuoteEscaping='"',
        multiLine=multi_line,
        lineSep=LINE_END if multi_line else None,
        timestampFormat=TIMESTAMP_FORMAT,
        # Use a unique sentinel so that only unquoted empty fields are null and "" stays an empty string.
        nullValue=uuid4().hex,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write one UTF-8 `.csv` file per partition to a new folder, each with a quoted header and CRLF line endings.

    Lines are formatted manually because Spark's CSV writer cannot quote a header without also
    quoting nulls, and it rewrites line breaks inside strings.
    """
    header = ",".join(f'"{name}"' for name in df.columns)
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(F.lit(header))
    else:
        is_first_row = F.monotonically_increasing_id() % ROWS_PER_PARTITION_ID == 0
        record = F.concat_ws(
            ",",
            *(F.coalesce(_format_csv_field(field), F.lit("")) for field in df.schema),
        )
        # The explode forces row ids to be assigned in the write tasks, even for an in-memory table.
        records = df.select(F.explode(F.array(record)).alias("record"))
        lines = records.select(
            F.concat_ws(LINE_END, F.when(is_first_row, header), "record")
        )
    lines.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep=LINE_END
    )
    _rename_to_csv(df.sparkSession, path)


def _rename_to_csv(spark: SparkSession, folder: str) -> None:
    def rename_file(name: str) -> None:
        Location(spark, f"{folder}/{name}").move_to(
            Location(spark, f"{folder}/{name.removesuffix('.txt')}.csv")
        )

    run_concurrently(spark, rename_file, Location(spark, folder).file_names())


def _format_csv_field(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == INSTANT:
        return F.date_format(value, TIMESTAMP_FORMAT)
    if field.dataType != TEXT:
        return value.cast(TEXT)
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when((value == "") | value.rlike(r'[",\r\n]'), quoted).otherwise(value)
