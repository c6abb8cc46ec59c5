"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.files import Location
from tillwise.sources.scratch import create_temporary_folder

Batches = Iterator[pa.RecordBatch]

PACKAGE = Path(__file__).parents[1]
VECTOR_SEGMENT_SIZE = 4096

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(PACKAGE.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(PACKAGE.parent))
        zip_location = Location(
            spark,
            f"{create_temporary_folder(spark, 'code')}/{PACKAGE.name}-{uuid4().hex}.zip",
        )
        zip_location.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.qualified())
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def sum_vectors(
    df: DataFrame, func: Callable[[Batches], np.ndarray | None], length: int
) -> np.ndarray:
    """Apply `func` to each partition and sum the resulting vectors of `length` elements.

    Vectors are summed segment by segment in a shuffle, so the driver collects only one vector.
    """

    def split_into_segments(batches: Batches) -> Iterator[Sequence]:
        vector = func(batches)
        if vector is not None:
            starts = range(0, length, VECTOR_SEGMENT_SIZE)
            yield starts, [
                vector[start : start + VECTOR_SEGMENT_SIZE].astype(np.float64).tobytes()
                for start in starts
            ]

    def sum_segments(batches: Batches) -> Iterator[Sequence]:
        sums = {}
        for batch in batches:
            for start, segment in zip(
                batch["start"].to_pylist(), batch["numbers"].to_pylist()
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(segment)
        yield list(sums), [segment.tobytes() for segment in sums.values()]

    schema = "start long, numbers binary"
    total = np.zeros(length)
    for start, segment in map_batches(
        map_batches(df, split_into_segments, schema).repartition("start"),
        sum_segments,
        schema,
    ).collect():
        total[start : start + VECTOR_SEGMENT_SIZE] = np.frombuffer(segment)
    return total
