"""Helpers for working with embedding columns as NumPy matrices."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < float("inf"))
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert non-null vectors to matrix rows, zero-padding those with fewer than `width` components."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between rows of `left` and `right`, accurate to about 1e-7 of their norms."""
    squared_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary value to avoid per-element overhead in a shuffle."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack_arrays`."""
    buffer, arrays = io.BytesIO(packed), []
    while buffer.tell() < len(packed):
        arrays.append(np.load(buffer))
    return arrays
