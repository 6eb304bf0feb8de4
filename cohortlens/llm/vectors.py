"""Vectors from table columns, shared by the operators that compare them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    known = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, known)


def dimensions(vectors: DataFrame, vector: str = "vector") -> int:
    """Length of the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 0)


def as_matrix(column: pa.Array, dims: int, dtype: type = np.float64) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), dtype)
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
