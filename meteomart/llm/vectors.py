"""Helpers for embedding columns, which may contain nulls, non-finite values and vectors of different lengths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from meteomart.llm.arrays import flatten_values


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with ``width`` columns, zero-padding shorter vectors."""
    values, offsets = flatten_values(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
