"""Helpers for validating embedding columns and converting them to NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str = "embedding") -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with L2-normalised rows, avoiding overflow and underflow."""
    matrix = to_matrix(vectors)
    matrix /= abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
