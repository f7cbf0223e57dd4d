"""Helpers for reading embedding vectors that may be invalid or differ in length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from reviewmill.llm.batches import flatten_lists


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return forall(vector, lambda component: F.abs(component) < float("inf")).eqNullSafe(
        True
    )


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the maximum length."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def l2_normalise(vectors: pa.Array) -> np.ndarray:
    """Scale vectors to unit L2 norm in double precision. They must be finite and non-zero."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
