"""Double-precision arithmetic on vectors stored as arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, lit, sqrt, zip_with

# Norms are clamped to this minimum before dividing, so a zero vector has cosine similarity 0.
MIN_NORM = 1e-8


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine(left: Column, right: Column) -> Column:
    eps = lit(MIN_NORM)
    return dot(left, right) / (
        greatest(l2_norm(left), eps) * greatest(l2_norm(right), eps)
    )


def to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow array of non-null vectors to a matrix with one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), dim)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of vectors."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )
