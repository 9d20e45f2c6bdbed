"""Column expressions for embedding vectors, with NumPy equivalents for use on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    isnotnull,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Return whether a vector is nonzero with exactly ``dimension`` finite values. Never null."""
    # NaN sorts above infinity. array_contains returns null if the array has a null and no match.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    has_no_nulls = isnotnull(array_contains(vector, lit(float("nan")).cast("float")))
    is_valid = (
        (size(vector) == dimension)
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return coalesce(is_valid, lit(False))


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute cosine similarity in double precision.

    Returns null if either vector is null or all zeros, or if their lengths differ.
    """

    def dot(a: Column | str, b: Column | str) -> Column:
        products = zip_with(a, b, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of valid vectors to a float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def matrix_to_arrow(matrix: np.ndarray, null: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to an Arrow column of float vectors, using ``null`` as the null mask."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    values = pa.array(matrix.astype(np.float32).ravel())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if null is None else pa.array(null)
    )


def pack_rows(matrix: np.ndarray, dtype: str) -> pa.Array:
    """Serialize each row to one binary value, avoiding per-element copies in Parquet and Arrow."""
    values = matrix.astype(dtype)
    row_type = pa.binary(values.shape[1] * values.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values.tobytes())]
    )
    return packed.cast(pa.binary())


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize a non-empty column produced by :func:`pack_rows` into a float64 matrix."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return values.reshape(len(packed), -1).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between every row of ``left`` and every row of ``right``."""
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def paired_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity, in the summation order of :func:`cosine_similarity`."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).cumsum(axis=1)[:, -1]

    return dot(left, right) / (np.sqrt(dot(left, left)) * np.sqrt(dot(right, right)))
