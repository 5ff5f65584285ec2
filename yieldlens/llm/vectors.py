"""Validate embedding columns and convert them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, size, when


def validate_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimensions: int | None = None
) -> DataFrame:
    """Return each row's integer ``id`` and ``vector``, replacing invalid vectors with null.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. It is also invalid
    if the row's id is null, or if ``dimensions`` is given and does not match its length.
    """
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    if dimensions is not None:
        is_valid &= size(vector) == dimensions
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return vectors.withColumn("vector", when(is_valid, vector))


def infer_vector_shape(df: DataFrame, id_col: str, vector_col: str) -> tuple[int, int]:
    """Return ``(count, length)`` for the most common length among valid vectors, or (0, 1) if there are none."""
    length_counts = (
        validate_vectors(df, id_col, vector_col)
        .dropna()
        .groupBy(size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    return (most_common["count"], most_common["length"]) if most_common else (0, 1)


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two. This leaves cosine similarities bit-identical and prevents overflow and
    underflow when very large or very small components are squared.
    """
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
