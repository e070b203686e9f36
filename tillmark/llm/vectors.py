"""Helpers for validating embedding columns and converting them to fixed point or matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    floor,
    lit,
    struct,
    transform,
    when,
)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    # Unlike a lambda, arrays_overlap supports codegen. It returns null if the vector has a null
    # element and nothing matches.
    non_finite_values = lit([math.nan, math.inf, -math.inf])
    return arrays_overlap(vector.cast("array<double>"), non_finite_values).eqNullSafe(
        False
    )


def to_fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantize each element to ``floor(scale * x) + offset``.

    An element becomes null if its scaled value does not fit in a 63-bit integer.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + offset)

    return transform(vector, quantize)


def filter_valid_vectors(
    df: DataFrame, column: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows with a finite vector of the inferred dimension, and that dimension.

    The dimension is the most common nonzero vector length, with ties going to the largest. It is 0
    if there are no valid vectors.
    """
    size = F.size(column)
    finite_df = df.filter(is_finite(col(column)) & (size > 0))
    dim_counts = finite_df.groupBy(size.alias("width")).count()
    dim = dim_counts.agg(F.max(struct("count", "width"))["width"]).first()[0] or 0
    return finite_df.filter(size == dim), dim


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert null-free vectors of length ``dim`` to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
