"""Vector columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components stay below this, so that sums of their products fit a long.
LIMIT = 1 << 26


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def scaled(vector: Column, scale: int, limit: int = LIMIT) -> Column:
    """The components as integers ``floor(scale * x)``; larger ones than ``limit`` raise an error."""
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * F.lit(float(scale)))
        return F.when(F.abs(value) < limit, value.cast("int")).otherwise(
            F.raise_error(F.lit(f"scaled vector components must be below {limit}")).cast("int"))
    return F.transform(vector, whole)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of equally long integer lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.asarray(vectors.flatten())
    if len(flat) != width * len(vectors):
        raise ValueError(f"every vector must have {width} components")
    return flat.reshape(len(vectors), width).astype(np.int64)


def fits_double(largest: int, width: int) -> bool:
    """Whether floating-point numbers hold every sum of ``width`` products exactly."""
    return int(largest) ** 2 * width < 1 << 53
