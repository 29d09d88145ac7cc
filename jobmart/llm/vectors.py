"""Columns of embedding vectors: which of them can take part, and as arrays of a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def is_finite(vector: str) -> Column:
    """True for a vector with entries, none of which is null, NaN or infinite."""
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.coalesce((F.size(x) > 0) & usable, F.lit(False))


def finite_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    return rows.filter(is_finite(vector))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """The vectors of a batch as rows of a matrix; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if not len(sizes):
        return np.zeros((0, 0), dtype)
    width = int(sizes.max())
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
