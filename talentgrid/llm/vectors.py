"""Embeddings as vectors of whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry counts in steps of one part in this many.
STEPS = 256


def usable(embedding: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def integer_vectors(embeddings: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``x``, the vector in whole steps, for every usable row.

    Entries beyond eight million do not fit and are an error.
    """
    step = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("int"))
    return embeddings.filter(usable(F.col("embedding"))).select(*keep, step.alias("x"))


def stacked(column: pa.Array) -> np.ndarray:
    """The vectors of a column as the rows of a matrix."""
    size = len(column.flatten()) // len(column)
    if size * len(column) != len(column.flatten()) or (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError("all vectors must have the same length")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), size)
