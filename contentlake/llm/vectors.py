"""Rows of an ``embedding`` column that can be computed with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(embedding: str = "embedding") -> Column:
    """Whether an array is not null and holds neither null, NaN nor infinite entries."""
    return F.coalesce(F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def usual_dimension(vectors: DataFrame) -> int | None:
    """The length that most arrays have, the smallest of equally frequent ones; None without rows."""
    most = vectors.groupBy(F.size("embedding").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    return most and most["dimension"]


def as_matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
