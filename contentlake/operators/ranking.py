"""Ranking operators built on row_number.

Filtering ``row_number() <= n`` lets Spark plan a partial WindowGroupLimit before the
shuffle, so a hot group only ships ``n`` rows per map task; that keeps top-n and
argmax per group safe under skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, partition_by: Sequence[ColumnLike], order_by: Sequence[Column], name: str = "rk") -> DataFrame:
    """Add ``name`` = 1, 2, ... per partition in the given order (ROW_NUMBER)."""
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(df: DataFrame, partition_by: Sequence[ColumnLike], order_by: Sequence[Column], n: int, name: str = "rk") -> DataFrame:
    """The first ``n`` rows per group, numbered in ``name``."""
    return number_rows(df, partition_by, order_by, name).where(F.col(name) <= F.lit(n))


def first_per_group(df: DataFrame, partition_by: Sequence[ColumnLike], order_by: Sequence[Column]) -> DataFrame:
    """The winning row per group under ``order_by``; the input's columns only."""
    tmp = "__rk"
    return top_n_per_group(df, partition_by, order_by, 1, tmp).drop(tmp)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rk") -> DataFrame:
    """Global top-k (planned as TakeOrderedAndProject), numbered 1..k in ``name``.

    Only the ``k`` winners reach the single-partition numbering window.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def number_rows_spread(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    slice_by: Column,
    name: str = "rk",
) -> DataFrame:
    """``row_number()`` per group without sending a whole group to one task.

    ``slice_by`` cuts each group into slices that follow the order: it is never NULL and
    never falls from one row to the next. Each slice is numbered on its own, and the sizes
    of the slices before it supply its offset. As it depends on the row alone, recomputed
    rows land in the same slice. The order must be total within a group for ranks to be
    stable.
    """
    keys = [*partition_by, "__slice"]
    sliced = df.withColumn("__slice", slice_by)
    local = number_rows(sliced, keys, order_by, "__local")
    before = Window.partitionBy(*partition_by).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    out = local.alias("l").join(offsets.alias("o"), [F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys])
    return out.select(*[F.col(f"l.{c}") for c in df.columns], (F.col("l.__local") + F.col("o.__offset")).cast("int").alias(name))
