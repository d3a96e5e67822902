"""Whitening of embeddings from exact variances of dimensions and of their pairwise sums.

Covariances come by polarisation: 2 cov(a, b) = var(a + b) - var(a) - var(b). Entries are
put on an integer grid, so every variance is a sum of exact squares: tasks add them up in
any order and a rerun gives the same model to the last bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.vectors import all_finite, as_matrix, usual_dimension

GRID, OFFSET, LARGEST = 1024, 100_000, 2.0**32
EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with ``sums`` by dimension; ``components`` are rows, largest variance first."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def on_grid(column: pa.Array) -> np.ndarray:
    return np.floor(GRID * as_matrix(column)).astype(np.int64) + OFFSET


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    fit = vectors.where(all_finite()).where(F.forall("embedding", lambda x: F.abs(x) < LARGEST)).select("vec_id", "embedding")
    return fit.where(F.size("embedding") == (usual_dimension(fit) or -1))


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]], kind: str) -> dict[tuple[int, int], int | float]:
    """Totals over all vectors: ``measure`` gives a row number and the sums of its columns for a matrix of grid values.

    As many numbers reach the driver as the matrix has cells, whatever the number of vectors.
    """
    type_ = EXACT if kind == "decimal(38,0)" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for i, sums in measure(on_grid(batch.column(0))):
                    totals[i] = totals[i] + sums if i in totals else sums
        for i, sums in totals.items():
            values = pa.array([float(x) for x in sums]) if type_ != EXACT else pa.array([str(x) for x in sums]).cast(type_)
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(sums), pa.int32()), pa.array(range(len(sums)), pa.int32()), values], ["i", "j", "x"])

    parts = vectors.select("embedding").mapInArrow(add, f"i int, j int, x {kind}")
    return {(r["i"], r["j"]): r["x"] for r in parts.groupBy("i", "j").agg(F.sum("x").alias("x")).collect()}


def fits_long(values: np.ndarray, rows: int) -> np.ndarray:
    """The integers as they are if ``rows`` squares of twice their size add up in 64 bits, else as unbounded ones."""
    most = 2 * max(1, int(np.abs(values).max(initial=0)))
    return values if most * most * max(1, rows) < 2**62 else values.astype(object)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Principal axes of the usable vectors' grid values, or None if there are none.

    Axes whose variance is zero up to rounding are left out, so there may be fewer than
    ``components``. The sign of an axis makes its largest entry positive.
    """
    rows = usable(vectors)
    totals = summed(rows, lambda x: iter([(0, np.append(x.sum(axis=0), len(x)).astype(object))]), "decimal(38,0)")
    if not totals:
        return None
    *sums, n = (int(totals[0, j]) for j in range(len(totals)))
    near = np.array([s // n for s in sums])

    def squares(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Row 0: every dimension squared; row i + 1: its sums with the later dimensions squared."""
        centred = fits_long(x - near, len(x))
        yield 0, (centred * centred).sum(axis=0).astype(object)
        for i in range(centred.shape[1] - 1):
            pair = centred[:, i : i + 1] + centred[:, i + 1 :]
            yield i + 1, (pair * pair).sum(axis=0).astype(object)

    found, d = summed(rows, squares, "decimal(38,0)"), len(sums)
    rest = [s - n * int(m) for s, m in zip(sums, near)]  # what centring on whole numbers left over, n-fold
    alone = [n * int(found[0, i]) - rest[i] ** 2 for i in range(d)]
    covariance = np.diag([v / n**2 for v in alone])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * int(found[i + 1, j - i - 1]) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    kept = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > d * np.finfo(float).eps * values.max()]
    chosen = axes[:, kept].T
    chosen = chosen * np.sign(chosen[np.arange(len(kept)), np.abs(chosen).argmax(axis=1)])[:, None]
    return Whitening(n, sums, chosen, values[kept], values[kept] / np.trace(covariance))


def whitened(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Centred values times ``n``, as exact integers, and their whitened coordinates."""
    near = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n for s in model.sums])
    most = (int(np.abs(x - near).max(initial=0)) + 1) * model.n
    exact = (x - near) * model.n - rest if most**2 * x.shape[1] < 2**62 else (x - near).astype(object) * model.n - rest
    return exact, (exact / model.n).astype(np.float64) @ model.components.T / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry, by size, of the whitened vectors' covariance minus the identity."""

    def products(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        own = whitened(x, model)[1]
        return enumerate(own.T @ own)

    found = summed(usable(vectors), products, "double")
    return max((abs(x / model.n - (i == j)) for (i, j), x in found.items()), default=0.0)


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    One row for each usable vector and component, numbered from 1 by falling variance.
    An entry c counts as floor(1024 c) + 100000. ``deviation`` is the exact sum of squares of n times the
    centred entries, ``whitened`` the coordinate on the component in units of its standard
    deviation, ``explained`` the component's share of all variance. ``identity_error`` tells
    how far the whitened vectors' covariance is from the identity, measured on all of them.

    Vectors that are null, hold a null or non-finite entry or one of 2**32 or more in size,
    or have another length than most, give no row. Repeated rows count as often as they
    occur. Without any variance there are no components and so no rows. Other columns are ignored.
    """
    model = fit_whitening(vectors, components)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.components):
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, own = whitened(on_grid(batch.column(1)), model) if batch.num_rows else (np.zeros((0, 1), np.int64), np.zeros((0, 1)))
            squares = (exact * exact).sum(axis=1)
            deviation = pa.array(squares).cast(EXACT) if squares.dtype == np.int64 else pa.array([str(x) for x in squares], pa.string()).cast(EXACT)
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(own), pa.list_(pa.float64()))], ["vec_id", "deviation", "own"])

    rows = usable(vectors).withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(project, "vec_id long, deviation decimal(38,0), own array<double>")
    share = F.array(*[F.lit(float(x)) for x in model.explained])
    each = rows.select("vec_id", "deviation", F.posexplode("own").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(share, F.col("at")).alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"))
