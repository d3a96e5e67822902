"""Distribution statistics as Spark aggregations: histograms, kernel density, box-plot
summaries and shares within a top-n.

Each statistic first reduces the data to a stored table of its distinct values and how often they occur.
Ranges, bins, grid sums and quartiles all come from that small table, so the data are read once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.session import new_job_folder


def value_counts(values: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values ``v`` of ``col`` as doubles, their number ``c``, and a ``slice`` number that rises with v."""
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    path = new_job_folder(values.sparkSession, "value-counts")
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    counts.repartitionByRange("v").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    return values.sparkSession.read.schema("v double, c long, slice int").parquet(path)


def values_at(counts: DataFrame, places: list[int]) -> list[float]:
    """The values at these places, from 0, in the sorted data behind :func:`value_counts`.

    Running totals are made within each slice; only one total per slice meets in one task.
    """
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("slice").agg(F.sum("c").alias("n"))
    offsets = sizes.select("slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    upto = F.col("earlier") + F.sum("c").over(Window.partitionBy("slice").orderBy("v"))
    totals = counts.join(offsets, "slice").select("v", upto.alias("upto"))
    return list(totals.agg(*[F.min(F.when(F.col("upto") > i, F.col("v"))) for i in places]).first())


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` over [min, max]; the last bin is closed.

    When min equals max the range is [min - 0.5, max + 0.5]. Empty bins are kept with
    n = 0; no rows when there are no values. Columns: bin int, lo double, hi double,
    n bigint.
    """
    v = value_counts(values, col)
    mn, mx = v.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    if mn is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    # (v - lo) * bins / (hi - lo): exact for integer data, then clamp the maximum.
    b = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.sum("c").alias("n"))
    # Edges multiply before dividing, which keeps integer edges exact.
    edges = [(i, lo + (i * (hi - lo)) / bins, hi if i == bins - 1 else lo + ((i + 1) * (hi - lo)) / bins) for i in range(bins)]
    spine = spark.createDataFrame(edges, "bin int, lo double, hi double")
    return spine.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _grid_sums(grid: list[float], two_h2: float):
    g = np.asarray(grid, dtype="float64")

    def run(batches):
        acc = np.zeros(len(g))
        for b in batches:
            v = b["v"].to_numpy(dtype="float64")
            c = b["c"].to_numpy(dtype="float64")
            for i in range(0, len(v), 4096):
                d = g[:, None] - v[None, i : i + 4096]
                acc += np.exp(-(d * d) / two_h2) @ c[i : i + 4096]
        yield pd.DataFrame({"point": np.arange(len(g), dtype="int32"), "s": acc})

    return run


def gaussian_kde(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid.

    Bandwidth h = s * n^(-1/5) with the sample standard deviation s; the grid runs from
    min - 3h to max + 3h, both ends included. Each task adds its value counts' kernels at every grid point with numpy and
    emits one partial sum per point, which a final aggregate adds up. No rows when
    n < 2 or s = 0. Columns: point int, x double, density double.
    """
    v = value_counts(values, col)
    spark = values.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double")
    n, total, mn, mx = v.agg(F.coalesce(F.sum("c"), F.lit(0)), F.sum(F.col("v") * F.col("c")), F.min("v"), F.max("v")).first()
    if n < 2 or mn == mx:
        return empty
    away = F.col("v") - total / n
    s = math.sqrt(v.agg(F.sum(away * away * F.col("c"))).first()[0] / (n - 1))
    h = s * n ** -0.2
    start, stop = mn - 3 * h, mx + 3 * h
    grid = [start + j * (stop - start) / (points - 1) for j in range(points)]
    grid[-1] = stop
    partial = v.mapInPandas(_grid_sums(grid, 2.0 * h * h), "point int, s double")
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    xs = spark.createDataFrame([(j, float(g)) for j, g in enumerate(grid)], "point int, x double")
    sums = partial.groupBy("point").agg(F.sum("s").alias("s"))
    return xs.join(sums, "point").select("point", "x", (F.col("s") * F.lit(norm)).alias("density"))


def box_summary(values: DataFrame, col: str) -> DataFrame:
    """Count, mean, quartiles (linear interpolation at p * (n - 1)) and 1.5-IQR whiskers.

    All statistics are NULL when there are no values. Quartiles are exact: places in the
    sorted data are looked up in running totals of the value counts.
    """
    v = value_counts(values, col)
    n, mean = v.agg(F.coalesce(F.sum("c"), F.lit(0)), F.sum(F.col("v") * F.col("c")) / F.sum("c")).first()
    q1 = med = q3 = None
    if n:
        at = [p * (n - 1) for p in (0.25, 0.5, 0.75)]
        found = values_at(v, [place for p in at for place in (math.floor(p), math.ceil(p))])
        q1, med, q3 = (low if low == high else (math.ceil(p) - p) * low + (p - math.floor(p)) * high for p, low, high in zip(at, found[::2], found[1::2]))
    if n:
        low_fence, high_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        whiskers = v.agg(
            F.min(F.when(F.col("v") >= F.lit(low_fence), F.col("v"))).alias("whisker_low"),
            F.max(F.when(F.col("v") <= F.lit(high_fence), F.col("v"))).alias("whisker_high"),
        )
    else:
        whiskers = v.agg(F.lit(None).cast("double").alias("whisker_low"), F.lit(None).cast("double").alias("whisker_high"))
    return whiskers.select(
        F.lit(n).cast("bigint").alias("n_docs"),
        *[F.lit(x).cast("double").alias(c) for c, x in [("mean", mean), ("q1", q1), ("median", med), ("q3", q3)]],
        F.col("whisker_low").cast("double"),
        F.col("whisker_high").cast("double"),
    )


def share_within(top: DataFrame, count_col: str, places: int = 1) -> DataFrame:
    """Add ``pct``: each row's percentage of the summed ``count_col`` over ``top``,
    rounded half away from zero to ``places`` decimals from the exact ratio.

    ``top`` is a bounded top-n result, so its total is a window over those few rows.
    """
    total = F.sum(count_col).over(Window.partitionBy()).cast("decimal(38,0)")
    scale = 10**places
    num = F.col(count_col).cast("decimal(38,0)") * F.lit(200 * scale) + total
    q = F.call_function("div", num, F.nullif(total * F.lit(2), F.lit(0)))
    return top.withColumn("pct", (q.cast("double") / F.lit(float(scale))).cast("double"))
