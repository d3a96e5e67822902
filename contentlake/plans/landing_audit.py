"""Audit of landed trending files before they are loaded.

The load stops at the first malformed date or category id. The audit applies the same
parsers without failing, so one bad file can be found and held back beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions import plain_number_to_long
from contentlake.functions.dates import date_prefix
from contentlake.plans.trending import METRICS, TRENDING_FIELDS, mangled_id, trending_lines

# The landing folder of a file: the month YYYY-MM that its parent folder is named for.
LANDING_MONTH = r"(?:^|/)([0-9]{4}-(?:0[1-9]|1[0-2]))/[^/]*$"


def offending_fields() -> Column:
    """Names of the fields for which the load would fail; empty for a loadable line."""
    parsed = {
        "publishedat": date_prefix(F.col("publishedat")),
        "trending_date": date_prefix(F.col("trending_date")),
        "categoryid": F.col("categoryid").try_cast("bigint"),
    }
    return F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in parsed.items()]))


def fatal_lines(trending_rows: DataFrame) -> DataFrame:
    """Landed lines that would stop the load, with their file and offending fields."""
    lines = trending_lines(trending_rows).withColumn("offending", offending_fields())
    return lines.where(F.size("offending") > 0).select("source_file", "country", "offending", *TRENDING_FIELDS)


def landing_audit(trending_rows: DataFrame) -> DataFrame:
    """Per trending file: lines, repeats, lines that stop the load, late lines, mangled
    video ids and unreadable counts.

    Equal lines are counted together first, before the shuffle where they can be, so the
    checks run once for each distinct line and a very large file is spread over all tasks.
    """
    distinct = trending_lines(trending_rows).groupBy("source_file", "country", *TRENDING_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    month = F.regexp_extract("source_file", LANDING_MONTH, 1)
    late = (month != "") & (F.date_format(date_prefix(F.col("trending_date")), "yyyy-MM") < month)
    unreadable = F.exists(F.array(*[plain_number_to_long(F.col(m)) for m in METRICS]), lambda x: x.isNull())

    def lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    counted = distinct.groupBy("source_file", "country").agg(
        F.sum("n").alias("n_lines"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeats"),
        lines(F.size(offending_fields()) > 0).alias("n_fatal"),
        lines(late).alias("n_late"),
        lines(mangled_id(F.col("video_id"))).alias("n_bad_ids"),
        lines(unreadable).alias("n_bad_counts"),
    )
    return counted.withColumn("loadable", F.col("n_fatal") == 0)
