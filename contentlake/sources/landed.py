"""Landed-file inventory: which stored paths are trending or category files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base names (text after the last slash). CC is one or more characters that are
# neither underscore nor slash; matching is case-sensitive and anchored.
TRENDING_FILE = r"^([^_/]+)_video_trending_data.*\.csv$"
CATEGORY_FILE = r"^([^_/]+)_category_id\.json$"


def base_name(path: Column) -> Column:
    """Text after the last slash of a path."""
    return F.substring_index(path, "/", -1)


def file_kind(path: Column) -> Column:
    """'trending', 'category' or 'other' by the base name of ``path``."""
    b = base_name(path)
    return F.when(b.rlike(TRENDING_FILE), F.lit("trending")).when(b.rlike(CATEGORY_FILE), F.lit("category")).otherwise(F.lit("other"))


def country_of(path: Column) -> Column:
    """Base-name text before the first underscore."""
    return F.substring_index(base_name(path), "_", 1)


def is_trending_file(path: Column) -> Column:
    return base_name(path).rlike(TRENDING_FILE)


def is_category_file(path: Column) -> Column:
    return base_name(path).rlike(CATEGORY_FILE)


def list_landed_files(trending_rows: DataFrame, category_files: DataFrame) -> DataFrame:
    """Inventory of landed paths: kind, country (for trending and category files) and
    the number of stored rows per path in its own table.

    Row counts are partial aggregates per path, so a path holding a third of all rows
    costs one row per map task in the shuffle.
    """
    t = trending_rows.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
    c = category_files.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
    paths = t.unionByName(c).groupBy("path").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    kind = file_kind(F.col("path"))
    return paths.select(
        "path",
        kind.alias("kind"),
        F.when(kind != "other", country_of(F.col("path"))).alias("country"),
        "n_rows",
    )
