"""Choosing document rows: folds, bounded repeatable samples, and one row per id."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def sample_ids(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of a narrow table with ``doc_id``, those lowest by a hash of the id.

    The choice depends on ids alone, so a rerun takes the same rows.
    """
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def sample_ids_per(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Slightly over ``size`` rows of each group of a narrow table with ``doc_id``, or all if it has fewer.

    Each group keeps the ids whose hashes are in the lowest part of their range, as wide as
    the group's share to keep; so no group is sorted, and a rerun takes the same rows. A
    margin of six standard deviations makes up for chance.
    """
    wanted = size + 6 * math.sqrt(size) + 18
    counts = rows.groupBy(group).agg(F.count("*").alias("__n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2**31
    return rows.join(F.broadcast(counts), group).where(place * F.col("__n") < wanted).select(rows.columns)


def with_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen rows with their whole texts; ``chosen`` is bounded and so broadcast."""
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """Rows with an id, one for each; texts are only shuffled if an id does repeat."""
    known = documents.where("doc_id IS NOT NULL")
    repeated = known.groupBy("doc_id").count().where("count > 1")
    return known if repeated.isEmpty() else known.dropDuplicates(["doc_id"])
