"""Builders of small test tables in the stored-table layouts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from contentlake.plans.trending import TRENDING_FIELDS

TRENDING_SCHEMA = ", ".join(f"{c} string" for c in TRENDING_FIELDS) + ", source_file string"


def trending_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed trending lines (text fields) with a line id, from dicts of field values."""
    data = [tuple(r.get(c) for c in TRENDING_FIELDS) + (r["source_file"], r.get("ideas") or str(i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, TRENDING_SCHEMA + ", line_id string")


def category_files(spark: SparkSession, by_country: dict[str, list[tuple]]) -> DataFrame:
    """Category files: one JSON document per country from (id, title) pairs."""
    rows = []
    for cc, items in by_country.items():
        body = {"items": [{"id": str(i), "snippet": {"title": t}} for i, t in items]}
        rows.append((f"landing/category/{cc}_category_id.json", json.dumps(body)))
    return spark.createDataFrame(rows, "source_file string, body string")
