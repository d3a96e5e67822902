"""The trending job: landed files -> enriched -> clean -> ranked -> winners -> reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.plans import landing_audit as A
from contentlake.plans import trending as T

log = logging.getLogger(__name__)


class _Sink:
    """Writes each table as Parquet under a folder, or as a catalog table."""

    def __init__(self, spark: SparkSession, out_dir: str, database: str | None):
        self.spark, self.out_dir, self.database = spark, out_dir, database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def write(self, df: DataFrame, name: str, key: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
        """Replace the table; a catalog table with a ``key`` is stored in ``buckets`` sorted by it."""
        if self.database:
            table = f"`{self.database}`.`{name}`"
            writer = df.write.mode("overwrite")
            (writer.bucketBy(buckets, *key).sortBy(*key) if key else writer).saveAsTable(table)
            return self.spark.table(table)
        path = f"{self.out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def run_trending_job(
    spark: SparkSession,
    trending_rows: DataFrame,
    category_files: DataFrame,
    out_dir: str,
    expected_rows: int = 2_597_494,
    year: int = 2024,
    database: str | None = None,
    clean_buckets: int | None = None,
) -> dict:
    """Run the trending workload and write its tables under ``out_dir`` (Parquet), or
    into catalog ``database`` when given (created if missing).

    ``trending_rows`` are stored landed lines with ``line_id``. Tables, each replacing
    the previous run's: ``raw`` (untyped lines, never over the typed table),
    ``enriched``, ``duplicates`` (row ids the dedup removes), ``clean``, ``ranked``,
    ``winners``, ``country_best`` and ``report`` (one row: duplicates removed, row-count
    check, winners). Returns the counts and the row-count check.

    In a catalog, ``clean`` has ``clean_buckets`` buckets by video, country and day (default:
    as many as the session's shuffle partitions), one file each. Joins and windows on that
    key then read it without a shuffle. Choose the number so that a file has some hundred MB.
    """
    sink = _Sink(spark, out_dir, database)
    raw = sink.write(T.trending_raw_landing(trending_rows), "raw")
    enriched = sink.write(T.trending_ingest(trending_rows, category_files), "enriched")
    duplicates = sink.write(T.duplicate_losers(enriched).select("ideas"), "duplicates")
    buckets = (clean_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))) if database else None
    clean = sink.write(T.trending_clean(enriched, buckets), "clean", T.KEY, buckets)
    n_duplicates = duplicates.count()
    count_check = T.cleaned_row_count_check(clean, expected_rows)
    check = count_check.first().asDict()
    log.info("trending clean removed %d duplicate rows; row-count check %s", n_duplicates, check)
    ranked = sink.write(T.daily_rank(clean, category_files, year=year, spread=True), "ranked")
    winners = sink.write(T.daily_winners(ranked), "winners")
    n_winners = winners.count()
    report = count_check.select(
        F.lit(n_duplicates).cast("bigint").alias("duplicates_removed"), "row_count", "verdict", "diff_to_expected",
        F.lit(n_winners).cast("bigint").alias("winners"),
    )
    sink.write(report, "report")
    best = sink.write(T.country_best(winners, year), "country_best")
    return {
        "raw_rows": raw.count(),
        "enriched_rows": enriched.count(),
        "duplicates_removed": n_duplicates,
        "row_count_check": check,
        "ranked_rows": ranked.count(),
        "winners": n_winners,
        "countries": best.select(F.count_distinct("country")).first()[0],
    }


def audit_landing(spark: SparkSession, trending_rows: DataFrame, out_dir: str) -> DataFrame:
    """Audit the landed trending files before a load. Writes ``audit`` (one row per file)
    and ``quarantine`` (the lines that would stop the load, with their file and offending
    fields) under ``out_dir``, and returns the audit."""
    sink = _Sink(spark, out_dir, None)
    quarantined = sink.write(A.fatal_lines(trending_rows), "quarantine").count()
    log.info("%d landed lines would stop the load", quarantined)
    return sink.write(A.landing_audit(trending_rows), "audit")
