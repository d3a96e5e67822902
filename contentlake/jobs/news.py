"""News jobs: export enriched articles as CSV, and clean exported articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.plans import news as N
from contentlake.sources.files import write_csv


def export_enriched_articles(spark: SparkSession, feed_responses: DataFrame, page_fetches: DataFrame, out_path: str) -> DataFrame:
    """Enrich feed articles with their pages and write them as CSV in export order
    (requested_at, response_id, ordinal), with those order columns kept, replacing the
    previous export. Each distinct page is parsed once."""
    articles = N.enrich_articles(N.feed_articles(feed_responses), page_fetches)
    ordered = articles.orderBy("requested_at", "response_id", "ordinal")
    write_csv(ordered, out_path)
    return articles


def clean_article_exports(spark: SparkSession, exports: DataFrame, out_path: str) -> DataFrame:
    """Clean exported article rows and write them as CSV with a header, keeping the
    file-order columns, replacing the previous output."""
    clean = N.clean_articles(exports)
    write_csv(clean.orderBy("export_file", "line_no"), out_path)
    return clean


EXPORT_ORDER = ("requested_at", "response_id", "ordinal")
REFRESHED_COLUMNS = [
    "url", "response_id", "ordinal", "requested_at", "title", "source", "author", "published_date", "description", "content",
]


def refresh_articles(spark: SparkSession, feed_responses: DataFrame, page_fetches: DataFrame, out_dir: str) -> DataFrame:
    """From landed responses and fetches to the cleaned article table, one row per URL.

    Writes ``articles`` (Parquet) and ``articles_csv`` (with a header, in export order)
    under ``out_dir``, replacing the previous run's, and returns the table as written.
    """
    enriched = N.enrich_articles(N.feed_articles(feed_responses), page_fetches)
    clean = N.clean_articles(enriched, EXPORT_ORDER).select(*REFRESHED_COLUMNS)
    clean.write.mode("overwrite").parquet(f"{out_dir}/articles")
    articles = spark.read.parquet(f"{out_dir}/articles")
    write_csv(articles.orderBy(*EXPORT_ORDER), f"{out_dir}/articles_csv")
    return articles
