"""News queries over a folder of stored tables (``feed_responses``, ``page_fetches``,
``article_exports``, ``stop_words``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.jobs.news import refresh_articles
from contentlake.plans import corpus as C
from contentlake.plans import news as N
from contentlake.session import new_job_folder
from contentlake.sources.tables import read_table


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return N.feed_articles(read_table(spark, folder, "feed_responses"))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return N.enrich_articles(_articles(spark, folder), read_table(spark, folder, "page_fetches"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return N.clean_articles(read_table(spark, folder, "article_exports"))


def feed_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _articles(spark, folder)


def select_articles(spark: SparkSession, folder: str) -> DataFrame:
    return N.select_articles(_articles(spark, folder))


def headline_history(spark: SparkSession, folder: str) -> DataFrame:
    return N.headline_history(_articles(spark, folder))


def page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return N.page_metadata(read_table(spark, folder, "page_fetches"))


def page_latest_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return N.page_latest_fetch(read_table(spark, folder, "page_fetches"))


def enrich_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def article_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return N.article_summaries(_enriched(spark, folder))


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def top_sources(spark: SparkSession, folder: str) -> DataFrame:
    return N.top_sources(_clean(spark, folder))


def source_share(spark: SparkSession, folder: str) -> DataFrame:
    return N.source_share(_clean(spark, folder))


def articles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return N.articles_per_day(_clean(spark, folder))


def longest_titles(spark: SparkSession, folder: str) -> DataFrame:
    return N.longest_titles(_clean(spark, folder))


def weekday_source_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return N.weekday_source_matrix(_clean(spark, folder))


def news_word_cloud(spark: SparkSession, folder: str) -> DataFrame:
    return C.word_cloud_weights(_clean(spark, folder), ["export_file", "line_no"], "content", read_table(spark, folder, "stop_words"))


def pages_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return N.pages_to_fetch(_articles(spark, folder), read_table(spark, folder, "page_fetches"))


def news_refresh(spark: SparkSession, folder: str) -> DataFrame:
    responses, fetches = read_table(spark, folder, "feed_responses"), read_table(spark, folder, "page_fetches")
    return refresh_articles(spark, responses, fetches, new_job_folder(spark, "news-refresh"))
