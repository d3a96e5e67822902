"""Trending queries over a folder of stored tables (``trending_rows``, ``category_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.jobs.trending import audit_landing, run_trending_job
from contentlake.plans import trending as T
from contentlake.plans import trending_reach as R
from contentlake.sources.landed import list_landed_files as _list_landed_files
from contentlake.sources.tables import read_table, read_with_line_id
from contentlake.session import new_job_folder, table_path


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_with_line_id(spark, table_path(folder, "trending_rows"))


def _cats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_files")


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return T.trending_ingest(_rows(spark, folder), _cats(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return T.trending_clean(_enriched(spark, folder))


def _ranked(spark: SparkSession, folder: str) -> DataFrame:
    return T.daily_rank(_clean(spark, folder), _cats(spark, folder))


def _winners(spark: SparkSession, folder: str) -> DataFrame:
    return T.daily_winners(_ranked(spark, folder))


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return _list_landed_files(read_table(spark, folder, "trending_rows"), _cats(spark, folder))


def category_items(spark: SparkSession, folder: str) -> DataFrame:
    return T.category_items(_cats(spark, folder))


def category_map(spark: SparkSession, folder: str) -> DataFrame:
    return T.category_map(_cats(spark, folder))


def category_preview(spark: SparkSession, folder: str) -> DataFrame:
    return T.category_preview(_cats(spark, folder))


def repeated_category(spark: SparkSession, folder: str) -> DataFrame:
    return T.repeated_category(_cats(spark, folder))


def single_country_categories(spark: SparkSession, folder: str) -> DataFrame:
    return T.single_country_categories(_cats(spark, folder))


def trending_raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    return T.trending_raw_landing(read_table(spark, folder, "trending_rows"))


def trending_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def trending_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def duplicate_losers(spark: SparkSession, folder: str) -> DataFrame:
    return T.duplicate_losers(_enriched(spark, folder))


def cleaned_row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    return T.cleaned_row_count_check(_clean(spark, folder))


def trending_preview(spark: SparkSession, folder: str) -> DataFrame:
    return T.trending_preview(_enriched(spark, folder))


def final_preview(spark: SparkSession, folder: str) -> DataFrame:
    return T.final_preview(_enriched(spark, folder))


def missing_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    return T.missing_category_ids(_enriched(spark, folder))


def titles_without_channel(spark: SparkSession, folder: str) -> DataFrame:
    return T.titles_without_channel(_enriched(spark, folder))


def top_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_in_category(_clean(spark, folder))


def keyword_video_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.keyword_video_counts(_clean(spark, folder))


def monthly_top_video(spark: SparkSession, folder: str) -> DataFrame:
    return T.monthly_top_video(_clean(spark, folder))


def dominant_category(spark: SparkSession, folder: str) -> DataFrame:
    return T.dominant_category(_clean(spark, folder))


def top_channel(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_channel(_clean(spark, folder))


def distinct_videos_approx(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_videos_approx(T.prepared_for_dedup(_enriched(spark, folder)))


def views_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return T.views_percentiles_approx(_clean(spark, folder))


def daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return T.daily_rank(_clean(spark, folder), _cats(spark, folder), spread=True)


def daily_winners(spark: SparkSession, folder: str) -> DataFrame:
    return _winners(spark, folder)


def global_pick(spark: SparkSession, folder: str) -> DataFrame:
    return T.global_pick(_winners(spark, folder))


def pick_portability(spark: SparkSession, folder: str) -> DataFrame:
    return T.pick_portability(_winners(spark, folder))


def country_best(spark: SparkSession, folder: str) -> DataFrame:
    return T.country_best(_winners(spark, folder))


def category_wins(spark: SparkSession, folder: str) -> DataFrame:
    return T.category_wins(_winners(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return T.head_to_head(_winners(spark, folder))


def category_win_share(spark: SparkSession, folder: str) -> DataFrame:
    return T.category_win_share(_winners(spark, folder))


def top10_presence(spark: SparkSession, folder: str) -> DataFrame:
    return T.top10_presence(_ranked(spark, folder))


def engagement(spark: SparkSession, folder: str) -> DataFrame:
    return T.engagement(_ranked(spark, folder))


def monthly_win_share(spark: SparkSession, folder: str) -> DataFrame:
    return T.monthly_win_share(_winners(spark, folder))


def days_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    return T.days_to_trend(_winners(spark, folder))


def winning_channels(spark: SparkSession, folder: str) -> DataFrame:
    return T.winning_channels(_winners(spark, folder))


def title_signals(spark: SparkSession, folder: str) -> DataFrame:
    return T.title_signals(_ranked(spark, folder))


def country_spread(spark: SparkSession, folder: str) -> DataFrame:
    return R.country_spread(_clean(spark, folder))


def video_trending_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.video_trending_runs(_clean(spark, folder))


def newcomer_channels(spark: SparkSession, folder: str) -> DataFrame:
    return R.newcomer_channels(_clean(spark, folder), _cats(spark, folder))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_landing(spark, read_table(spark, folder, "trending_rows"), new_job_folder(spark, "landing-audit"))


def trending_job_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "trending-job")
    run_trending_job(spark, _rows(spark, folder), _cats(spark, folder), out)
    return spark.read.parquet(f"{out}/report")
