"""How trending videos and channels move: between countries, over days, into categories.

All reports start from the clean trending table (one row per video, country and day).
A video has at most one row per country and day, so grouping by video stays small however
popular it is; channels are reduced to one row per country before categories are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions import rounded_percent
from contentlake.plans.trending import is_reported, with_report_title, year_range


def country_spread(clean: DataFrame) -> DataFrame:
    """Per ordered pair of countries: the videos that trended in both, those that
    ``from_country`` saw first, and by how many days it led (median).

    Each video brings at most one debut per country, so its pairs are bounded by the
    number of countries, not by the data.
    """
    debuts = clean.where("video_id IS NOT NULL").groupBy("video_id", "country").agg(F.min("trending_date").alias("first_day"))
    per_video = debuts.groupBy("video_id").agg(F.collect_list(F.struct("country", "first_day")).alias("debuts")).where(F.size("debuts") > 1)
    pairs = (
        per_video.select("debuts", F.explode("debuts").alias("a"))
        .select("a", F.explode("debuts").alias("b"))
        .where("a.country <> b.country")
        .select(
            F.col("a.country").alias("from_country"),
            F.col("b.country").alias("to_country"),
            F.date_diff("b.first_day", "a.first_day").alias("lag"),
        )
    )
    led = F.when(F.col("lag") > 0, F.col("lag"))
    return pairs.groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("shared_videos"),
        F.count(led).alias("led_videos"),
        F.median(led).cast("double").alias("median_lag_days"),
    )


def video_trending_runs(clean: DataFrame) -> DataFrame:
    """Each video's unbroken series of trending days per country, numbered by date, with
    the view counts on its first and last day.

    Days of one run minus their row number all give the same date, which names the run.
    """
    by_day = Window.partitionBy("video_id", "country").orderBy("trending_date")
    days = clean.where("video_id IS NOT NULL").select(
        "video_id", "country", "trending_date", "view_count",
        F.date_sub("trending_date", F.row_number().over(by_day)).alias("run"),
    )
    runs = days.groupBy("video_id", "country", "run").agg(
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min_by("view_count", "trending_date").alias("first_views"),
        F.max_by("view_count", "trending_date").alias("last_views"),
    )
    by_run = Window.partitionBy("video_id", "country").orderBy("first_day")
    return runs.select(
        "video_id", "country", F.row_number().over(by_run).alias("run_no"),
        "first_day", "last_day", "n_days", "first_views", "last_views",
        (F.col("last_views") - F.col("first_views")).alias("views_gained"),
    )


def newcomer_channels(clean: DataFrame, category_files: DataFrame, year: int = 2024) -> DataFrame:
    """Per country and category: the year's trending channels, and how many of them had
    never trended in that country before the year.

    A channel's debut counts all its rows in the country; its categories only those rows
    that the daily ranking keeps. Both come from one pass over the clean table.
    """
    titled = with_report_title(clean.where("channelid IS NOT NULL"), category_files)
    title = F.when(year_range(F.col("trending_date"), year) & is_reported(), F.col("cat_title"))
    channels = titled.groupBy("country", "channelid").agg(F.min("trending_date").alias("debut"), F.collect_set(title).alias("titles"))
    is_new = F.col("debut") >= F.lit(dt.date(year, 1, 1))
    counts = channels.select("country", F.explode("titles").alias("cat_title"), is_new.alias("is_new")).groupBy("country", "cat_title").agg(
        F.count(F.lit(1)).alias("channels"), F.count_if("is_new").alias("newcomers")
    )
    return counts.withColumn("newcomer_pct", rounded_percent(F.col("newcomers"), F.col("channels")))
