"""Incremental trending jobs: merge landed folders into the clean table, and keep the
daily winners current while trending files land.

Both keep the clean table (best row per video, country and day) partitioned by
trending month. A batch of landed lines is typed, enriched and cleaned (steps 1 and 2),
reduced to its best row per key, and merged with the stored rows of the months it
touches; a stored row is replaced only when the new row comes first in the clean order.
The merge is a maximum, so replaying a batch after a failure changes nothing, and late
lines (an earlier month than their folder) simply touch that earlier month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contentlake.operators.ranking import first_per_group
from contentlake.plans import trending as TR
from contentlake.session import accept_repeated_keys
from contentlake.sources.tables import line_id
from contentlake.streaming.store import MonthPartitionedStore, list_dirs, list_files

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("ideas", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publishedat", T.DateType()),
        T.StructField("channelid", T.StringType()),
        T.StructField("channeltitle", T.StringType()),
        T.StructField("categoryid", T.LongType()),
        T.StructField("category_title", T.StringType()),
        T.StructField("trending_date", T.DateType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
WINNERS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("day_dt", T.DateType()),
        T.StructField("pub_dt", T.DateType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channeltitle", T.StringType()),
        T.StructField("categoryid", T.LongType()),
        T.StructField("cat_title", T.StringType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("rk", T.IntegerType()),
    ]
)
LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TR.TRENDING_FIELDS + ["source_file"]])


class CleanTrendingStore:
    """The clean trending table, partitioned by trending month, upserted by key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = MonthPartitionedStore(spark, path, CLEAN_SCHEMA)

    def read(self) -> DataFrame:
        return self.store.read().select(*TR.ENRICHED_COLUMNS)

    def upsert(self, lines: DataFrame, category_files: DataFrame, inputs: Iterable[str] = ()) -> list:
        """Merge landed lines (with ``line_id``) and record the files that they came from;
        returns the months touched."""
        prepared = TR.prepared_for_dedup(TR.trending_ingest(lines, category_files))
        best = first_per_group(prepared, TR.KEY, TR.best_row_order()).withColumn("month", F.trunc("trending_date", "month"))
        best = best.persist()
        try:
            # The months of one batch are few (bounded by the calendar span of the batch).
            months = [r[0] for r in best.select("month").distinct().collect()]
            merged = first_per_group(self.store.read(months).unionByName(best), TR.KEY, TR.best_row_order())
            self.store.replace_months(merged, months, inputs)
        finally:
            best.unpersist()
        return months


class WinnersStore:
    """Daily winners per month, recomputed for the months a batch touches."""

    def __init__(self, spark: SparkSession, path: str, year: int = 2024):
        self.year = year
        self.store = MonthPartitionedStore(spark, path, WINNERS_SCHEMA)

    def refresh(self, clean: CleanTrendingStore, months: list, category_files: DataFrame) -> None:
        months = [m for m in months if m and m.year == self.year]
        if not months:
            return
        rows = clean.store.read(months).select(*TR.ENRICHED_COLUMNS)
        winners = TR.daily_winners(TR.daily_rank(rows, category_files, year=self.year))
        self.store.replace_months(winners.withColumn("month", F.trunc("day_dt", "month")), months)

    def read(self) -> DataFrame:
        return self.store.read().select(*TR.RANKED_COLUMNS)


def merge_landed_folders(spark: SparkSession, landed_root: str, category_files: DataFrame, store_dir: str) -> DataFrame:
    """Merge landing folders (``<landed_root>/<folder>``, stored trending lines) into the
    clean table at ``<store_dir>/clean``, one folder at a time.

    Merged files are recorded in the same commit as their rows, so a restart goes on with
    the files not merged yet, in whatever folder they landed. Returns the clean table.
    """
    accept_repeated_keys(spark)
    clean = CleanTrendingStore(spark, f"{store_dir}/clean")
    done = clean.store.inputs()
    for folder in list_dirs(spark, landed_root):
        new = [f"{folder}/{name}" for name in list_files(spark, f"{landed_root}/{folder}") if f"{folder}/{name}" not in done]
        if new:
            lines = spark.read.parquet(*[f"{landed_root}/{f}" for f in new]).withColumn("line_id", line_id())
            clean.upsert(lines, category_files, new)
    return clean.read()


def start_daily_winners_stream(
    spark: SparkSession,
    landed_glob: str,
    category_files: DataFrame,
    store_dir: str,
    checkpoint_location: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily winners current as landed trending files (Parquet lines) arrive.

    Each micro-batch is merged into the clean table at ``<store_dir>/clean`` and the
    winners of the touched months are recomputed into ``<store_dir>/winners``, so late
    lines and duplicates that replace a stored row update past days. Progress is
    tracked in ``checkpoint_location``; a batch replayed after a restart merges to the
    same rows.
    """
    accept_repeated_keys(spark)
    clean = CleanTrendingStore(spark, f"{store_dir}/clean")
    winners = WinnersStore(spark, f"{store_dir}/winners")
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landed_glob)
        .withColumn("line_id", line_id())
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        months = clean.upsert(batch, category_files)
        winners.refresh(clean, months, category_files)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_winners_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The winners maintained by :func:`start_daily_winners_stream`."""
    return WinnersStore(spark, f"{store_dir}/winners").read()
