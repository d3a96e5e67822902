"""Incremental news jobs: distinct articles by URL from a stream of feed responses,
and the latest fetch per URL merged from batches of page fetches.

Both keep URL-keyed state as a :class:`DeltaStore`: a batch writes only the URLs that it
holds, and a batch replayed after a restart neither loses nor double-counts anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contentlake.plans import news as N
from contentlake.session import accept_repeated_keys
from contentlake.streaming.store import DeltaStore, list_dirs, list_files

FEED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
ARTICLES_BY_URL_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("n_responses", T.LongType()),
    ]
)
LATEST_FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("n_fetches", T.LongType()),
    ]
)


def _first_by_url(rows: DataFrame) -> DataFrame:
    """Combine per-URL partial states: earliest occurrence wins, counts add up."""
    first = F.min(F.struct("first_seen_at", "response_id", "ordinal", "title", "source", "description"))
    return rows.groupBy("url").agg(first.alias("f"), F.sum("n_responses").alias("n_responses")).select(
        "url", "f.response_id", "f.ordinal", "f.first_seen_at", "f.title", "f.source", "f.description",
        F.col("n_responses").cast("bigint"),
    )


def articles_by_url(articles: DataFrame) -> DataFrame:
    """Distinct non-empty URLs of feed articles with their first occurrence (by
    requested_at, response_id, ordinal) and the number of articles carrying them.

    A partial aggregate: a URL repeated across many responses costs one row per task.
    """
    rows = articles.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        "url", "response_id", "ordinal", F.col("requested_at").alias("first_seen_at"), "title", "source", "description",
        F.lit(1).cast("bigint").alias("n_responses"),
    )
    return _first_by_url(rows)


def start_feed_articles_stream(
    spark: SparkSession,
    landed_glob: str,
    store_dir: str,
    checkpoint_location: str,
    files_per_batch: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain distinct articles by URL as feed responses (Parquet) land.

    Late responses with an earlier requested_at still become the first occurrence,
    because combining batches keeps the minimum over all of them.
    """
    accept_repeated_keys(spark)
    store = DeltaStore(spark, store_dir, ARTICLES_BY_URL_SCHEMA, _first_by_url)
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landed_glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write(articles_by_url(N.feed_articles(batch)), batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_articles_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return DeltaStore(spark, store_dir, ARTICLES_BY_URL_SCHEMA, _first_by_url).read()


def _latest_by_url(rows: DataFrame) -> DataFrame:
    """Combine per-URL partial states: the latest fetch wins, counts add up."""
    latest = F.max(F.struct("fetched_at", "fetch_id", "status", "content", "author", "published_date"))
    return rows.groupBy("url").agg(latest.alias("l"), F.sum("n_fetches").alias("n_fetches")).select(
        "url", "l.fetch_id", "l.fetched_at", "l.status", "l.content", "l.author", "l.published_date",
        F.col("n_fetches").cast("bigint"),
    )


def merge_fetch_batches(spark: SparkSession, landed_root: str, store_dir: str) -> DataFrame:
    """Merge files of page fetches (``<landed_root>/<folder>/<file>``) into the
    latest-fetch-per-URL table; only each batch's latest fetch per URL is parsed.

    Every folder with new files is a batch. The files behind a batch are recorded with it,
    so folders and files may land in any order, and a restart repeats no fetch.
    """
    store = DeltaStore(spark, f"{store_dir}/table", LATEST_FETCH_SCHEMA, _latest_by_url)
    done, n = store.inputs(), max((last for _, last in store.deltas()), default=-1)
    for folder in list_dirs(spark, landed_root):
        new = [f"{folder}/{name}" for name in list_files(spark, f"{landed_root}/{folder}") if f"{folder}/{name}" not in done]
        if new:
            n += 1
            batch = N.page_latest_fetch(spark.read.parquet(*[f"{landed_root}/{f}" for f in new]))
            store.write(batch.select(*LATEST_FETCH_SCHEMA.fieldNames()), n, new)
    return store.read()
