"""Continuous and incremental jobs survive a stop: nothing lost, nothing repeated."""

import os

import pytest
from pyspark.sql import functions as F

from contentlake.plans import trending as T
from contentlake.streaming import trending as ST
from tests.helpers import category_files, trending_rows
from tests.oracle import rows_of_spark, same_multiset


def line(ideas, video, day, views, folder, cc="US", cat="20"):
    # Made-up trending lines for the test.
    return {
        "ideas": ideas, "video_id": video, "title": f"t {video}", "publishedat": f"{day}T01:00:00Z", "channelid": "UC1",
        "channeltitle": "chan", "categoryid": cat, "trending_date": f"{day}T00:00:00Z", "view_count": views, "likes": "1",
        "dislikes": "0", "comment_count": "0", "source_file": f"landing/trending/{folder}/{cc}_video_trending_data_0.csv",
    }


FIRST = [line("1", "a", "2024-03-01", "10", "2024-03"), line("2", "b", "2024-03-01", "20", "2024-03"), line("3", "c", "2024-03-02", "5", "2024-03")]
# Second folder: a late line for March that beats the stored winner of 2024-03-01,
# a re-scrape of video b with more views, and a new April day.
SECOND = [line("4", "d", "2024-03-01", "30", "2024-04"), line("5", "b", "2024-03-01", "40", "2024-04"), line("6", "e", "2024-04-01", "7", "2024-04")]


def land(spark, rows, path):
    trending_rows(spark, rows).drop("line_id").coalesce(1).write.mode("overwrite").parquet(path)


def _same(a, b):
    ok, msg = same_multiset(rows_of_spark(a)[1], rows_of_spark(b)[1])
    assert ok, msg


def test_merge_resumes_after_a_stop(spark, scratch_dir):
    cats = category_files(spark, {"US": [(20, "Gaming")]})
    landed, store = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "store")
    land(spark, FIRST, f"{landed}/2024-03")
    ST.merge_landed_folders(spark, landed, cats, store)
    land(spark, SECOND, f"{landed}/2024-04")
    merged = ST.merge_landed_folders(spark, landed, cats, store)
    again = ST.merge_landed_folders(spark, landed, cats, store)
    batch = T.trending_clean(T.trending_ingest(trending_rows(spark, FIRST + SECOND), cats))
    cols = [c for c in T.ENRICHED_COLUMNS if c != "ideas"]
    _same(merged.select(cols), batch.select(cols))
    _same(again.select(cols), batch.select(cols))
    assert len(ST.CleanTrendingStore(spark, f"{store}/clean").store.inputs()) == 2


def test_winners_stream_updates_past_days_across_restarts(spark, scratch_dir):
    cats = category_files(spark, {"US": [(20, "Gaming")]})
    landed, store, cp = (os.path.join(scratch_dir, x) for x in ("landed", "store", "cp"))
    land(spark, FIRST, f"{landed}/2024-03")
    ST.start_daily_winners_stream(spark, f"{landed}/*", cats, store, cp).awaitTermination()
    first = {r["day_dt"].isoformat(): r["video_id"] for r in ST.daily_winners_table(spark, store).collect()}
    assert first == {"2024-03-01": "b", "2024-03-02": "c"}
    land(spark, SECOND, f"{landed}/2024-04")
    ST.start_daily_winners_stream(spark, f"{landed}/*", cats, store, cp).awaitTermination()
    ST.start_daily_winners_stream(spark, f"{landed}/*", cats, store, cp).awaitTermination()
    got = ST.daily_winners_table(spark, store)
    batch = T.daily_winners(T.daily_rank(T.trending_clean(T.trending_ingest(trending_rows(spark, FIRST + SECOND), cats)), cats))
    _same(got, batch)
    assert {r["day_dt"].isoformat(): (r["video_id"], r["view_count"]) for r in got.collect()} == {
        "2024-03-01": ("b", 40), "2024-03-02": ("c", 5), "2024-04-01": ("e", 7)
    }
    assert got.where(F.col("rk") != 1).count() == 0


def test_lines_without_a_trending_date_stay_across_folders(spark, scratch_dir):
    cats = category_files(spark, {"US": [(20, "Gaming")]})
    landed, store, cp = (os.path.join(scratch_dir, x) for x in ("landed", "store", "cp"))
    undated = [{**line(str(7 + i), f"u{i}", "2024-03-01", "9", f"2024-0{3 + i}"), "trending_date": None} for i in range(2)]
    land(spark, FIRST + undated[:1], f"{landed}/2024-03")
    land(spark, SECOND + undated[1:], f"{landed}/2024-04")
    merged = ST.merge_landed_folders(spark, landed, cats, f"{store}/merge")
    batch = T.trending_clean(T.trending_ingest(trending_rows(spark, FIRST + SECOND + undated), cats))
    cols = [c for c in T.ENRICHED_COLUMNS if c != "ideas"]
    _same(merged.select(cols), batch.select(cols))
    assert {r["video_id"] for r in merged.where("trending_date IS NULL").collect()} == {"u0", "u1"}
    ST.start_daily_winners_stream(spark, f"{landed}/*", cats, f"{store}/stream", cp, files_per_batch=1).awaitTermination()
    assert {r["video_id"] for r in ST.daily_winners_table(spark, f"{store}/stream").collect()} == {"b", "c", "e"}


def test_feed_stream_late_response_becomes_first(spark, scratch_dir):
    import datetime as dt
    import json

    from contentlake.streaming import news as SN

    schema = "response_id long, requested_at timestamp, category string, country string, language string, query string, body string"

    def resp(rid, hour, urls):
        # Made-up feed response for the test.
        body = json.dumps({"articles": [{"title": f"{rid}-{u}", "url": u, "source": {"name": "S"}} for u in urls]})
        return (rid, dt.datetime(2025, 5, 1, hour), "general", "us", "en", None, body)

    landed, store, cp = (os.path.join(scratch_dir, x) for x in ("landed", "store", "cp"))
    spark.createDataFrame([resp(2, 10, ["u1", "u2"])], schema).coalesce(1).write.parquet(f"{landed}/a")
    SN.start_feed_articles_stream(spark, f"{landed}/*", store, cp).awaitTermination()
    spark.createDataFrame([resp(1, 9, ["u1", ""]), resp(3, 11, ["u2"])], schema).coalesce(1).write.parquet(f"{landed}/b")
    SN.start_feed_articles_stream(spark, f"{landed}/*", store, cp).awaitTermination()
    SN.start_feed_articles_stream(spark, f"{landed}/*", store, cp).awaitTermination()
    got = {r["url"]: (r["response_id"], r["title"], r["n_responses"]) for r in SN.feed_articles_table(spark, store).collect()}
    assert got == {"u1": (1, "1-u1", 2), "u2": (2, "2-u2", 2)}


def test_fetch_merge_resumes(spark, scratch_dir):
    import datetime as dt

    from contentlake.plans import news as N
    from contentlake.streaming import news as SN

    schema = "fetch_id long, url string, fetched_at timestamp, status int, error string, html string"
    t = dt.datetime(2025, 5, 1)
    a = [(1, "u1", t, 200, None, "<p>one</p>"), (2, "u2", t, None, "boom", None)]
    b = [(3, "u1", t + dt.timedelta(days=1), 404, None, None), (4, "u2", t - dt.timedelta(days=1), 200, None, "<p>old</p>")]
    landed, store = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "store")
    spark.createDataFrame(a, schema).write.parquet(f"{landed}/01")
    SN.merge_fetch_batches(spark, landed, store)
    spark.createDataFrame(b, schema).write.parquet(f"{landed}/02")
    SN.merge_fetch_batches(spark, landed, store)
    got = SN.merge_fetch_batches(spark, landed, store)
    want = N.page_latest_fetch(spark.createDataFrame(a + b, schema))
    _same(got, want)
    assert {r["url"]: (r["content"], r["n_fetches"]) for r in got.collect()} == {"u1": ("Unavailable", 2), "u2": ("Error fetching: boom", 2)}


def test_fetches_landing_late_or_in_an_old_folder_count_once(spark, scratch_dir):
    import datetime as dt

    from contentlake.plans import news as N
    from contentlake.streaming import news as SN

    schema = "fetch_id long, url string, fetched_at timestamp, status int, error string, html string"
    rows = [(i, f"u{i % 2}", dt.datetime(2025, 5, i), 200, None, f"<p>{i}</p>") for i in range(1, 5)]
    landed, store = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "store")
    for row, folder in zip(rows, ["04", "03", "04", "05"]):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{landed}/{folder}")
        got = SN.merge_fetch_batches(spark, landed, store)
    _same(got, N.page_latest_fetch(spark.createDataFrame(rows, schema)))


def test_stop_before_publishing_and_new_file_in_a_merged_folder(spark, scratch_dir, monkeypatch):
    cats = category_files(spark, {"US": [(20, "Gaming")]})
    landed, store = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "store")
    land(spark, FIRST, f"{landed}/2024-03")
    before = ST.merge_landed_folders(spark, landed, cats, store).count()
    trending_rows(spark, SECOND).drop("line_id").coalesce(1).write.mode("append").parquet(f"{landed}/2024-03")
    with monkeypatch.context() as m:
        m.setattr(ST.MonthPartitionedStore, "_publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            ST.merge_landed_folders(spark, landed, cats, store)
    assert ST.CleanTrendingStore(spark, f"{store}/clean").read().count() == before
    merged = ST.merge_landed_folders(spark, landed, cats, store)
    cols = [c for c in T.ENRICHED_COLUMNS if c != "ideas"]
    _same(merged.select(cols), T.trending_clean(T.trending_ingest(trending_rows(spark, FIRST + SECOND), cats)).select(cols))


def test_month_without_winners_becomes_empty(spark, scratch_dir):
    import datetime as dt

    store = ST.WinnersStore(spark, os.path.join(scratch_dir, "winners")).store
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    row = {f.name: None for f in store.schema.fields}
    rows = spark.createDataFrame([row | {"month": m} for m in (march, april)], store.schema)
    store.replace_months(rows, [march, april])
    store.replace_months(rows.limit(0), [march])
    assert [r["month"] for r in store.read().collect()] == [april]


def test_deltas_are_merged_and_replayed_without_counting_twice(spark, scratch_dir):
    from pyspark.sql import types as St

    from contentlake.streaming.store import DeltaStore

    schema = St.StructType([St.StructField("url", St.StringType()), St.StructField("n", St.LongType())])
    combine = lambda rows: rows.groupBy("url").agg(F.sum("n").alias("n"))
    store = DeltaStore(spark, os.path.join(scratch_dir, "table"), schema, combine, fan_in=3)
    assert store.read().count() == 0 and store.inputs() == set()
    for batch in range(10):
        rows = spark.createDataFrame([("a", 1), (f"u{batch}", 2)], schema)
        store.write(rows, batch, [f"f{batch}"])
        store.write(rows, batch, [f"f{batch}"])
        if batch > 2:
            store.write(rows.withColumn("n", F.lit(99).cast("long")), 0)
    assert store.deltas() == [(0, 8), (9, 9)]
    assert {r["url"]: r["n"] for r in store.read().collect()} == {"a": 10} | {f"u{i}": 2 for i in range(10)}
    assert store.inputs() == {f"f{i}" for i in range(10)}


def test_stream_reads_responses_with_repeated_keys(spark, scratch_dir):
    import datetime as dt

    from contentlake.streaming import news as SN

    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    # A made-up response whose article names its title twice.
    body = '{"articles": [{"title": "old", "title": "new", "url": "u1"}]}'
    landed, store, cp = (os.path.join(scratch_dir, x) for x in ("landed", "store", "cp"))
    row = (1, dt.datetime(2025, 5, 1), "general", "us", "en", None, body)
    spark.createDataFrame([row], SN.FEED_SCHEMA).write.parquet(f"{landed}/a")
    SN.start_feed_articles_stream(spark, f"{landed}/*", store, cp).awaitTermination()
    assert [r["title"] for r in SN.feed_articles_table(spark, store).collect()] == ["new"]
