"""Trending semantics on hand-written rows: lookups, cleaning, ranking and reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contentlake.plans import trending as T
from tests.helpers import category_files, trending_rows

# Made-up rows for the test: ideas, country, video, category, day, views, likes.
ROWS = [
    ("01", "US", "a", "20", "2024-04-01", "100", "29"),
    ("02", "US", "a", "20", "2024-04-01", "90", "9"),
    ("03", "US", "b", "26", "2024-04-01", "100", "5"),
    ("04", "US", "m", "10", "2024-04-01", "999", "1"),
    ("05", "US", "b", "26", "2024-04-02", "300", "200"),
    ("06", "US", "#name?", "20", "2024-04-02", "500", "1"),
    ("07", "US", "c", "20", "2024-04-02", None, "1"),
    ("08", "DE", "d", "29", "2024-04-01", "0", "0"),
    ("09", "DE", "e", "3", "2024-03-31", "100", "29"),
    ("10", "DE", None, "20", "2024-04-02", "7", "1"),
    ("11", "DE", "f", None, "2024-04-02", "50", "1"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        {
            "ideas": i, "video_id": v, "title": f"title {i}", "publishedat": f"{d}T08:00:00Z",
            "channelid": "UC1", "channeltitle": "chan", "categoryid": c, "trending_date": f"{d}T00:00:00Z",
            "view_count": views, "likes": likes, "dislikes": "0", "comment_count": "0",
            "source_file": f"landing/trending/2024-04/{cc}_video_trending_data_000.csv",
        }
        for i, cc, v, c, d, views, likes in ROWS
    ]
    cats = category_files(
        spark,
        {"US": [(20, "Gaming"), (20, "Gaming Live"), (26, "Howto & Style"), (10, "Music")], "DE": [(20, "Gaming")]},
    )
    return trending_rows(spark, rows), cats


def _ids(df, col="ideas"):
    return sorted(r[col] for r in df.collect())


def test_lookup_keeps_rows_and_takes_smallest_title(tables):
    rows, cats = tables
    enriched = T.trending_ingest(rows, cats)
    assert enriched.count() == 11
    titles = {r["ideas"]: r["category_title"] for r in enriched.collect()}
    assert titles["01"] == "Gaming"
    assert titles["08"] is None


def test_missing_category_ids_sort_as_text(tables):
    rows, cats = tables
    assert T.missing_category_ids(T.trending_ingest(rows, cats)).first()[0] == "29,3"


def test_clean_deletes_mangled_ids_and_keeps_best_duplicate(tables):
    rows, cats = tables
    clean = T.trending_clean(T.trending_ingest(rows, cats))
    assert _ids(clean) == ["01", "03", "04", "05", "07", "08", "09", "10", "11"]
    losers = T.duplicate_losers(T.trending_ingest(rows, cats))
    assert _ids(losers) == ["02"]


def test_clean_is_idempotent(tables):
    rows, cats = tables
    once = T.trending_clean(T.trending_ingest(rows, cats))
    twice = T.trending_clean(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_monthly_top_video_truncates_exactly(tables):
    rows, cats = tables
    out = {(r["country"], r["year_month"]): (r["video_id"], r["likes_ratio"]) for r in T.monthly_top_video(T.trending_clean(T.trending_ingest(rows, cats))).collect()}
    assert out[("DE", dt.date(2024, 3, 1))] == ("e", 29.0)
    assert out[("DE", dt.date(2024, 4, 1))] == ("f", 2.0)
    assert out[("US", dt.date(2024, 4, 1))] == ("m", 0.1)


@pytest.fixture(scope="module")
def winners(tables):
    rows, cats = tables
    ranked = T.daily_rank(T.trending_clean(T.trending_ingest(rows, cats)), cats)
    return T.daily_winners(ranked)


def test_daily_winners_exclude_music_and_unknown_category(winners):
    got = sorted((r["country"], r["day_dt"].isoformat(), r["video_id"]) for r in winners.collect())
    assert got == [
        ("DE", "2024-03-31", "e"),
        ("DE", "2024-04-01", "d"),
        ("DE", "2024-04-02", None),
        ("US", "2024-04-01", "a"),
        ("US", "2024-04-02", "b"),
    ]


def test_global_pick_and_portability(winners):
    pick = T.global_pick(winners).first()
    assert (pick["category"], pick["days_won"]) == ("Gaming", 2)
    share = {r["country"]: r["pct_days_global_pick_wins"] for r in T.pick_portability(winners).collect()}
    assert share == {"US": 50.0, "DE": 33.33}


def test_country_best_settles_ties_by_title_text(winners):
    best = {r["country"]: (r["best_category"], r["days_won"]) for r in T.country_best(winners).collect()}
    assert best == {"US": ("Gaming", 1), "DE": ("29", 1)}


def test_malformed_category_id_fails_the_load(spark):
    rows = trending_rows(
        spark,
        [{"video_id": "x", "categoryid": "abc", "publishedat": "2024-01-01T00:00:00Z", "trending_date": "2024-01-02T00:00:00Z",
          "source_file": "landing/trending/2024-01/US_video_trending_data_0.csv"}],
    )
    cats = category_files(spark, {"US": [(20, "Gaming")]})
    with pytest.raises(Exception):
        T.trending_ingest(rows, cats).collect()


def test_lenient_metrics_and_files_by_name(spark):
    base = {"video_id": "x", "categoryid": "20", "publishedat": "2024-01-01T00:00:00Z", "trending_date": "2024-01-02T00:00:00Z"}
    rows = trending_rows(
        spark,
        [
            dict(base, view_count="12.5", likes="abc", dislikes="1,204", comment_count=" ", source_file="landing/trending/2024-01/US_video_trending_data_1.csv"),
            dict(base, view_count="7", source_file="landing/trending/2024-01/notes.csv"),
        ],
    )
    out = T.trending_ingest(rows, category_files(spark, {"US": [(20, "Gaming")]})).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["view_count"], r["likes"], r["dislikes"], r["comment_count"], r["country"]) == (13, None, None, None, "US")


def test_category_items_from_both_document_shapes(spark):
    # Made-up category documents: wrapped items, a bare array, an item without id,
    # a numeric id, an empty file and a stray backup file.
    rows = [
        ("landing/category/US_category_id.json", '{"items": [{"id": "20", "snippet": {"title": "Gaming"}}, {"snippet": {"title": "no id"}}]}'),
        ("landing/category/JP_category_id.json", '[{"id": 26, "snippet": {"title": "Howto"}}, {"id": null}]'),
        ("landing/category/FR_category_id.json", ""),
        ("landing/category/old_category_id.json.bak", '{"items": [{"id": "99"}]}'),
    ]
    cats = spark.createDataFrame(rows, "source_file string, body string")
    got = sorted(tuple(r) for r in T.category_items(cats).collect())
    assert got == [("JP", 26, "Howto"), ("US", 20, "Gaming")]


@pytest.mark.parametrize("partitions", ["3", "16"])
def test_full_ranking_of_a_hot_day_equals_the_plain_window(spark, partitions):
    # Made-up rows: one country-day holds nearly all, with ties and missing counts.
    views = F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.pow(F.col("id") % 5000, 2).cast("long") - 5)
    clean = spark.range(50_000).select(
        F.when(F.col("id") % 50 == 0, "DE").otherwise("US").alias("country"), F.lit(20).cast("long").alias("categoryid"), F.lit("Gaming").alias("category_title"),
        F.to_date(F.lit("2024-03-01")).alias("trending_date"), F.to_date(F.lit("2024-02-01")).alias("publishedat"), F.format_string("v%06d", "id").alias("video_id"),
        F.lit("t").alias("title"), F.lit("c").alias("channeltitle"), views.alias("view_count"), F.lit(1).cast("long").alias("likes"), F.lit(1).cast("long").alias("comment_count"),
    )
    files = category_files(spark, {"US": [(20, "Gaming")]})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        plain, spread = (T.daily_rank(clean, files, spread=s).toPandas().sort_values(["country", "rk"]).reset_index(drop=True) for s in (False, True))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(spread) == 50_000 and spread.equals(plain)


def test_dominant_category_counts_a_video_once_per_country(spark):
    rows = [
        ("US", "a", "Gaming"), ("US", "a", "Music"), ("US", "a", "Gaming"), ("US", "b", "Music"), ("US", "c", None), ("US", None, "Sports"),
        ("DE", None, "Music"), (None, "a", "Music"), ("FR", "d", None), ("FR", "d", "Film"),
    ]
    clean = spark.createDataFrame(rows, "country string, video_id string, category_title string").withColumn("trending_date", F.lit("2021-05-01").cast("date"))
    got = {r["country"]: tuple(r)[1:4] for r in T.dominant_category(clean).collect()}
    assert got == {"US": ("Music", 2, 3), "DE": ("Music", 0, 0), "FR": ("Film", 1, 1)}
