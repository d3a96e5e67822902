"""Landing audit, news refresh and the trending job's report on hand-written rows."""

import os

from contentlake.jobs.news import refresh_articles
from contentlake.jobs.trending import audit_landing, run_trending_job
from contentlake.plans import trending_reach as R
from tests.helpers import category_files, trending_rows


def line(video, day, **fields):
    base = {
        "video_id": video, "title": "t", "publishedat": "2024-01-01T00:00:00Z", "channelid": "c", "channeltitle": "c",
        "categoryid": "20", "trending_date": day, "view_count": "1", "likes": "1", "dislikes": "1", "comment_count": "1",
        "source_file": "landing/trending/2024-02/US_video_trending_data_000.csv",
    }
    return base | fields


def test_audit_counts_and_quarantines_lines(spark, scratch_dir):
    rows = trending_rows(spark, [
        line("a", "2024-02-01"), line("a", "2024-02-01"),
        line("b", "2024-01-31"),
        line("d", "2024-02-30", categoryid="x"),
        line(' "#name?" ', "2024-02-02", likes=None, view_count="many"),
        line("e", "2024-01-01", source_file="DE_video_trending_data.csv"),
    ]).drop("line_id")
    audit = {r["country"]: r.asDict() for r in audit_landing(spark, rows, scratch_dir).collect()}
    assert audit["US"] == {
        "source_file": "landing/trending/2024-02/US_video_trending_data_000.csv", "country": "US", "n_lines": 5, "n_repeats": 1,
        "n_fatal": 1, "n_late": 1, "n_bad_ids": 1, "n_bad_counts": 1, "loadable": False,
    }
    assert audit["DE"]["loadable"] and audit["DE"]["n_late"] == 0
    held = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).collect()
    assert [(r["video_id"], r["offending"]) for r in held] == [("d", ["trending_date", "categoryid"])]


def test_report_is_one_row_even_without_landed_files(spark, scratch_dir):
    run_trending_job(spark, trending_rows(spark, []), category_files(spark, {}), scratch_dir)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, "report")).collect()]
    assert rows == [(0, 0, "FAIL", 2_597_494, 0)]


def test_runs_break_at_a_missing_day_only(spark):
    days = [("2023-12-31", 5), ("2024-01-01", None), ("2024-01-03", 9), ("2024-01-04", 4)]
    rows = [("v", "US", d, n) for d, n in days] + [(None, "US", "2024-01-01", 1)]
    clean = spark.createDataFrame(rows, "video_id string, country string, d string, view_count long").selectExpr("*", "date(d) AS trending_date")
    got = sorted((r["run_no"], str(r["first_day"]), r["n_days"], r["views_gained"]) for r in R.video_trending_runs(clean).collect())
    assert got == [(1, "2023-12-31", 2, None), (2, "2024-01-03", 2, -5)]


def test_refresh_keeps_the_first_article_of_each_url(spark, scratch_dir):
    # Made-up feed bodies and pages for the test.
    body = '{"articles": [{"title": "%s", "url": "http://a"}, {"title": " \\"x\\",\\n y ", "url": ""}, {"title": "z", "url": null}]}'
    responses = spark.createDataFrame(
        [(2, "2024-01-02", body % "late"), (1, "2024-01-01", body % "early")], "response_id long, at string, body string"
    ).selectExpr("response_id", "timestamp(at) AS requested_at", "'general' AS category", "'us' AS country", "'en' AS language", "body")
    fetches = spark.createDataFrame([], "fetch_id long, url string, fetched_at timestamp, status int, error string, html string")
    articles = {r["url"]: r for r in refresh_articles(spark, responses, fetches, scratch_dir).collect()}
    assert {u: (r["response_id"], r["ordinal"], r["title"]) for u, r in articles.items()} == {
        "http://a": (1, 0, "early"), "Unknown": (1, 1, ' "x",\n y '),
    }
    back = spark.read.options(header=True, multiLine=True, escape='"').csv(os.path.join(scratch_dir, "articles_csv"))
    assert {r["title"] for r in back.collect()} == {"early", ' "x",\n y '}
