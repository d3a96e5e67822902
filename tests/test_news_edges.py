"""News operators on small hand-made feeds, pages and exports."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from contentlake.operators import html
from contentlake.plans import news as N
from contentlake.session import accept_repeated_keys

FETCH_SCHEMA = "fetch_id long, url string, fetched_at timestamp, status int, error string, html string"


def fetches(spark, rows):
    t0 = dt.datetime(2025, 5, 1, 12, 0)
    data = [(i, u, t0 + dt.timedelta(minutes=m), s, e, h) for i, (u, m, s, e, h) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, FETCH_SCHEMA)


def meta(spark, html, status=200, error=None):
    return N.page_metadata(fetches(spark, [("u", 0, status, error, html)])).first()


def test_lead_paragraphs(spark):
    seven = "".join(f"<p>p{i}</p>" for i in range(7))
    assert meta(spark, f"<html><body>{seven}</body></html>")["content"] == "p0 p1 p2 p3 p4"
    assert meta(spark, "<html><body><div>none</div></body></html>")["content"] == "No content found"
    assert meta(spark, "<div><p>a<p>b</p></div>")["content"] == "a b"
    page = '<script>var s = "</p>";</script><!-- <p>draft</p> --><p> x &amp; <b>y</b> </p><style>p{}</style>'
    assert meta(spark, page)["content"] == "x & y"
    assert meta(spark, None)["content"] == "No content found"


def test_author_and_date_rules(spark):
    both = '<meta name="author" content=" Ann "><span class="byline author">Bob</span>'
    assert meta(spark, both)["author"] == "Ann"
    no_content = '<meta name="author"><span class="author">Bob</span>'
    assert meta(spark, no_content)["author"] == ""
    assert meta(spark, '<span class="author"> Bob <i>Ray</i></span>')["author"] == "Bob Ray"
    assert meta(spark, "<p>x</p>")["author"] == "Unknown"
    assert meta(spark, '<time datetime="2025-05-01">Yesterday</time>')["published_date"] == "Yesterday"
    assert meta(spark, '<meta property="article:published_time" content="2025-05-01T10:00:00Z"><time>x</time>')["published_date"] == "2025-05-01T10:00:00Z"


def test_fetch_fallbacks(spark):
    r = meta(spark, "<p>x</p>", status=404)
    assert (r["content"], r["author"], r["published_date"]) == ("Unavailable", "Unknown", "Unknown")
    r = meta(spark, None, status=None, error="boom")
    assert (r["content"], r["author"], r["published_date"]) == ("Error fetching: boom", "Unknown", "Unknown")


def feeds(spark, bodies):
    t0 = dt.datetime(2025, 5, 1)
    rows = [(i, t0 + dt.timedelta(hours=i), "general", "us", "en", None, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, "response_id long, requested_at timestamp, category string, country string, language string, query string, body string")


def test_feed_defaults_for_absent_and_null_keys(spark):
    # Made-up feed responses: absent keys, null keys, an error body and bad JSON.
    body = {"articles": [{"url": "u1", "source": {"name": "S"}}, {"title": None, "url": None, "source": None, "description": None}, {"source": {"name": None}}]}
    art = N.feed_articles(feeds(spark, [json.dumps(body), '{"status": "error"}', "not json", '{"articles": []}'])).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["title"], r["url"], r["source"], r["description"]) for r in art] == [
        (0, "No Title", "u1", "S", "No description available"),
        (1, None, None, "Unknown", None),
        (2, "No Title", "", None, "No description available"),
    ]


def test_enrich_uses_latest_page_and_marks_unfetched(spark):
    body = {"articles": [{"title": "A", "url": "u1"}, {"title": "B", "url": ""}, {"title": "C", "url": "u2"}]}
    art = N.feed_articles(feeds(spark, [json.dumps(body)]))
    pages = fetches(spark, [("u1", 0, 200, None, '<meta name="author" content="old"><p>old</p>'), ("u1", 5, 200, None, '<meta name="author" content="new"><p>new</p>'), ("", 0, 200, None, "<p>blank</p>")])
    got = {r["title"]: (r["author"], r["content"]) for r in N.enrich_articles(art, pages).collect()}
    assert got == {"A": ("new", "new"), "B": ("Unknown", "Error fetching: not fetched"), "C": ("Unknown", "Error fetching: not fetched")}
    summary = N.article_summaries(N.enrich_articles(art, pages)).orderBy("ordinal").first()["summary"]
    assert summary == "A by new on Unknown"


def exports(spark, rows):
    cols = ["export_file", "line_no", "title", "url", "source", "author", "published_date", "description", "content"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in cols))


def test_clean_articles_collapses_missing_urls_and_parses_dates(spark):
    rows = [
        ("e1.csv", 2, "T2", None, "S", "a", "2025-05-01T23:30:00-05:00", "d", "c"),
        ("e1.csv", 1, "T1", "NA", "S", "a", "May 1, 2025", "d", "c"),
        ("e2.csv", 1, "T3", "u", "N/A", None, "words", "", "c"),
        ("e0.csv", 9, "T0", "u", "S", "a", "2025-05-01", "d", "c"),
    ]
    got = {r["url"]: (r["title"], r["source"], r["published_date"]) for r in N.clean_articles(exports(spark, rows)).collect()}
    assert got == {"Unknown": ("T1", "S", dt.datetime(2025, 5, 1)), "u": ("T0", "S", dt.datetime(2025, 5, 1))}
    per_day = N.articles_per_day(N.clean_articles(exports(spark, rows[:1]))).collect()
    assert [(r["day"], r["n_articles"]) for r in per_day] == [(dt.date(2025, 5, 2), 1)]


def test_weekday_matrix_keeps_all_weekdays(spark):
    rows = [("e.csv", 1, "T", "u1", "S", "a", "2025-05-05T10:00:00Z", "d", "c")]
    out = N.weekday_source_matrix(N.clean_articles(exports(spark, rows))).collect()
    got = {r["day_of_week"]: r["n_articles"] for r in out}
    assert len(out) == 7 and got["Monday"] == 1 and all(got[d] is None for d in N.WEEKDAYS[1:])


def test_select_articles_by_search_text_or_feed(spark):
    body = {"articles": [{"title": "Big Haul", "url": "u1", "description": "x"}, {"title": "Other", "url": "u2", "description": "about hauls"}, {"title": "None", "url": "u3"}]}
    rows = [(1, dt.datetime(2025, 5, 1), "general", "us", "en", None, json.dumps(body)), (2, dt.datetime(2025, 5, 2), "sports", "gb", "en", None, json.dumps(body)), (3, dt.datetime(2025, 5, 3), "general", "us", "fr", None, json.dumps(body))]
    art = N.feed_articles(spark.createDataFrame(rows, "response_id long, requested_at timestamp, category string, country string, language string, query string, body string"))
    hits = sorted((r["response_id"], r["url"]) for r in N.select_articles(art, query="  HAUL ").collect())
    assert hits == [(1, "u1"), (1, "u2"), (2, "u1"), (2, "u2")]
    feed = sorted((r["response_id"], r["url"]) for r in N.select_articles(art, category="general", country="us", query=" ").collect())
    assert feed == [(1, "u1"), (1, "u2"), (1, "u3")]


def test_repeated_json_keys_keep_the_articles(spark):
    accept_repeated_keys(spark)
    body = '{"status": "ok", "status": "ok", "articles": [{"title": "a", "title": "b", "url": "u"}]}'
    assert [r["title"] for r in N.feed_articles(feeds(spark, [body])).collect()] == ["b"]


def test_page_parser_gets_pages_in_small_batches(spark, monkeypatch):
    def batch_sizes(max_paragraphs):
        @F.pandas_udf(html.PAGE_METADATA_TYPE)
        def parse(pages: pd.Series) -> pd.DataFrame:
            size = str(pages.str.len().sum())
            return pd.DataFrame({"content": [size] * len(pages), "author": "", "published_date": ""})

        return parse

    monkeypatch.setattr(html, "page_metadata_udf", batch_sizes)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    fetches = spark.range(3000, numPartitions=1).selectExpr(
        "id AS fetch_id", "string(id) AS url", "timestamp_seconds(id) AS fetched_at", "200 AS status", "string(NULL) AS error", "repeat('x', 10000) AS html"
    )
    sizes = [int(r["content"]) for r in N.page_metadata(fetches).select("content").collect()]
    assert len(sizes) == 3000 and max(sizes) < 10_000_000
