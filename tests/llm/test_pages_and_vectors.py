"""URL verdicts, page texts and nearest neighbours on small made-up rows."""

import time

import numpy as np
import pytest

from contentlake.llm import html_text, neighbours, url_filter
from contentlake.llm.url_filter import UrlRule


def test_rules_and_learned_templates(spark):
    rules = [UrlRule("a.org", "/good/", "allow"), UrlRule("a.org", "/bad/1", "block"), UrlRule("b.org", "/", "block")]
    known = [f"http://a.org/good/{i}" for i in range(40)] + [f"https://X.A.org/bad/1{i}?q=/good/" for i in range(40)]
    urls = known + ["http://x.a.org/bad/2", "http://nota.org/good/1", "HTTP://B.org#/x", None, "", "no url", "http://c.org"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, verdict string")
    got = [r.asDict() for r in url_filter.judge_urls(pages, rules).collect()]
    assert len(got) == len(urls) + 1
    found = {urls[r["page_id"]]: r for r in got}
    view = lambda u: tuple(found[u][k] for k in ("host", "path", "rule", "verdict"))
    assert view(known[0]) == ("a.org", "/good/0", "a.org/good/", "allow")
    assert view(known[40]) == ("x.a.org", "/bad/10", "a.org/bad/1", "block")
    assert view("http://x.a.org/bad/2") == ("x.a.org", "/bad/2", None, "block")
    assert view("http://nota.org/good/1")[2:] == (None, "allow")
    assert view("HTTP://B.org#/x") == ("b.org", "", None, "allow")
    assert all(view(u) == ("", "", None, "allow") for u in (None, "", "no url"))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_branches_below_the_third_segment_are_told_apart(spark):
    rules = [UrlRule("a.org", "/x/y/z/bad/s/1", "block"), UrlRule("a.org", "/x/y/z/good/s/1", "allow")]
    urls = [f"http://a.org/x/y/z/{kind}/s/{i}" for kind in ("bad", "good") for i in [*range(100, 130), 2]] + ["http://a.org/x"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {urls[r["page_id"]]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert found["http://a.org/x/y/z/bad/s/2"]["verdict"] == "block" and found["http://a.org/x/y/z/good/s/2"]["verdict"] == "allow"
    assert found["http://a.org/x/y/z/bad/s/2"]["template"] == "/*/*/*/bad/*/*"


def test_very_deep_paths_take_few_steps(spark):
    levels = url_filter.tree_levels(500)
    assert len(levels) == 16 and [i for start, width in levels for i in range(start, start + width)][:500] == list(range(500))
    assert url_filter.tree_levels(3) == [(0, 1), (1, 1), (2, 1)] and url_filter.tree_levels(0) == []
    trap = "/".join("abc"[i % 3] for i in range(500))
    rules = [UrlRule("a.org", f"/{trap}/bad/1", "block"), UrlRule("a.org", f"/{trap}/good/1", "allow")]
    urls = [f"http://a.org/{trap}/{kind}/{i}" for kind in ("bad", "good") for i in [*range(100, 130), 2]] + [f"http://a.org/{trap[:n]}" for n in (1, 17, 19, 401)]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules).collect()}
    assert len(found) == len(urls) and (found[30], found[61]) == ("block", "allow")


def test_page_layout():
    page = html_text.page_text
    assert page("<title>t</title><p>one<p>two &amp; <b>bold</b><div hidden>x</div><span style='display: none'>y</span>") == "one\n\ntwo & bold"
    assert page("<ul><li>a<li>b</ul><ol start=3><li>c<li>d</ol>") == "- a\n- b\n\n3. c\n4. d"
    assert page("<table><tr><th>name<th>n<tr><td>long name<td>1</table>") == "name       n\nlong name  1"
    assert page("a<br>b<script>var x = '</p>'</script><pre>  x\n    y</pre>") == "a\nb\n\n  x\n    y"
    assert page(None) == page("") == page("<p> </p>") == ""
    assert page("<div>" * 5000 + "deep") == "deep"


def test_text_stays_where_tags_are_omitted():
    page = html_text.page_text
    assert page("<head><title>t</title><h1>one</h1><span>two</span>") == "one\n\ntwo"
    assert page("<head><meta charset=x>\n<title>t <b>u</b></title> one <p>two") == "one\n\ntwo"
    assert page("<head><noscript><img alt=x></noscript><style>a</style></head>one") == "one"
    assert page("<table><td>a<td>b<tr><td>c<td>d</table>") == page("<table><tbody><th>a<th>b<tr><td>c<td>d</table>") == "a  b\nc  d"
    assert page("<p aria-hidden='true'>seen") == "seen"


def test_malformed_markup_keeps_the_text():
    page = html_text.page_text
    assert page("<p>a<![foo[x]]>b<p>c") == "ab\n\nc"
    assert page("<p>a<![endif]-->b<!DOCTYPE [ <p>c").startswith("a")
    assert page(f"<ol start={'9' * 5000}><li>a</ol>") == "1. a"
    assert page("<table><tr><td>left<td>right<td><table><tr><td>in<td>ner</table></table>") == "left  right\n\nin  ner"
    assert page("<table>loose<tr><td>a<td>b</table>") == page("<table><tr><span>loose</span><td>a<td>b</table>") == "loose\n\na  b"
    assert page("<select><option>one<option selected>two<option>three</select>") == "two"
    assert page("<p>a<!-- <p>b > c") == page("<p>a<i x='") == "a"
    assert page("<select><optgroup><option>one<option>two</select> x") == "one x"


def test_spanning_cells_keep_columns_aligned():
    page = html_text.page_text
    assert page("<table><tr><td colspan=2>ab<td>c<tr><td>long<td>d<td>e</table>") == "ab       c\nlong  d  e"
    assert page("<table><tr><td rowspan=2>ab<td>c<tr><td>e<tr><td>f<td>g</table>") == "ab  c\n    e\nf   g"
    assert page("<table><tr><td colspan=0>a<td colspan=99999999999999999999>b<td rowspan=x>c</table>") == "a  b  c"


@pytest.mark.parametrize("part", ["<b>", "<b>x</i>", "<li>x", "<table><td>", "x ", "<p>word <i>x</i> ", "<tr><td>x", "<table>x", "<!-- ", "<![", "<a ", "</", "<?", "&amp"])
def test_time_grows_with_the_page(part):
    began = time.perf_counter()
    html_text.page_text("<div>" + part * (2_800_000 // len(part) // 8))
    assert time.perf_counter() - began < 5


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, "x")], "page_id long, html string, text string")
    assert sorted(tuple(r) for r in html_text.extract_text(pages).collect()) == [(1, "a"), (1, "a"), (2, "")]


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 24))
    vectors[10:14] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [None] + [1.0] * 23), (1003, [float("nan")] * 24), (1004, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 9 = 0"), k=5, block_rows=200).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in got.groupby("query_id"):
        cosine = unit @ unit[query]
        cosine[query] = -2
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own["score"], cosine[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(900), -cosine))[:5]))
    assert got["query_id"].nunique() == 100 and hits >= 0.9 * 500
    assert got[got["query_id"] == 9].sort_values("rank")["vec_id"].tolist()[:4] == [10, 11, 12, 13]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_more_blocks_bring_no_more_candidates(spark, monkeypatch):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).standard_normal((600, 16)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    counts, save = [], neighbours.Workspace.save

    def counted(work, df, name):
        saved = save(work, df, name)
        counts.extend([saved.count()] if name == "near" else [])
        return saved

    monkeypatch.setattr(neighbours.Workspace, "save", counted)
    found = [neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), block_rows=n).orderBy("query_id", "rank").collect() for n in (1000, 60)]
    assert found[0] == found[1] and counts[0] == counts[1] >= 60
