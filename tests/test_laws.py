"""Laws of the approximate and fitted queries, checked by brute force on the tables."""

import math
import os

from pyspark.sql import functions as F

from contentlake.plans import corpus as C
from contentlake.plans import models as M
from contentlake.queries import corpus as CQ
from contentlake.queries import news as NQ
from contentlake.queries import trending as TQ


def test_view_percentiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = TQ.trending_clean(spark, folder).where(F.col("view_count").isNotNull())
    values = {}
    for r in clean.select("country", "view_count").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["country"]: r for r in TQ.views_percentiles_approx(spark, folder).collect()}
    assert set(got) == set(values)
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, col in [(0.5, "p50_views"), (0.9, "p90_views"), (0.99, "p99_views")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[country][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_word_cloud_weights(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for cloud in (CQ.corpus_word_cloud(spark, folder), NQ.news_word_cloud(spark, folder)):
        rows = cloud.collect()
        assert 0 < len(rows) <= 200
        assert [r["rk"] for r in rows] == sorted(r["rk"] for r in rows)
        weights = [r["weight"] for r in sorted(rows, key=lambda r: r["rk"])]
        assert weights[0] == 1.0 and all(0 < w <= 1 for w in weights)
        assert weights == sorted(weights, reverse=True)
        assert {r["kind"] for r in rows} <= {"word", "pair"}
        assert len({(r["term"], r["kind"]) for r in rows}) == len(rows)


def test_kmeans_assignments_are_optimal(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = CQ.corpus_extract(spark, folder)
    stops = spark.read.parquet(os.path.join(folder, "stop_words.parquet"))
    labels = {r["path"]: r["cluster"] for r in M.kmeans_clusters(docs, stops).collect()}
    assert set(labels.values()) <= set(range(5))
    weights = {}
    for r in C.tfidf_features(docs, stops).collect():
        weights.setdefault(r["path"], {})[r["term"]] = r["weight"]
    members = {}
    for p, c in labels.items():
        members.setdefault(c, []).append(p)
    means = {}
    for c, ps in members.items():
        acc = {}
        for p in ps:
            for t, w in weights.get(p, {}).items():
                acc[t] = acc.get(t, 0.0) + w / len(ps)
        means[c] = acc

    def dist(p, c):
        v, m = weights.get(p, {}), means[c]
        return sum((v.get(t, 0.0) - m.get(t, 0.0)) ** 2 for t in set(v) | set(m))

    for p, c in labels.items():
        own = dist(p, c)
        assert all(own <= dist(p, o) + 1e-9 for o in means)
    firsts = []
    for p in sorted(labels):
        if labels[p] not in firsts:
            firsts.append(labels[p])
    assert firsts == list(range(len(firsts)))
