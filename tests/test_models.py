"""Model laws on a made-up corpus built from five disjoint vocabularies."""

import random

import pytest

from contentlake.plans import corpus as C
from contentlake.plans import models as M

GROUPS = 5


def planted_docs(spark, per_group=8, words_per_doc=60, seed=7):
    rnd = random.Random(seed)
    vocab = [[f"{'abcde'[g]}{w}word" for w in "fghijklmnopq"] for g in range(GROUPS)]
    rows = []
    for g in range(GROUPS):
        for d in range(per_group):
            rows.append((f"corpus/g{g}_{d:02d}.pdf", " ".join(rnd.choice(vocab[g]) for _ in range(words_per_doc)), g))
    df = spark.createDataFrame(rows, "path string, text string, grp int")
    return df.select("path", "text"), {r[0]: r[2] for r in rows}


@pytest.fixture(scope="module")
def lexicon(spark):
    return (
        spark.createDataFrame([("the",)], "word string"),
        spark.createDataFrame([("x",)], "lemma string"),
        spark.createDataFrame([("y", "x")], "form string, lemma string"),
    )


def test_kmeans_recovers_planted_groups(spark, lexicon):
    docs, truth = planted_docs(spark)
    fit = M.fit_kmeans(docs, lexicon[0])
    labels = {r["path"]: r["cluster"] for r in fit.labels.collect()}
    assert set(labels.values()) == set(range(GROUPS))
    for g in range(GROUPS):
        assert len({labels[p] for p, t in truth.items() if t == g}) == 1
    firsts = sorted(labels)
    seen = []
    for p in firsts:
        if labels[p] not in seen:
            seen.append(labels[p])
    assert seen == list(range(GROUPS))
    sizes = {r["cluster"]: r["n_docs"] for r in M.cluster_sizes(fit.labels).collect()}
    assert sum(sizes.values()) == len(truth)
    top = M.cluster_top_terms(fit.labels, C.tfidf_features(docs, lexicon[0])).collect()
    assert len(top) == GROUPS * 10
    for r in top:
        members = [p for p, c in labels.items() if c == r["cluster"]]
        assert r["term"][0] == "abcde"[truth[members[0]]]


def test_kmeans_converges_when_centres_move_by_rounding_only(spark, lexicon):
    docs, _ = planted_docs(spark, per_group=3)
    model = M.fit_kmeans(docs, lexicon[0], starts=1).model
    assert 1e-15 < model.getTol() < 1e-9


def test_kmeans_reads_vectors_in_few_partitions(spark, lexicon):
    docs, _ = planted_docs(spark, per_group=3)
    fit = M.fit_kmeans(docs.repartition(60, "path"), lexicon[0], starts=2)
    assert fit.features.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_lda_topics_come_from_single_vocabularies(spark, lexicon):
    docs, _ = planted_docs(spark, per_group=10, words_per_doc=80)
    out = M.lda_topics(docs, *lexicon, keep_n=100_000).collect()
    assert len(out) == GROUPS * 10
    by_topic = {}
    for r in out:
        by_topic.setdefault(r["topic"], []).append(r)
    covered = set()
    for rows in by_topic.values():
        rows.sort(key=lambda r: r["rank"])
        weights = [r["weight"] for r in rows]
        assert all(0 < w <= 1 for w in weights) and weights == sorted(weights, reverse=True) and sum(weights) <= 1 + 1e-9
        firsts = {r["token"][0] for r in rows}
        assert len(firsts) == 1
        covered |= firsts
    assert covered == set("abcde")


def test_topic_fit_reads_vectors_in_few_partitions(spark, lexicon):
    docs, _ = planted_docs(spark, per_group=3)
    fit = M.fit_lda(docs.repartition(60, "path"), *lexicon, passes=1, restarts=2)
    assert fit.features.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_document_topics_follow_planted_vocabularies(spark, lexicon, scratch_dir):
    docs, truth = planted_docs(spark)
    docs = docs.unionByName(spark.createDataFrame([("corpus/empty.pdf", "the")], "path string, text string"))
    fitted = M.document_topics(M.saved_topic_model(docs, *lexicon, scratch_dir)).collect()
    again = M.document_topics(M.saved_topic_model(docs, *lexicon, scratch_dir)).collect()
    mains = {r["path"]: r["topic"] for r in fitted if r["is_main"]}
    assert mains == {r["path"]: r["topic"] for r in again if r["is_main"]}
    assert mains.keys() == truth.keys()
    assert len({(truth[p], t) for p, t in mains.items()}) == len(set(mains.values())) == GROUPS
    for path in [*truth, "corpus/empty.pdf"]:
        weights = [r["weight"] for r in fitted if r["path"] == path]
        assert len(weights) == GROUPS and abs(sum(weights) - 1) < 1e-6
    assert {r["weight"] for r in fitted if r["path"] == "corpus/empty.pdf"} == {0.2}


def test_saved_topic_model_is_fitted_anew_for_other_settings(spark, lexicon, scratch_dir):
    docs, _ = planted_docs(spark)
    for k in (2, 3, 2):
        assert M.saved_topic_model(docs, *lexicon, scratch_dir, k=k, passes=2, restarts=1).model.vocabSize() > 0
        assert M.saved_topic_model(docs, *lexicon, scratch_dir, k=k, passes=2, restarts=1).model.topicsMatrix().numCols == k
