"""Corpus operators on small hand-made documents."""

import math

import pytest
from pyspark.sql import functions as F

from contentlake.operators.stats import box_summary, gaussian_kde, histogram
from contentlake.plans import corpus as C


def docs(spark, texts):
    return spark.createDataFrame([(f"corpus/d{i:03d}.pdf", t) for i, t in enumerate(texts)], "path string, text string")


def words(spark):
    return spark.createDataFrame([(w,) for w in ["the", "a", "of"]], "word string")


def lexicon(spark, lemmas, forms):
    return (
        spark.createDataFrame([(x,) for x in lemmas], "lemma string"),
        spark.createDataFrame(forms, "form string, lemma string"),
    )


def test_extract_selects_corpus_pdfs_and_joins_pages(spark):
    pages = spark.createDataFrame(
        [
            ("corpus/a.pdf", 2, "world"), ("corpus/a.pdf", 1, "hello "), ("corpus/a.pdf", 3, None),
            ("corpus/a.pdf", 2, "world"), ("corpus/b.pdf", 1, ""), ("corpus/c.PDF", 1, "x"),
            ("corpus/sub/d.pdf", 1, "x"), ("corpus/e.pdf.txt", 1, "x"), ("corpus/f.pdf", 1, "  "),
        ],
        "path string, page_no int, text string",
    )
    got = sorted(tuple(r) for r in C.corpus_extract(pages).collect())
    assert got == [("corpus/a.pdf", "hello world", 3), ("corpus/b.pdf", "", 1), ("corpus/f.pdf", "  ", 1)]


def test_corpus_stats_counts_joining_spaces(spark):
    r = C.corpus_stats(docs(spark, ["a b", "", "c"])).first()
    assert tuple(r) == (3, 6, 3)


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "v int")
    assert [(r["bin"], r["n"]) for r in histogram(df, "v", 2).orderBy("bin").collect()] == [(0, 1), (1, 2)]
    one = spark.createDataFrame([(4,), (4,)], "v int")
    rows = histogram(one, "v", 20).orderBy("bin").collect()
    assert sum(r["n"] for r in rows) == 2 and rows[0]["lo"] == 3.5 and rows[-1]["hi"] == 4.5 and rows[10]["n"] == 2


def test_density_matches_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 7.0, 11.0]
    out = gaussian_kde(spark.createDataFrame([(x,) for x in xs], "v double"), "v").orderBy("point").collect()
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = s * n ** -0.2
    assert len(out) == 200
    assert out[0]["x"] == pytest.approx(min(xs) - 3 * h) and out[-1]["x"] == pytest.approx(max(xs) + 3 * h)
    for r in out[::37]:
        want = sum(math.exp(-((r["x"] - x) ** 2) / (2 * h * h)) for x in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, rel=1e-9)
    assert gaussian_kde(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v").count() == 0


def test_box_summary_interpolates_and_whiskers(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100]], "v int")
    r = box_summary(df, "v").first()
    assert (r["n_docs"], r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"]) == (5, 2.0, 3.0, 4.0, 1.0, 4.0)


def test_lemmas_from_lexicon(spark):
    lemmas, forms = lexicon(spark, ["party", "woman", "gas", "leaf"], [("women", "woman"), ("leaves", "leaf")])
    got = dict(C.lemmatize_tokens(docs(spark, ["parties women gas leaves the"]), words(spark), lemmas, forms).collect())
    assert got == {"parties": "party", "women": "woman", "gas": "gas", "leaves": "leaf"}


def test_clean_tokens_positions_and_min_length(spark):
    lemmas, forms = lexicon(spark, ["cat"], [])
    d = docs(spark, ["The cats, of a dog's ox! été", "", "x"])
    got = [tuple(r) for r in C.clean_tokens(d, words(spark), lemmas, forms, 1).orderBy("path", "pos").collect()]
    assert got == [("corpus/d000.pdf", 0, "cat"), ("corpus/d000.pdf", 1, "ox"), ("corpus/d000.pdf", 2, "été"), ("corpus/d002.pdf", 0, "x")]
    got3 = [r["token"] for r in C.clean_tokens(d, words(spark), lemmas, forms, 3).orderBy("path", "pos").collect()]
    assert got3 == ["cat", "été"]


def test_dictionary_prunes_by_document_frequency(spark):
    texts = ["alpha beta gamma", "alpha beta gamma", "beta gamma", "gamma", "zzz", "yyy"]
    lemmas, forms = lexicon(spark, [], [])
    d = C.corpus_dictionary(docs(spark, texts), words(spark), lemmas, forms)
    assert [tuple(r) for r in d.collect()] == [(0, "beta", 3)]


def test_tfidf_weights(spark):
    out = {(r["path"], r["term"]): r["weight"] for r in C.tfidf_features(docs(spark, ["aa bb", "aa cc"]), words(spark)).collect()}
    assert out[("corpus/d000.pdf", "aa")] == pytest.approx(0.5797, abs=1e-4)
    assert out[("corpus/d000.pdf", "bb")] == pytest.approx(0.8148, abs=1e-4)


def test_approximate_top_words_against_exact_counts(spark):
    # Skewed made-up corpus: a few very common tokens over a long tail.
    texts = [" ".join(["w%d" % (i % 7)] * 40 + ["t%d" % j for j in range(i, i + 300)]) for i in range(60)]
    d = docs(spark, texts)
    exact = {r["word"]: r["n"] for r in C.term_frequencies(d).collect()}
    total = sum(exact.values())
    approx = C.top_raw_words_approx(d, 20, tracked=1000).collect()
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(approx) == 20
    for r in approx:
        assert exact[r["word"]] - 0.01 * total <= r["n"] <= exact[r["word"]]
        assert exact[r["word"]] >= c20 - 0.02 * total
    returned = {r["word"] for r in approx}
    assert all(w in returned for w, n in exact.items() if n > c20 + 0.02 * total)


def test_word_cloud_pairs_stand_together_in_the_text(spark):
    stops = spark.createDataFrame([("you",), ("very",), ("of",)], "word string")
    texts = spark.createDataFrame([(i, "thank you very much. bank of england. river cruise") for i in range(30)], "id int, text string")
    cloud = C.word_cloud_weights(texts, ["id"], "text", stops, collocation_threshold=1.0).collect()
    assert {r["term"] for r in cloud if r["kind"] == "pair"} == {"much bank", "england river", "river cruise"}
    assert not {"you", "very", "of"} & {r["term"] for r in cloud}
