"""Classifiers of texts: held-out accuracy on made-up texts, and odd rows."""

import random

import pytest

from contentlake.llm import language, quality, toxicity

# Made-up syllables for two languages, and made-up insults of one of them.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "eit", "ver"]}
ODD = [(900, None), (901, ""), (902, "12 !? 34 \u00bd \u00b2\u2460 \u2167"), (903, "ka" * 50_000)]


def prose(lang, n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, rows):
    """Texts with clashing extra columns."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in rows], "doc_id long, text string, score double, lang_pred string")


def test_language_of_held_out_texts(spark):
    texts = [(i, prose("aa" if i % 2 else "bb", 60, i)) for i in range(60)]
    docs = documents(spark, texts + ODD + texts[:1])
    training = spark.createDataFrame([(i, "aa" if i % 2 else "bb") for i in range(30)] + [(31, None)], "doc_id long, lang string")
    profiles = language.fit_profiles(docs, training)
    got = [tuple(r) for r in language.identify_languages(docs, profiles).collect()]
    assert len(got) == 65
    found = {i: (lang, score) for i, lang, score in got}
    assert all(found[i][0] == ("aa" if i % 2 else "bb") for i in range(60))
    assert [found[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3 and found[903][0] == "aa"
    kept = language.without_undetermined(docs, profiles)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*range(60), 903}


def test_rare_language_keeps_its_profile_in_a_bounded_sample(spark):
    texts = [(i, prose("bb" if i % 100 == 7 else "aa", 60, i)) for i in range(400)]
    docs = documents(spark, texts)
    training = spark.createDataFrame([(i, "bb" if i % 100 == 7 else "aa") for i, _ in texts], "doc_id long, lang string")
    profiles = language.fit_profiles(docs, training, sample_rows=4)
    assert profiles.languages == ["aa", "bb"]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, profiles).collect()}
    assert all(found[i] == ("bb" if i % 100 == 7 else "aa") for i, _ in texts)


def test_language_without_training_rows(spark):
    docs = documents(spark, ODD)
    profiles = language.fit_profiles(docs, spark.createDataFrame([], "doc_id long, lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, profiles).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), profiles).count() == 0


def test_quality_learned_from_good_rows_only(spark):
    good = [(i, prose("aa", 80, i)) for i in range(200)]
    bad = [(300 + i, " ".join([prose("aa", 1, i) + "!!"] * 60).upper()) for i in range(60)]
    docs = documents(spark, good + bad + ODD[:3])
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(300 + i, 0) for i in range(30)] + [(None, 1), (5, None)], "doc_id long, quality int")
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(score) == 263 and all(0 <= s <= 1 for s in score.values())
    assert min(score[i] for i in range(100, 200)) > 0.5 > max(score[i] for i in range(330, 360))
    empty = quality.fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, empty).collect()} == {0.5}


def test_toxicity_learns_insults_of_other_languages(spark):
    rng = random.Random(1)
    insult = lambda i: " ".join(prose("aa", 20, i * 7 + j) + " zark" + rng.choice(["o", "ix", "um"]) for j in range(3))
    docs = documents(spark, [(i, prose("aa", 60, i) if i % 3 else insult(i)) for i in range(240)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(150, 240))
    assert max(score[i] for i, _ in ODD) < 0.5
    untrained = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, untrained).count() == len(score)


@pytest.mark.parametrize("softer, harsher", [("you are not an idiot", "you are an idiot"), ("he said an idiot", "an idiot"), ("an idiot", "you idiot"), ("kill time", "i will kill you")])
def test_clause_grammar_weighs_context(softer, harsher):
    weight = lambda text: toxicity.clause_weight(text, {"idiot": 1.0}, {})
    assert weight(softer) < weight(harsher)
