"""Word statistics of pages equal those of the documents put together."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from contentlake.operators.pages import one_copy_per_page
from contentlake.operators.stats import box_summary
from contentlake.plans import corpus as C

# Made-up page texts: words that may go on over a border, and every kind of blank.
PARTS = ["ab", "c", " ", "  ", "\n", "\u00a0", "\u2003x", "é,", "\x1c", "\U0001f600", "", None]


def made_up_pages(seed=5):
    rng = random.Random(seed)
    pages = [(f"corpus/{d}.pdf", p, rng.choice([None, "".join(filter(None, rng.choices(PARTS, k=rng.randrange(6))))])) for d in range(80) for p in range(1, rng.randint(2, 7))]
    return pages + [("corpus/long.pdf", p, "x") for p in range(1, 40)]


def test_words_over_page_borders_count_once(spark):
    rows = made_up_pages()
    pages = C.corpus_pages(spark.createDataFrame(random.Random(1).sample(rows, len(rows)) + rows[:9] + [("other.pdf", 1, "x")], "path string, page_no int, text string"))
    texts = {}
    for path, _, text in rows:
        texts[path] = texts.get(path, "") + (text or "")
    words = {path: text.split() for path, text in texts.items()}
    assert {r["path"]: r["n_words"] for r in C.document_lengths(pages).collect()} == {p: len(w) for p, w in words.items()}
    assert {r["word"]: r["n"] for r in C.term_frequencies(pages).collect()} == Counter(w for own in words.values() for w in own)
    assert tuple(C.corpus_stats(pages).first()) == (len(texts), len(" ".join(texts.values())), sum(map(len, words.values())))


def test_no_statistic_shuffles_page_text(spark, scratch_dir):
    spark.createDataFrame(made_up_pages(), "path string, page_no int, text string").write.parquet(f"{scratch_dir}/pages")
    pages = C.corpus_pages(spark.read.parquet(f"{scratch_dir}/pages"))
    for statistic in (C.term_frequencies, C.document_lengths, C.corpus_stats):
        plan = statistic(pages)._jdf.queryExecution().optimizedPlan().toString()
        for aggregate in re.findall(r"Aggregate \[.*", plan):
            assert not re.search(r"\btext#", aggregate)


def test_one_copy_per_page_keeps_single_pages(spark):
    pages = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, None), ("b", 1, "")], "path string, page_no int, text string")
    assert sorted(map(tuple, one_copy_per_page(pages).collect()), key=str) == [("a", 1, "x"), ("a", 2, None), ("b", 1, "")]


def test_quartiles_from_running_totals(spark):
    rng = random.Random(3)
    values = spark.createDataFrame([(float(rng.choice([rng.randrange(9), rng.random()])),) for _ in range(701)] + [(None,)], "v double")
    exact = values.agg(F.percentile("v", F.array(*map(F.lit, (0.25, 0.5, 0.75))))).first()[0]
    got = box_summary(values, "v").first()
    assert [got["q1"], got["median"], got["q3"]] == exact and got["n_docs"] == 701
