"""Whitening, vector links and phrases against brute force on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from contentlake.llm import phrases, vector_links, whitening

ODD = [(900, None, 1), (901, [None] + [1.0] * 7, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1)]


def clustered(seed=4, groups=12, size=25):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((groups, 8))
    noise = rng.choice([0.02, 0.08, 0.3], groups * size)[:, None] * rng.standard_normal((groups * size, 8))
    return (np.repeat(centres, size, axis=0) + noise).round(3) * rng.choice([1, 3], groups * size)[:, None]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, label int, cell string, n long")


@pytest.mark.parametrize("scale", [1, 1e6])
def test_whitening_equals_exact_covariance(spark, scale):
    c = clustered() * scale
    rows = [(i, v.tolist(), 1) for i, v in enumerate(c)]
    got = whitening.whiten_vectors(vectors(spark, [*rows, rows[0], *ODD, (904, [1.0], 1), (905, [1e300] * 8, 1)]), components=5).toPandas()
    x = np.floor(1024 * np.vstack([c, c[:1]])).astype(np.int64) + 100_000
    n, s = len(x), x.sum(axis=0)
    z = n * x.astype(object) - s
    values, axes = np.linalg.eigh((z.T @ z).astype(float) / n**3)
    assert len(got) == 5 * n and got["n"].eq(n).all() and got["identity_error"].max() < 1e-9
    deviation = (z * z).sum(axis=1)
    assert all(int(d) == deviation[i] for i, d in zip(got["vec_id"], got["deviation"]))
    for k, own in got.groupby("component"):
        expected = (z.astype(float) / n) @ axes[:, -k] / np.sqrt(values[-k])
        measured = own["whitened"].to_numpy()
        assert np.allclose(np.abs(measured), np.abs(expected[own["vec_id"]]), atol=1e-8)
        assert abs(abs(measured @ expected[own["vec_id"]]) - measured @ measured) < 1e-6
        assert np.allclose(own["explained"], values[-k] / values.sum())


def test_whitening_without_variance_has_no_rows(spark):
    same = vectors(spark, [(i, [1.0, 2.0], 1) for i in range(3)])
    assert whitening.whiten_vectors(same).count() == whitening.whiten_vectors(same.limit(0)).count() == 0
    flat = vectors(spark, [(i, [float(i), 2.0], 1) for i in range(3)])
    assert whitening.whiten_vectors(flat).count() == 3


def brute_links(rows, cosine):
    usable = [i for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    by_id = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if i in set(usable)}
    links = {i: set() for i, _, _ in rows}
    for i, (u, a) in by_id.items():
        for j, (v, b) in by_id.items():
            if i != j and a == b and len(u) == len(v) and u @ v >= cosine:
                links[i].add(j)
    found = {}
    for i in sorted(links):
        todo = [i] if i not in found else []
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo += links[j]
    return {i: (len(links[i]), found[i], found[i] == i) for i in links}


@pytest.mark.parametrize("pivots, block_rows", [(16, 16_384), (5, 7), (1, 20)])
def test_vector_links_equal_all_pairs(spark, pivots, block_rows):
    c = clustered()
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(c)]
    rows += [(400 + i, rows[9][1], rows[9][2]) for i in range(30)] + [(500, rows[9][1], None), (501, [0.0] * 8, 1), (502, [1.0, 2.0], 1), (503, [2.0, 4.0], 1), (504, [1e200] * 8, 1), (505, [2e200] * 8, 1), *ODD]
    expected = brute_links([(i, [x / 1e200 for x in v] if v and v[0] and v[0] > 1e99 and np.isfinite(v).all() else v, label) for i, v, label in rows], 0.98)
    assert sum(n > 0 for n, _, _ in expected.values()) > 100
    got = vector_links.link_vectors(vectors(spark, [*rows, rows[0], (None, [1.0], 1)]), pivots=pivots, block_rows=block_rows).collect()
    assert len(got) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == expected


def test_vector_links_without_usable_rows(spark):
    assert vector_links.link_vectors(vectors(spark, ODD).limit(0)).count() == 0
    assert [r["n_links"] for r in vector_links.link_vectors(vectors(spark, ODD)).collect()] == [0] * 4


def brute_collocations(rows, top, longest, least):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                count[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = {}
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        holders = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    holders[p[i : i + n]] = max(holders[p[i : i + n]], a)
        scored = []
        for p, a in often.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * holders[p] < 50 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, l, r, total[lang], -score)
    return found


@pytest.mark.parametrize("longest, small", [(3, 4096), (4, 3000)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, small):
    monkeypatch.setattr(phrases, "SMALL_PART", small)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 20_000)
    rng = random.Random(8)
    fixed = ["New York City", "per se", "état major", "the quick\tbrown fox", "\U0001f600 ok"]

    def text():
        parts = [rng.choice([*fixed, *(f"w{min(int(rng.paretovariate(0.7)), 400)}" for _ in range(9))]) for _ in range(rng.randrange(60))]
        return "".join(p + rng.choice([" ", " ", " ", "  ", ", ", "\n", ".", "\x0b", " "]) for p in parts)

    rows = [(text(), rng.choice(["en", "en", "en", "fr", None])) for _ in range(900)] + [(None, "en"), ("", "de"), ("a b " * 20_000, "und"), ("?!", "xx")]
    table = spark.createDataFrame([(i, *r, 3, "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, count long, phrase string")
    got = phrases.collocations(table, top=60, longest=longest)
    expected = brute_collocations(rows, 60, longest, 10)
    assert len(expected) > 100
    assert {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in got.collect()} == expected
    assert phrases.collocations(table.limit(0)).count() == 0
