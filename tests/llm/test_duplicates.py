"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from contentlake.llm import decontaminate, near_duplicates, repeats
from contentlake.llm.components import connected_components
from contentlake.llm.storage import Workspace

rng = random.Random(3)


def sentence(n):
    """Made-up words, some with upper case and accents."""
    return " ".join(rng.choice(["Ka", "lo", "mé", "tu", "x"]) + str(rng.randrange(300)) for _ in range(n))


def edited(text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    base = [sentence(120) for _ in range(12)]
    texts = base + [edited(rng.choice(base), rng.randrange(14)) for _ in range(150)] + base[:3] * 4
    return texts + [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "é" * 300, sentence(30_000)]


def table(spark, texts):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, component_id int, spans string")


def family():
    """Pairs 84 % alike, in texts that are otherwise 75 % alike."""
    base, texts = sentence(400), []
    for _ in range(150):
        first = edited(base, 14)
        texts += [first, edited(first, 17)]
    return texts


def star():
    """Almost equal texts, and for each of them one that is just alike enough to it and to no other."""
    near, far = [], []
    for i in range(20):
        words = [f"word{n}" for n in range(401)]
        words[360], words[380] = f"own{i}", f"also{i}"
        near.append(" ".join(words))
        words[8:350:16] = [f"new{i}x{n}" for n in range(22)]
        far.append(" ".join(words))
    return near + far


def test_bitmaps_rule_out_no_similar_pair(spark):
    numbers, rows = np.random.default_rng(2), []
    for size in (1, 5, 40, 300, 5000):
        for common in sorted({0, size // 2, size * 8 // 9, -(-size * 8 // 9), size}):
            both = numbers.integers(0, 2**64, 2 * size - common, dtype=np.uint64)
            sides = [[size, size - int(np.bitwise_count(words.view(np.uint64)).sum()), words.tolist()] for words in map(near_duplicates.bitmap, (both[:size], both[size - common :]))]
            rows.append((size, 100 * common >= 80 * len(both), 2 * common <= size, *sides[0], *sides[1]))
    table = spark.createDataFrame(rows, "size int, alike boolean, far boolean, n int, spare int, bits array<long>, m int, others int, more array<long>")
    open_pairs = table.select("*", near_duplicates.may_be_alike("n", "spare", "bits", "m", "others", "more", 80).alias("open")).collect()
    assert all(r["open"] for r in open_pairs if r["alike"])
    assert not any(r["open"] for r in open_pairs if r["far"] and r["size"] <= 300)


@pytest.mark.parametrize("texts", [corpus(), family(), star()], ids=["corpus", "family", "star"])
def test_groups_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.link_documents(table(spark, texts), width=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert len(got) == len(texts)


def test_pairs_without_a_common_table_key_are_linked(spark):
    """With one table of many minhashes, hardly any pair 80 to 85 % alike shares its key."""
    texts = []
    for _ in range(40):
        words = sentence(200).split(" ")
        texts += [" ".join(words), " ".join([*words[:180], *sentence(20).split(" ")])]
    got = near_duplicates.link_documents(table(spark, texts), width=2, collection=1, minhashes=20).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(80)}


def test_sets_just_alike_enough_share_a_rare_shingle():
    numbers, known = np.random.default_rng(5), np.arange(1, 4000, 3, dtype=np.uint64)
    counts = numbers.integers(1, 50, len(known))
    for size in [*range(1, 30), 100, 333]:
        for _ in range(20):
            both = numbers.choice(4000, 2 * size, replace=False).astype(np.uint64)
            common = next(c for c in range(size + 1) if 100 * c >= 80 * (2 * size - c))
            a, b = np.sort(both[:size]), np.sort(both[size - common : 2 * size - common])
            assert np.intersect1d(*[near_duplicates.rarest(x, known, counts, 80) for x in (a, b)]).size >= near_duplicates.least_shared(size, 80) >= 1


def test_long_texts_with_one_common_passage_are_not_compared(spark, monkeypatch):
    compared, verified = [], near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    texts = [" ".join([*(f"own{i}x{n}" for n in range(3000)), *(f"common{n}" for n in range(60))]) for i in range(20)]
    assert all(r["kept"] for r in near_duplicates.link_documents(table(spark, texts), width=2).collect())
    assert sum(compared) == 0


def test_shuffle_files_of_a_saved_step_are_deleted(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    saved = Workspace(spark).save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert saved.count() == 7


def test_empty_table_has_no_groups(spark):
    empty = table(spark, ["a"]).limit(0)
    assert near_duplicates.link_documents(empty).count() == 0
    assert repeats.removal_digests(empty).count() == 0
    assert repeats.without_repeats(empty).columns == empty.columns


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links, Workspace(spark), "chain").collect()}
    assert got == {i: 0 for i in range(101)} | {500: 500, 501: 500}


def brute_spans(texts, length):
    seen, spans = set(), {}
    for i, text in enumerate(texts):
        data, own = (text or "").encode(), []
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                own.append((at, at + length))
            seen.add(string)
        if own:
            spans[i] = repeats.merged(own)
    return spans


@pytest.mark.parametrize("length", [100, 41])
def test_repeated_spans_equal_a_set_of_strings(spark, length):
    texts = corpus()[:60] + ["ab" * 400, "b" + "ab" * 90, None, "", sentence(4) * 60]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in repeats.repeated_spans(table(spark, texts), length).collect()}
    assert got == brute_spans(texts, length)
    kept = {r["doc_id"]: r["text"] for r in repeats.without_repeats(table(spark, texts), length).collect()}
    assert all(kept[i] == t for i, t in enumerate(texts) if i not in got)


def test_footer_after_different_texts_is_compared_string_by_string(spark):
    footer = sentence(60)
    texts = [sentence(12) + footer for _ in range(300)] + corpus()[:20] + [footer * 2, None]
    documents = table(spark, texts)
    blocks = repeats.anchored_blocks(documents.selectExpr("doc_id", "CAST(text AS BINARY) AS text").distinct(), 100)
    assert repeats.crowded_anchors(blocks.where("anchor IS NOT NULL"), 100).count() > 0
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in repeats.repeated_spans(documents, most_blocks=100).collect()}
    assert got == brute_spans(texts, 100)


def test_suffix_order_equals_sorting_the_strings():
    data = np.frombuffer("".join(rng.choice("ab") for _ in range(3000)).encode(), np.uint8)
    start = np.array([rng.randrange(2900) for _ in range(501)])
    end = start + np.array([rng.randrange(100) for _ in start])
    order = repeats.suffix_order(data, repeats.PrefixHash(data), start, end)
    strings = [data[a:b].tobytes() for a, b in zip(start, end)]
    assert [strings[i] for i in order] == sorted(strings)


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_matrix():
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(2))
        assert decontaminate.least_distance(a, b) == plain_distance(a, b)


def test_benchmark_items_found_despite_edits(spark):
    items = [sentence(30) for _ in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "?!")], "item_id long, text string")
    typo = items[1].replace("1", "7", 2).upper()
    texts = [sentence(50) + ", " + items[0] + "! " + sentence(20), typo, items[2][:60], None, "", sentence(50), items[0] + " " + items[3]]
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated_documents(table(spark, texts), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (6, 0), (6, 3)}
    small_blocks = decontaminate.contaminated_documents(table(spark, texts), benchmark, most_chars=100)
    assert {(r["doc_id"], r["item_id"]) for r in small_blocks.collect()} == got
    kept = decontaminate.without_benchmark(table(spark, texts), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}
    assert decontaminate.contaminated_documents(table(spark, texts), benchmark.limit(0)).count() == 0
