"""Packing: token ids, whole documents and gapless sequences."""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from contentlake.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("special_as_text", [False, True])
def test_round_trip_of_packed_documents(spark, tokenizer_file, special_as_text):
    # Made-up texts, with odd blanks and a special token's name.
    texts = [None, "", " a  b\n\n c ", "x <|endoftext|> é 日本", "don't " * 700] + ["word " * n for n in range(1, 400, 3)]
    docs = spark.createDataFrame([*enumerate(texts), (1, "")], "doc_id long, text string").repartition(3)
    placed = packing.pack_documents(docs, tokenizer_file, capacity=64, with_ids=True, special_as_text=special_as_text)
    rows = placed.toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = special_as_text
    for doc_id, own in rows.groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        own = own.sort_values("piece")
        assert b"".join(own["ids"]) == np.array(ids, "<u4").tobytes() * (2 if doc_id == 1 else 1)
        assert (own["length"][1:] == 64).all() or doc_id == 1
    assert [zlib.crc32(i) for i in rows["ids"]] == rows["ids_crc32"].tolist()
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.01 * rows["length"].sum() / 64 + 1
    sequences = packing.packed_sequences(placed).collect()
    assert sum(len(s["ids"]) for s in sequences) == 4 * rows["length"].sum()
    assert packing.pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_no_exact_fill_is_missed():
    rng = np.random.default_rng(2)
    for _ in range(300):
        left = rng.choice([0, 0, 0, 1, 2], 41)
        left[0] = 0
        sums = packing.SumIndex(left)
        while left.any():
            length = int(np.flatnonzero(left)[-1])
            rest = np.repeat(np.arange(41), left).tolist()
            rest.remove(length)
            possible = any(sum(c) == 40 - length for n in (1, 2, 3) for c in combinations(rest, n))
            found = sums.fill(40 - length, (length,))
            assert (found is not None) == possible
            for n in (length, *(found or ())):
                left[n] -= 1
                assert left[n] >= 0


def test_exact_complements_of_one_two_and_three_pieces():
    counts = np.zeros(101, np.int64)
    counts[[90, 10, 70, 20, 60, 25, 5]] = [3, 4, 1, 1, 1, 1, 3]
    plan = packing.plan_sequences(counts)
    assert sum(times for _, times in plan) == 5
    used = np.zeros(101, np.int64)
    for content, times in plan:
        assert sum(content) <= 100
        np.add.at(used, list(content), times)
    assert (used == counts).all()
