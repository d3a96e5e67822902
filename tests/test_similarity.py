"""Related documents equal a brute-force comparison, also when split into many blocks."""

import re

import numpy as np

from contentlake.operators.similarity import nearest_by_cosine
from contentlake.plans import models as M


def test_blocks_give_the_same_neighbours_as_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.random((40, 6)) * (rng.random((40, 6)) < 0.4)
    vectors[7] = vectors[3]  # a copy under another name
    vectors[11] = 0
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
    rows = [(f"d{i:02d}", j, float(w)) for i, row in enumerate(unit) for j, w in enumerate(row) if w > 0]
    weights = spark.createDataFrame(rows, "id string, idx int, weight double")
    got = {}
    for r in nearest_by_cosine(weights, 6, 5, block_rows=7).orderBy("id", "rank").collect():
        assert r["id"] != r["other"]
        got.setdefault(r["id"], []).append(r["similarity"])
    scores = unit @ unit.T
    np.fill_diagonal(scores, 0)
    want = {f"d{i:02d}": sorted((x for x in row if x > 0), reverse=True)[:5] for i, row in enumerate(scores)}
    want = {k: v for k, v in want.items() if v}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], atol=1e-9) for k in want)


def test_every_pair_of_blocks_has_room_for_a_task_of_its_own(spark):
    weights = spark.range(60).selectExpr("cast(id AS string) AS id", "0 AS idx", "1D AS weight")
    plan = nearest_by_cosine(weights, 1, 2, block_rows=10)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(a#\d+, b#\d+, 36\)", plan)


def test_related_documents_of_a_small_corpus(spark):
    docs = spark.createDataFrame(
        [("a", "red green blue"), ("b", "red green blue"), ("c", "red violet"), ("d", "the"), ("e", None)], "path string, text string"
    )
    stops = spark.createDataFrame([("the",)], "word string")
    rows = M.related_documents(docs, stops).collect()
    found = {(r["path"], r["rank"]): r["related_path"] for r in rows}
    assert found == {("a", 1): "b", ("a", 2): "c", ("b", 1): "a", ("b", 2): "c", ("c", 1): "a", ("c", 2): "b"}
    assert {(r["path"], r["related_path"]) for r in rows if abs(r["similarity"] - 1) < 1e-9} == {("a", "b"), ("b", "a")}
