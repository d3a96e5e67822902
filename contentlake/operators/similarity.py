"""Most similar rows of sparse unit vectors, exactly, in blocks of bounded size."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.operators.ranking import top_n_per_group

BLOCK_ROWS = 2048


def nearest_by_cosine(weights: DataFrame, dimensions: int, n: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``n`` most similar other ids of each id: id, rank, other, similarity.

    ``weights`` holds unit vectors in long form (id, idx, weight), idx below
    ``dimensions``. Ids are dealt into blocks of about ``block_rows`` by their hash; every
    block meets every other in a task of its own, as one matrix product, and passes on
    only the ``n`` best per id. Similarities of 0 give no row; ties go to the smaller id.
    """
    rows = weights.groupBy("id").agg(F.collect_list("idx").alias("idx"), F.collect_list("weight").alias("weight"))
    blocks = max(math.ceil(weights.select("id").distinct().count() / block_rows), 1)
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = dealt.select("id", "idx", "weight", F.lit(True).alias("asks"), F.col("own").alias("a"), all_blocks.alias("b"))
    answers = dealt.select("id", "idx", "weight", F.lit(False).alias("asks"), all_blocks.alias("a"), F.col("own").alias("b"))

    def dense(part: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(part), dimensions))
        for row, idx, weight in zip(out, part["idx"], part["weight"]):
            row[idx] = weight
        return out

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        asking, others = rows[rows["asks"]], rows[~rows["asks"]].sort_values("id")
        ids, found = others["id"].to_numpy(), []
        for name, row in zip(asking["id"], dense(asking) @ dense(others).T):
            row[ids == name] = 0
            top = np.argsort(-row, kind="stable")[:n]
            found += [(name, ids[i], float(row[i])) for i in top if row[i] > 0]
        return pd.DataFrame(found, columns=["id", "other", "similarity"])

    # As many partitions as pairs of blocks: a task then sorts a few pairs, however many documents there are.
    met = queries.unionByName(answers).repartition(blocks * blocks, "a", "b")
    near = met.groupBy("a", "b").applyInPandas(best, "id string, other string, similarity double")
    ranked = top_n_per_group(near, ["id"], [F.col("similarity").desc(), F.col("other").asc()], n, "rank")
    return ranked.select("id", "rank", "other", "similarity")
