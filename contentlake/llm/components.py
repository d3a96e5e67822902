"""Connected components of links between ids, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``id`` and ``component`` (least id reachable) of every id in ``links`` (a, b).

    Each round an id takes the least label among its neighbours and itself, then that
    label's own label; this roughly doubles the distance that labels travel. Minima are
    taken before the shuffle, so an id with very many links does no harm.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = work.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"), f"{name}-0")
    step = 0
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        least = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jumped = least.join(labels.select(F.col("id").alias("next"), F.col("component").alias("far")), "next", "left")
        step += 1
        after = work.save(jumped.select("id", "old", F.least("next", F.coalesce("far", "next")).alias("component")), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        labels = after.select("id", "component")
        if after.where("component <> old").isEmpty():
            return labels
