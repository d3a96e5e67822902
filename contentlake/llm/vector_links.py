"""Near-identical embeddings by an exact range join in metric space.

The distance of two unit vectors, a metric, is small exactly where their cosine is high.
Pivots part the vectors into cells, each vector at home with its nearest pivot. By the
triangle inequality a vector can only be close to one at home with another pivot if that
pivot is at most twice the range farther away than its own; only then it visits that cell.
Every cell is then joined on its own, in blocks of bounded size that meet the visitors in a
stream, and gives counts and a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.components import connected_components
from contentlake.llm.storage import Workspace
from contentlake.llm.vectors import all_finite, as_matrix

SLACK = 1e-6
CELL = ["label", "dimension", "cell", "block"]


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows of length 1; the largest entry is brought near 1 first, so no square overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spread_pivots(sample: list[list[float]], count: int) -> np.ndarray:
    """Up to ``count`` vectors of a sample, each the farthest from those before it.

    Shorter vectors are filled with zeros: any point can serve as a pivot.
    """
    points = np.zeros((len(sample), max(map(len, sample))))
    for row, vector in zip(points, sample):
        row[: len(vector)] = unit_rows(np.array([vector], float))[0]
    chosen, nearest = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(count, len(points)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def placed(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """The vectors with ``home``, their nearest pivot's number, and ``visits``, other cells that may hold close ones.

    Of two cells only one receives the other's vectors; which one alternates, to spread the work.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(len(pivots))
        for batch in batches:
            home, visits = [], []
            for vector in batch.column("embedding").to_pylist():
                own = unit_rows(np.array([vector], float))[0]
                points = np.zeros((len(pivots), len(own)))
                points[:, : pivots.shape[1]] = pivots[:, : len(own)]
                away = np.linalg.norm(points - own, axis=1)
                home.append(int(away.argmin()))
                host = np.where((number + home[-1]) % 2 == 0, np.minimum(number, home[-1]), np.maximum(number, home[-1]))
                visits.append(np.flatnonzero((away <= away.min() + 2 * reach + SLACK) & (host == number) & (number != home[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32()))], [*batch.schema.names, "home", "visits"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(place, f"{fields}, home int, visits array<int>")


class Block:
    """Vectors at home in one cell: their links among themselves and with visitors."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, cosine: float):
        self.ids, self.copies, self.vectors, self.cosine = ids, copies, vectors, cosine
        self.group, self.links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def meet(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, own: bool) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
        """Rows (id, linked id, number of links) of other vectors, in steps of bounded size."""
        step = max(1, 4_000_000 // len(self.ids))
        for at in range(0, len(ids), step):
            some = slice(at, at + step)
            close = vectors[some] @ self.vectors.T >= self.cosine
            if own:
                close[np.arange(len(close)), np.arange(at, at + len(close))] = True
            else:
                self.links += copies[some] @ close
            degree, first = close @ self.copies, close.argmax(axis=1)
            for row in np.flatnonzero(close.sum(axis=1) > 1):
                groups = self.group[close[row]]
                if (groups != groups[0]).any():
                    self.group[np.isin(self.group, groups)] = groups.min()
            if own:
                self.links[some] += degree - 1
            else:
                linked = degree > 0
                yield ids[some][linked], self.ids[first[linked]], degree[linked]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (id, an id of the same group, number of links) of the block's own vectors."""
        return self.ids, self.ids[self.group], self.links


def cell_links(members: DataFrame, cosine: float) -> DataFrame:
    """``a``, ``b``, ``links``: partial link counts of a, and one link or path that joins it to b (or to itself)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        """Parts of batches with equal cell and role."""
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in [*CELL, "visitor"])))
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    yield keys[start], batch.slice(start, i - start)
                    start = i

    def closed(parts: list[tuple]) -> Iterator[tuple[Block, Iterator]]:
        block = Block(*(np.concatenate(x) for x in zip(*parts)), cosine)
        return block, block.meet(block.ids, block.copies, block.vectors, True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, block = None, [], None
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["a", "b", "links"])
        for (*key, visitor), rows in runs(batches):
            if key != cell:
                if parts:
                    block, own = closed(parts)
                    list(own)
                if block:
                    yield batch_of(block.found())
                cell, parts, block = key, [], None
            data = rows.column("id").to_numpy(), rows.column("copies").to_numpy(), unit_rows(as_matrix(rows.column("embedding")))
            if not visitor:
                parts.append(data)
                continue
            if parts:
                block, own = closed(parts)
                list(own)
                parts = []
            if block:
                yield from map(batch_of, block.meet(*data, False))
        if parts:
            block, own = closed(parts)
            list(own)
        if block:
            yield batch_of(block.found())

    return members.mapInArrow(join, "a long, b long, links long")


def link_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = 16, sample: int = 1024, block_rows: int = 16_384) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with the same ``label`` are linked if their cosine is at least ``cosine`` (above
    0). ``n_links`` counts the others linked directly, ``component_id`` is the least id
    reachable by links, and the vector that bears it is kept.

    Vectors without a label, and those that are null, zero or hold a null or non-finite
    entry, are linked with nothing; vectors of different lengths aren't linked either. Rows
    without an id are left out, and repeated ids give one row, the least of them. Other
    columns are ignored.

    Pivots come from ``sample`` vectors, the lowest by a hash; they steer the work only. Equal
    vectors are compared once. Where vectors have no near neighbours to part them by, as
    random ones in many dimensions, most of them visit most cells, and work grows with the
    square of a label's size.
    """
    work = Workspace(vectors.sparkSession)
    rows = vectors.where("vec_id IS NOT NULL").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    fit = F.col("label").isNotNull() & all_finite() & F.exists("embedding", lambda x: x != 0)
    rows = work.save(rows.withColumn("embedding", F.when(fit, F.col("embedding"))), "vectors")
    distinct = rows.where("embedding IS NOT NULL").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = work.save(distinct.withColumn("dimension", F.size("embedding")), "distinct")
    chosen = [r["embedding"] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").collect()]
    if not chosen:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    homes = work.save(placed(distinct, spread_pivots(chosen, pivots), math.sqrt(2 - 2 * cosine)), "homes")
    sizes = homes.groupBy("label", "dimension", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    each = homes.withColumn("cell", F.explode(F.concat(F.array("home"), "visits"))).join(sizes, ["label", "dimension", "cell"])
    last = F.when(F.col("cell") == F.col("home"), own_block).otherwise(F.col("blocks") - 1)
    each = each.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    each = each.withColumn("visitor", (F.col("cell") != F.col("home")) | (F.col("block") != own_block))
    each = each.select(*CELL, "visitor", "id", "copies", "embedding").repartition(*CELL).sortWithinPartitions(*CELL, "visitor")
    links = work.save(cell_links(each, cosine), "links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n"))
    groups = connected_components(links.where("a <> b").select("a", "b").distinct(), work, "components")
    found = distinct.select("label", "embedding", "id").join(counts, "id").join(groups, "id", "left")
    found = found.select("label", "embedding", "n", F.coalesce("component", "id").alias("component"))
    linked = rows.join(found, ["label", "embedding"], "left").select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
