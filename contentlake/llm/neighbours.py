"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Every unit vector is projected on random directions and kept as one bit per direction, with
a correction scalar: how well the bits represent the projection. A query's inner product
with a vector is estimated from packed bits alone, with an error bound. Vectors are encoded
once, and only their codes meet the queries, twice: first to find how near a query's nearest are
at least, among all vectors, then to pick those whose bound reaches that. Only these are
fetched in full and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.llm.storage import Workspace
from contentlake.llm.vectors import all_finite, as_matrix, usual_dimension
from contentlake.operators.ranking import top_n_per_group

DIRECTIONS_PER_DIMENSION = 8
QUERY_BITS = 4


def random_directions(dimension: int, seed: int) -> np.ndarray:
    """Stacked random rotations, as rows of unit length; a multiple of 64 of them."""
    rng = np.random.default_rng(seed)
    n = -(-DIRECTIONS_PER_DIMENSION * dimension // 64) * 64
    rotations = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(-(-n // dimension))]
    return np.concatenate(rotations)[:n]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def encode(unit: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed codes, correction scalars, and the standard error of an estimate, per unit vector.

    With s the signs of the projection p of x, <q, x> is estimated by <Pq, s> / <p, s> * |p|^2.
    """
    p = unit @ directions.T
    norm, overlap = (p * p).sum(axis=1), np.abs(p).sum(axis=1)
    cosine = overlap / np.sqrt(norm * p.shape[1])
    error = np.sqrt(np.maximum(0, 1 - cosine**2)) / cosine / np.sqrt(p.shape[1] - 1)
    return packed(p > 0), unit.shape[1] / len(directions) * norm / overlap, error


def estimates(query: np.ndarray, codes: np.ndarray, scalars: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Estimated inner products of one unit query with all coded vectors, from packed bits.

    The projected query is rounded to a few bit planes; each plane meets the codes by
    AND and population count.
    """
    p = directions @ query
    low = p.min()
    step = (p.max() - low) / (2**QUERY_BITS - 1) or 1.0
    levels = np.rint((p - low) / step).astype(np.uint8)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    met = np.zeros(len(codes), np.int64)
    for bit in range(QUERY_BITS):
        plane = packed((levels >> bit & 1).astype(bool)[None, :])
        met += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << bit
    signed = 2 * (met * step + ones * low) - (levels.sum(dtype=np.int64) * step + len(p) * low)
    return signed * scalars


def encoded(vectors: DataFrame, seed: int) -> DataFrame:
    """``vec_id``, ``code``, ``scalar`` and ``error`` of vectors of one length."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = as_matrix(batch.column(1))
                codes, scalars, errors = encode(rows / np.linalg.norm(rows, axis=1, keepdims=True), random_directions(rows.shape[1], seed))
                columns = [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scalars), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "code", "scalar", "error"])

    return vectors.select("vec_id", "embedding").mapInArrow(encode_batches, "vec_id long, code binary, scalar double, error double")


def likely_ranges(queries: pd.DataFrame, coded: pd.DataFrame, bound: float, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its place, the ids of all other vectors, and the lowest and highest likely inner products with them."""
    ids, errors = coded["vec_id"].to_numpy(), bound * coded["error"].to_numpy()
    codes = np.frombuffer(b"".join(coded["code"]), np.uint64).reshape(len(coded), -1)
    directions = random_directions(len(queries["embedding"].iloc[0]), seed)
    for i, (own, query) in enumerate(zip(queries["vec_id"], queries["embedding"])):
        about = estimates(query / np.linalg.norm(query), codes, coded["scalar"].to_numpy(), directions)
        others = ids != own
        yield i, ids[others], (about - errors)[others], (about + errors)[others]


def lowest_likely(queries: pd.DataFrame, coded: pd.DataFrame, k: int, bound: float, seed: int) -> pd.DataFrame:
    """The ``k`` largest of the lowest likely inner products of each query, as one list."""
    best = [low if len(low) <= k else np.partition(low, -k)[-k:] for _, _, low, _ in likely_ranges(queries, coded, bound, seed)]
    return pd.DataFrame({"query_id": queries["vec_id"].to_numpy(), "lows": best})


def admitted(queries: pd.DataFrame, coded: pd.DataFrame, bound: float, seed: int) -> pd.DataFrame:
    """Vectors whose highest likely inner product reaches the query's ``floor``."""
    floors, found = queries["floor"].to_numpy(), []
    for i, ids, _, high in likely_ranges(queries, coded, bound, seed):
        near = ids[high >= floors[i]]
        found.append(pd.DataFrame({"query_id": queries["vec_id"].iloc[i], "vec_id": near}))
    return pd.concat(found)


def inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, bound: float = 2.5, block_rows: int = 4096, seed: int = 7) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's ``k`` nearest vectors.

    Both inputs have ``vec_id`` and ``embedding``. A query is not its own neighbour; ties go
    to the smaller id, and repeated rows count once. Rows without an id, and vectors that are
    null, zero, or hold a null or non-finite component, take no part. All vectors need the
    same dimension as most have; others take no part either. ``bound`` counts standard
    errors. Codes and queries meet in blocks of ``block_rows``, each pair of blocks a
    task's work, so memory stays bounded however many there are.
    """
    work = Workspace(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        numbers = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return numbers.where(F.col("vec_id").isNotNull() & all_finite() & F.exists("embedding", lambda x: x != 0))

    dimension = usual_dimension(usable(vectors))
    if dimension is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == dimension
    stored = work.save(usable(vectors).where(fits).dropDuplicates(["vec_id"]), "vectors")
    asked = work.save(usable(queries).where(fits).dropDuplicates(["vec_id"]), "queries")
    codes = work.save(encoded(stored, seed), "codes")
    n_blocks, n_query_blocks = (max(1, -(-rows.count() // block_rows)) for rows in (stored, asked))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    keys = ["block", "query_block"]
    right = codes.withColumns({"block": block(n_blocks), "query_block": every(n_query_blocks)}).groupBy(*keys)

    def meet(rows: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """``search`` over every pair of a block of queries and a block of codes."""
        names = [c.split()[0] for c in schema.split(", ")]

        def search_blocks(own: pd.DataFrame, coded: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({c: [] for c in names}) if own.empty or coded.empty else search(own, coded)

        left = rows.withColumns({"query_block": block(n_query_blocks), "block": every(n_blocks)}).groupBy(*keys)
        return left.cogroup(right).applyInPandas(search_blocks, schema)

    lows = meet(asked, lambda own, coded: lowest_likely(own, coded, k, bound, seed), "query_id long, lows array<double>")
    best_lows = F.slice(F.sort_array(F.flatten(F.collect_list("lows")), asc=False), 1, k)
    # With fewer than k others, all of them are near.
    floor = F.when(F.size("lows") == k, F.element_at("lows", -1)).otherwise(F.lit(float("-inf")))
    floors = lows.groupBy(F.col("query_id").alias("vec_id")).agg(best_lows.alias("lows")).select("vec_id", floor.alias("floor"))
    bounded = work.save(asked.join(floors, "vec_id"), "floors")
    pairs = work.save(meet(bounded, lambda own, coded: admitted(own, coded, bound, seed), "query_id long, vec_id long"), "near")
    with_query = pairs.join(asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "query_id")
    lengths = F.sqrt(inner_product("query", "query")) * F.sqrt(inner_product("embedding", "embedding"))
    scored = with_query.join(stored, "vec_id").select("query_id", "vec_id", (inner_product("query", "embedding") / lengths).alias("score"))
    best = top_n_per_group(scored, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank")
    return best.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
