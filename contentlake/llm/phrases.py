"""Collocations: phrases whose words meet more often than their parts alone would.

Every word of a text starts a suffix: that word and the next few of its piece. Tasks sort
pointers to these suffixes with a three-way quicksort on one word after the other, so equal
suffixes end up side by side and the size of an equal part is a phrase's count. Counted
suffixes are then routed by their leading words, sorted again where all of a phrase meet,
and parts below the least count are abandoned before their further words are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.llm.storage import Workspace
from contentlake.llm.texthash import PrefixHash, mixed

SLICE_BYTES = 8_000_000
ROUTE_BYTES = 64_000_000
SMALL_PART = 4096
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK


def words_of(data: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's number in a dictionary, that dictionary, and the number of each word's piece."""
    kinds = KINDS[data]
    inside = np.concatenate([[False], kinds == WORD, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[kinds == WORD])]).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.cumsum(kinds == BREAK, dtype=np.int32)[start]


def suffixes(words: np.ndarray, pieces: np.ndarray, longest: int) -> np.ndarray:
    """A column for each word: its number and those of the next ones, -1 beyond the piece."""
    found = np.full((longest, len(words)), -1, np.int32)
    found[0] = words
    for i in range(1, min(longest, len(words))):
        same = pieces[i:] == pieces[:-i]
        found[i, :-i][same] = words[i:][same]
    return found


def sorted_parts(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Pointers to suffixes, equal ones side by side, without parts that weigh less than ``least``.

    A part is split by a pivot into those with a smaller, an equal and a larger word; only
    the equal ones go on to the next word. Small parts are sorted at once.
    """
    parts = [(np.arange(words.shape[1]), 0)]
    while parts:
        part, depth = parts.pop()
        if weights[part].sum() < least:
            continue
        if depth == len(words):
            yield part
        elif len(part) <= SMALL_PART:
            yield part[np.lexsort(words[::-1, part])]
        else:
            own = words[depth, part]
            pivot = np.sort(own[:: len(own) // 65])[32]
            parts += [(part[own > pivot], depth), (part[own == pivot], depth + 1), (part[own < pivot], depth)]


def counted(words: np.ndarray, weights: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns among sorted suffixes, and their total weights."""
    own = words[:, order]
    first = np.flatnonzero(np.append(True, (own[:, 1:] != own[:, :-1]).any(axis=0)))
    return own[:, first], np.add.reduceat(weights[order], first)


def joined(words: np.ndarray, dictionary: pa.Array) -> pa.Array:
    """Columns of word numbers as phrases, words separated by a space."""
    each = [dictionary.take(pa.array(row, mask=row < 0)) for row in words]
    return pc.binary_join_element_wise(*each, b" ", null_handling="skip")


def routed_suffixes(texts: DataFrame, longest: int, routes: int) -> DataFrame:
    """``lang``, ``route``, ``suffixes`` (one a line) and their ``counts``, for slices of the texts.

    The route depends on the first two words, so a very common word is spread over many.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column(1).filter(pc.equal(langs.indices, number))
                sizes = np.cumsum(pc.binary_length(own).to_numpy(zero_copy_only=False)) // SLICE_BYTES
                for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(sizes)) + 1):
                    yield from counted_slice(lang, own.slice(part[0], len(part)).to_pylist())

    def counted_slice(lang: str, own: list[bytes]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"\n".join(own), np.uint8)
        words, dictionary, pieces = words_of(data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0)))
        if not len(words):
            return
        every = suffixes(words, pieces, longest)
        once = np.ones(len(words), np.int64)
        distinct, counts = counted(every, once, np.concatenate(list(sorted_parts(every, once, 1))))
        ends = np.cumsum(pc.binary_length(dictionary).to_numpy())
        letters = PrefixHash(np.frombuffer(b"".join(dictionary.to_pylist()), np.uint8))
        hashes = np.append(mixed(letters.of(np.append(0, ends[:-1]), ends)), np.uint64(0))
        to = (mixed(hashes[distinct[0]] * np.uint64(3) + hashes[distinct[1]]) % np.uint64(routes)).astype(np.int32)
        order = np.argsort(to, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(to[order]) != 0))
        cuts = pa.array(np.append(first, len(order)), pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(cuts, joined(distinct[:, order], dictionary)), b"\n")
        columns = [pa.array([lang] * len(first), pa.string()), pa.array(to[order][first]), lines, pa.ListArray.from_arrays(cuts, pa.array(counts[order]))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "route", "suffixes", "counts"])

    return texts.mapInArrow(route, "lang string, route int, suffixes binary, counts array<long>")


def phrase_counts(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``count``: phrases of 2 words and more that occur ``least`` times.

    Single words stand there as well, in parts that still have to be summed.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def count(table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"\n".join(table.column("suffixes").to_pylist()), np.uint8)
        words, dictionary, lines = words_of(data)
        own = suffixes(words, lines, longest)[:, np.append(True, np.diff(lines) != 0)]
        weights = pc.list_flatten(table.column("counts")).to_numpy()
        single = np.bincount(own[0], weights, len(dictionary)).astype(np.int64)
        seen = np.flatnonzero(single)
        found = [(1, dictionary.take(pa.array(seen)), single[seen])]
        order = list(sorted_parts(own, weights, least))
        for n in range(2, longest + 1) if order else ():
            phrases, counts = counted(own[:n], weights, np.concatenate(order))
            often = (counts >= least) & (phrases[-1] >= 0)
            found.append((n, joined(phrases[:, often], dictionary), counts[often]))
        lang = table.column("lang")[0].as_py()
        tables = [pa.table({"lang": pa.array([lang] * len(c), pa.string()), "size": pa.array([n] * len(c), pa.int32()), "phrase": p, "count": c}) for n, p, c in found]
        return pa.concat_tables(tables)

    routed = routed_suffixes(texts, longest, max(64, size // ROUTE_BYTES))
    counts = routed.groupBy("lang", "route").applyInArrow(count, "lang string, size int, phrase binary, count long")
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(documents: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, inside_percent: int = 50) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``: each language's strongest phrases.

    Texts are lower-cased (A-Z only) and cut into pieces at ``.,;:!?`` and line breaks, and
    those into words at spaces and tabs. A phrase of 2 to ``longest`` words that occurs
    a >= ``least`` times is cut in two where a * a / (l * r) is smallest, with l and r the
    counts of its two sides; ``score`` is that ratio in millionths, rounded down. A phrase is left out if a
    longer one holds it and occurs at least ``inside_percent`` % as often. ``n`` counts all words of
    the language. Ties go to the more frequent phrase, then to byte order.

    Null text is empty, null ``lang`` is ``und``; repeated rows count as often as they
    occur; a language without such phrases has no row. Other columns are ignored.
    """
    found = Workspace(documents.sparkSession).save(phrase_counts(documents, longest, least), "phrases")
    words = found.where("size = 1").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = found.where("size > 1")
    known = phrases.select("lang", "phrase", "count").unionByName(words.where(F.col("count") >= least))
    split = F.split("phrase", " ")
    text = lambda start, length: F.array_join(F.slice(split, start, length), " ")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    cuts = cuts.select("*", text(F.lit(1), F.col("k")).alias("first"), text(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    side = lambda part, count: known.select("lang", F.col("phrase").alias(part), F.col("count").alias(count))
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    scored = cuts.withColumns({"square": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "apart": exact("l") * exact("r")})
    weakest = scored.withColumn("score", F.expr("square div apart")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = weakest
    for n in range(2, longest):
        parts = F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: text(i, F.lit(n)))
        holders = phrases.where(F.col("size") > n).select("lang", F.explode(parts).alias("phrase"), "count")
        holders = holders.groupBy("lang", "phrase").agg(F.max("count").alias("holder"))
        kept = kept.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("holder") < inside_percent * F.col("a"), F.lit(True))).drop("holder")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
