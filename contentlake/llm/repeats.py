"""Byte passages that also start earlier in a corpus, found by a hash-compared suffix sort.

Every string of the given length is owned by an anchor inside it, chosen by content alone,
so equal strings have equal anchors. Neighbouring strings with one anchor form a block.
Blocks whose bytes all occur earlier are settled by their hashes. Only the others that share
their anchor, those at the ends of repeated passages, need the suffix sort: suffixes from
the anchors on are merge-sorted, each comparison finding the common extension by binary
search over hashes of prefixes. A sort needs all blocks of its anchor in one task, so anchors
with very many blocks take another way: their strings are grouped one by one across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.llm.samples import one_row_per_id
from contentlake.llm.storage import Workspace
from contentlake.llm.texthash import PrefixHash, mixed

ANCHOR_BYTES = 32
MOST_ROWS = 1_000_000
BUCKET_ROWS = 40_000
STRINGS_PER_BATCH = 100_000


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive numbers."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def blocks_of(text: bytes, length: int) -> np.ndarray:
    """Blocks of a text as columns: anchor hash, content hash, first start, size, anchor place.

    A string's anchor is its least-hashed piece of 32 bytes, the first if equal. ``size``
    counts the block's strings; the anchor's place is relative to the first start.
    """
    data = np.frombuffer(text, np.uint8)
    sums = PrefixHash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    pieces = mixed(sums.of(at, at + ANCHOR_BYTES))
    least = sliding_least(pieces >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), length - ANCHOR_BYTES + 1)
    owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    size = np.diff(np.append(first, len(owner)))
    content = mixed(sums.of(first, first + size - 1 + length))
    return np.stack([pieces[owner[first]].view(np.int64), content.view(np.int64), first, size, owner[first] - first])


def common_extension(sums: PrefixHash, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``, by binary search."""
    low, high = np.zeros_like(most), most.copy()
    for _ in range(int(most.max(initial=0)).bit_length()):
        middle = (low + high + 1) // 2
        same = sums.of(a, a + middle) == sums.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(low, middle - 1))
    return low


def suffix_order(data: np.ndarray, sums: PrefixHash, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order of the byte strings from ``start`` to ``end``, by a bottom-up mergesort.

    All merges of a level run together: a string's new place is its own plus the number of
    smaller ones in the neighbouring run, found by binary search.
    """

    def less(x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        room = np.minimum(end[x] - start[x], end[y] - start[y])
        shared = common_extension(sums, start[x], start[y], room)
        differ = shared < room
        at = np.where(differ, shared, 0)
        by_byte = data[np.minimum(start[x] + at, len(data) - 1)] < data[np.minimum(start[y] + at, len(data) - 1)]
        size_x, size_y = end[x] - start[x], end[y] - start[y]
        return np.where(differ, by_byte, (size_x < size_y) | (or_equal & (size_x == size_y)))

    n, run = len(start), 1
    order, place = np.arange(n), np.arange(n)
    while run < n:
        own = place // run * run
        right = (place // run) % 2 == 1
        low = np.where(right, own - run, np.minimum(own + run, n))
        base, high = low.copy(), np.where(right, own, np.minimum(own + 2 * run, n))
        while (todo := np.flatnonzero(low < high)).size:
            middle = (low[todo] + high[todo]) // 2
            before = less(order[middle], order[todo], right[todo])
            low[todo], high[todo] = np.where(before, middle + 1, low[todo]), np.where(before, high[todo], middle)
        merged = np.empty_like(order)
        merged[np.where(right, own - run, own) + place - own + low - base] = order
        order, run = merged, 2 * run
    return order


def repeated_strings(texts: list[bytes], anchor: np.ndarray, size: np.ndarray, rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of every string that a lower-ranked row also holds at its anchor.

    Each text covers a block of ``size`` strings with its anchor at ``anchor``. The suffix
    order from the anchors on tells which strings agree there; hashes tell which agree before
    it. Every match is compared byte by byte with the string that it repeats.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    end = np.cumsum([len(t) for t in texts])
    begin = end - np.diff(end, prepend=0)
    sums, start = PrefixHash(data), begin + anchor
    order = suffix_order(data, sums, start, end)
    above, below = order[:-1], order[1:]
    shared = common_extension(sums, start[above], start[below], np.minimum(end[above] - start[above], end[below] - start[below]))
    rows, offsets = [], []
    for before in range(int(anchor.max()) + 1):
        group = np.empty(len(order), np.uint64)
        group[order] = np.cumsum(np.append(0, shared < length - before))
        own = np.flatnonzero((before <= anchor) & (anchor - before < size))
        key = mixed(group[own] + mixed(sums.of(start[own] - before, start[own])))
        by_key = own[np.lexsort((rank[own], key))]
        key = np.sort(key)
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        original = by_key[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        again, original = by_key[~new], original[~new]
        span = np.arange(length) - before
        for at in range(0, len(again), 50_000):
            a, b = again[at : at + 50_000], original[at : at + 50_000]
            same = (data[start[a][:, None] + span] == data[start[b][:, None] + span]).all(axis=1)
            rows.append(a[same])
            offsets.append(anchor[a[same]] - before)
    return np.concatenate(rows), np.concatenate(offsets)


def anchored_blocks(documents: DataFrame, length: int) -> DataFrame:
    """Blocks of all documents; ``anchor`` is null for those that repeat an earlier one nearby.

    Settling repeats among about a million blocks at a time, before any shuffle, keeps even a
    passage that most documents share from piling up in one task.
    """
    names, kinds = ["anchor", "content", "doc_id", "start", "size", "place"], [pa.int64()] * 3 + [pa.int32()] * 3

    def settle(parts: list[np.ndarray]) -> pa.RecordBatch:
        anchor, content, doc_id, *rest = np.concatenate(parts, axis=1)
        order = np.lexsort((rest[0], doc_id, content, anchor))
        again = np.zeros(len(order), bool)
        again[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
        columns = [pa.array(anchor, kinds[0], mask=again), *(pa.array(c, k) for c, k in zip((content, doc_id, *rest), kinds[1:]))]
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if text.is_valid and len(text.as_buffer()) >= length:
                    anchor, content, *rest = blocks_of(text.as_py(), length)
                    parts.append(np.stack([anchor, content, np.full(len(anchor), doc_id), *rest]))
                    rows += len(anchor)
                if rows >= MOST_ROWS:
                    yield settle(parts)
                    parts, rows = [], 0
        if parts:
            yield settle(parts)

    return documents.mapInArrow(cut, "anchor long, content long, doc_id long, start int, size int, place int")


def crowded_anchors(blocks: DataFrame, most_blocks: int) -> DataFrame:
    """Anchors with more than about ``most_blocks`` blocks, by a count of one block in 16.

    The count only decides how an anchor's strings are compared, never whether.
    """
    counted = blocks.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(16)) == 0).groupBy("anchor").count()
    return counted.where(F.col("count") > most_blocks / 16).select("anchor")


def repeats_one_by_one(documents: DataFrame, blocks: DataFrame, length: int, work: Workspace) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of every string in the blocks that also starts earlier in them.

    Strings are told apart by 128-bit BLAKE2 digests, for which no two equal ones are known.
    The earliest of each is found by partial aggregation, so no task needs all of an anchor.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for doc_id, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                for b in own:
                    rows += [(hashlib.blake2b(text[at : at + length], digest_size=16).digest(), doc_id, at) for at in range(b["start"], b["start"] + b["size"])]
                    if len(rows) >= STRINGS_PER_BATCH:
                        yield table(rows)
                        rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.binary(), pa.int64(), pa.int32()])], ["string", "doc_id", "start"])

    by_document = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("blocks"))
    strings = work.save(documents.join(by_document, "doc_id").mapInArrow(digests, "string binary, doc_id long, start int"), "strings")
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = strings.join(work.save(earliest, "earliest"), "string").where("doc_id <> first.doc_id OR start <> first.start")
    return again.select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(documents: DataFrame, length: int = 100, most_blocks: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id`` and ``spans`` of the documents with bytes to remove.

    Texts are taken as UTF-8 bytes, null as empty; one row stands for each id. A byte is removed if it lies
    in a ``length``-byte string that also starts earlier: in a document with a smaller id, or
    before it in the same one. ``spans`` lists maximal runs (start, end) in order.
    Anchors with more than about ``most_blocks`` blocks are compared string by string.
    """
    work = Workspace(documents.sparkSession)
    documents = one_row_per_id(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")))
    blocks = work.save(anchored_blocks(documents, length), "blocks")
    anchored = blocks.where("anchor IS NOT NULL")
    crowded = work.save(crowded_anchors(anchored, most_blocks), "crowded")
    has_crowds = not crowded.isEmpty()
    if has_crowds:
        in_crowds = anchored.join(F.broadcast(crowded), "anchor", "left_semi")
        anchored = anchored.join(F.broadcast(crowded), "anchor", "left_anti")
    group = Window.partitionBy("anchor")
    ordered = group.orderBy("content", "doc_id", "start")
    again = F.coalesce(F.lag("content").over(ordered) == F.col("content"), F.lit(False))
    compared = anchored.select("*", again.alias("again"), (F.min("content").over(group) != F.max("content").over(group)).alias("mixed"))
    shared = work.save(compared.where("again OR mixed").drop("content"), "shared")
    end = F.col("start") + F.col("size") - 1 + length
    settled = blocks.where("anchor IS NULL").select("doc_id", "start", end.alias("end")).unionByName(shared.where("again").select("doc_id", "start", end.alias("end")))
    if has_crowds:
        settled = settled.unionByName(repeats_one_by_one(documents, in_crowds, length, work))

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(b["anchor"], doc_id, b["start"], b["size"], b["place"], text[b["start"] : b["start"] + b["size"] - 1 + length]) for b in own]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names, kinds = ["anchor", "doc_id", "start", "size", "place", "bytes"], [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    open_blocks = shared.where("NOT again")
    by_document = open_blocks.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "place")).alias("blocks"))
    cut = documents.join(by_document, "doc_id").mapInArrow(excerpts, "anchor long, doc_id long, start int, size int, place int, bytes binary")

    def search(table: pa.Table) -> pa.Table:
        doc_id, start, size, place = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "size", "place"))
        rank = np.empty(len(doc_id), np.int64)
        rank[np.lexsort((start, doc_id))] = np.arange(len(doc_id))
        row, offset = repeated_strings(table.column("bytes").to_pylist(), place, size, rank, length)
        order = np.lexsort((offset, row))
        row, first = row[order], start[row[order]] + offset[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1))[: len(row)])
        last = np.append(new[1:], len(row)) - 1
        return pa.table({"doc_id": doc_id[row[new]], "start": first[new].astype(np.int32), "end": (first[last] + length).astype(np.int32)} if len(row) else {"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int32()), "end": pa.array([], pa.int32())})

    buckets = -(-open_blocks.count() // BUCKET_ROWS) or 1
    found = cut.groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(search, "doc_id long, start int, end int")
    spans = settled.unionByName(found).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [merged([(s["start"], s["end"]) for s in spans]) for spans in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], span_kind)], ["doc_id", "spans"])

    span_kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return spans.mapInArrow(join_runs, "doc_id long, spans array<struct<start: int, end: int>>")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    runs = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def kept_bytes(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """A text without the given runs."""
    edges = [0, *(edge for s in spans for edge in (s["start"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents, all columns, with repeated bytes cut from their texts.

    Characters that a cut splits go whole. Documents with nothing but white space left after
    a cut are dropped, untouched ones and rows without an id stay. ``n_chars``, if it is
    there, is the new length.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([kept_bytes(t.encode(), s).decode(errors="ignore") for t, s in zip(texts, spans)], dtype=object)

    work = Workspace(documents.sparkSession)
    spans = work.save(repeated_spans(documents, length).withColumnRenamed("spans", "__spans"), "spans")
    joined = one_row_per_id(documents).join(spans, "doc_id", "left")
    changed = joined.where("__spans IS NOT NULL").withColumn("text", cut("text", "__spans")).where(F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    parts = [joined.where("__spans IS NULL"), changed]
    return parts[0].select(documents.columns).unionByName(parts[1].select(documents.columns)).unionByName(documents.where("doc_id IS NULL"))


def removal_digests(documents: DataFrame, length: int = 100) -> DataFrame:
    """Per document id: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``spans``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept = kept_bytes(text or b"", spans or [])
                rows.append((len(text or b""), len(text or b"") - len(kept), len(spans or []), hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds)), batch.column(2)], names)

    names, kinds = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"], [pa.int64()] * 3 + [pa.string()]
    texts = one_row_per_id(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: int, end: int>>"
    return texts.join(repeated_spans(documents, length), "doc_id", "left").mapInArrow(digest, schema)
