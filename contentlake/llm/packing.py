"""Documents packed into token sequences of fixed length by exact complements and best fit.

Only how many pieces there are of each length decides the packing. So the plan is made from
those counts, a table bounded by the sequence length: combinations of one, two or three
lengths that exactly fill a gap are used up first, then the rest goes where it fits best.
Pieces are then numbered within their length where they lie, and looked up in the plan.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contentlake.llm.storage import Workspace

# How byte-level BPE splits a text before merging, in this order of preference.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE file whose merges are in order of id."""
    tokenizer, letters = Tokenizer.from_file(tokenizer_file), byte_of_letter()
    special = {t.content: number for number, t in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(letters[c] for c in token): number for token, number in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first one with the remainder."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool, special_as_text: bool) -> DataFrame:
    """Pieces of every document's token ids, each document followed by ``end_id``.

    ``task`` and ``nth`` number the pieces of one length within the task that made them.
    ``ids`` holds the token ids as little-endian 32-bit numbers, or is null.
    """

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task = load_encoding(tokenizer_file), TaskContext.get().partitionId()
        encode = encoding.encode_ordinary if special_as_text else lambda text: encoding.encode(text, allowed_special="all")
        made = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = array("I", [*encode(text or ""), end_id]).tobytes()
                for piece, (start, length) in enumerate(cut(len(data) // 4, capacity)):
                    own = data[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), task, made[length], own if with_ids else None))
                    made[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(tokenize, schema)


class SumIndex:
    """Which one, two or three of the available lengths add up to a sum.

    For every sum it remembers the first pair and the first third length not yet ruled out.
    Lengths only run out, so an entry passed once never has to be looked at again.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.small = np.ones(len(left), np.int64)
        self.third = np.arange(len(left)) // 3

    def pair(self, total: int, used: tuple[int, ...]) -> tuple[int, int] | None:
        """Two lengths that are available besides those in ``used``."""
        left, small = self.left, int(self.small[total])
        while 2 * small <= total and not (left[small] and left[total - small]):
            small += 1
        self.small[total] = small
        for small in range(small, total // 2 + 1):
            found = (total - small, small)
            if all(left[n] >= (*found, *used).count(n) for n in found):
                return found
        return None

    def fill(self, gap: int, used: tuple[int, ...]) -> tuple[int, ...] | None:
        """One, two or three lengths that exactly fill the gap."""
        if self.left[gap] > used.count(gap):
            return (gap,)
        if found := self.pair(gap, used):
            return found
        while self.third[gap] and not self.left[self.third[gap]]:
            self.third[gap] -= 1
        for third in range(int(self.third[gap]), 0, -1):
            if self.left[third] > used.count(third) and (found := self.pair(gap - third, (*used, third))):
                return (*found, third)
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences, as lengths and how many sequences hold just these.

    ``counts[n]`` is the number of pieces of length n; its last index is the capacity.
    """
    left, capacity, plan = counts.astype(np.int64).copy(), len(counts) - 1, []
    left[0] = 0
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    sums = SumIndex(left)
    for length in range(capacity - 1, 0, -1):
        while left[length] > 0:
            found = sums.fill(capacity - length, (length,))
            if not found:
                break
            content = (length, *found)
            times = int(min(left[n] // content.count(n) for n in content))
            for n in content:
                left[n] -= times
            plan.append((content, times))
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity - 1, 0, -1):
        while left[length] > 0:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = capacity // length
                times = int(left[length] // each) or 1
                each = int(min(each, left[length]))
                content = (length,) * each
            else:
                content, times = open_by_gap[gap].pop()
                used = int(min(times, left[length]))
                if used < times:
                    open_by_gap[gap].append((content, times - used))
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                content, times, each = (*content, length), used, 1
            left[length] -= times * each
            open_by_gap.setdefault(capacity - sum(content), []).append((content, times))
    return plan + [group for groups in open_by_gap.values() for group in groups]


def slots(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """Where the n-th piece of each length goes: ranges of n, sorted by length and n.

    ``key`` is length << 40 plus the range's first n.
    """
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for content, times in plan:
        offset = 0
        for length in content:
            rows.append(((length << 40) + int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    key, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return {"key": key, "sequence": first, "offset": offset}


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False, special_as_text: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and ``ids`` if asked for.
    Null and empty texts hold ``end_id`` alone; repeated rows are packed each. Only documents
    longer than the capacity are cut. ``tokenizer_file`` must be readable on all executors.

    A text that holds the name of one of the tokenizer's control tokens, such as its end of text, gets that
    token's id there. ``special_as_text`` gives it the ids of ordinary letters instead, so that no
    document can fake a control token in training data.
    """
    work = Workspace(documents.sparkSession)
    pieces = work.save(token_pieces(documents, tokenizer_file, end_id, capacity, with_ids, special_as_text), "pieces")
    made = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in made.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = slots(plan_sequences(counts), capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = made.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(starts, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("earlier"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = (batch["length"].to_numpy(np.int64) << 40) + batch["nth"].to_numpy(np.int64)
            at = np.searchsorted(plan["key"], key, side="right") - 1
            yield batch.drop(columns="nth").assign(sequence_id=plan["sequence"][at] + key - plan["key"][at], offset=plan["offset"][at])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = dict(pieces.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns) + ", sequence_id long, offset long"
    return numbered.select(*columns, "nth").mapInPandas(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id``, ``doc_ids`` and ``ids`` of every sequence, from pieces placed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda data, p: F.concat(data, p["ids"]))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
