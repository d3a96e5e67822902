"""Benchmark items that occur in documents, exactly or with a few edits.

An item with at most k edits, cut into k + 1 pieces, keeps at least one piece unchanged. So
exact hits of pieces find every candidate place, and bit-parallel edit distance verifies it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")


def normalised(text: str | None) -> str:
    """Lower-cased words between single blanks, with a blank at both ends."""
    return f" {' '.join(WORDS.findall((text or '').lower()))} "


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(pattern: str, text: str) -> int:
    """Least edit distance between the pattern and any substring of the text.

    Myers' bit-parallel algorithm: one column of the distance matrix is two bit vectors of
    its vertical differences.
    """
    size = len(pattern)
    every, last = (1 << size) - 1, 1 << (size - 1)
    where = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    up, down, distance = every, 0, size
    best = size
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(diagonal | rise) & every, rise & diagonal
    return best


def item_index(items: list[tuple[int, str]], error_rate: float) -> tuple[ahocorasick.Automaton, dict[int, tuple[str, int]]]:
    """An automaton of all pieces, and each item's normalised text and edit budget."""
    known, places = {}, defaultdict(list)
    for number, (_, text) in enumerate(items):
        item = normalised(text)
        if item.strip():
            known[number] = item, int(error_rate * len(item))
            for offset, piece in pieces(*known[number]):
                places[piece].append((number, offset + len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, where in places.items():
        automaton.add_word(piece, where)
    automaton.make_automaton()
    return automaton, known


def items_in(text: str | None, automaton: ahocorasick.Automaton, known: dict[int, tuple[str, int]]) -> dict[int, int]:
    """Items found in a text within their budgets, with the least distance of each."""
    if not text or not known:
        return {}
    text, found, tried = normalised(text), {}, set()
    for end, places in automaton.iter(text):
        for number, offset in places:
            item, budget = known[number]
            start = end + 1 - offset
            # Hits whose starts lie within one budget share a window widened by it.
            slot = number, start // (budget + 1)
            if found.get(number) == 0 or slot in tried:
                continue
            tried.add(slot)
            low = slot[1] * (budget + 1)
            distance = least_distance(item, text[max(0, low - budget) : low + len(item) + 2 * budget + 1])
            if distance <= budget:
                found[number] = min(distance, found.get(number, distance))
    return found


def blocks_of(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= most_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, most_chars: int = 20_000_000) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` of every benchmark item in every document.

    Case, punctuation and spacing don't count. An item may differ by ``error_rate`` of its
    length in edits; ``distance`` is the least number of edits. Items without a word match
    nothing, and null or empty documents hold none. The benchmark reaches the tasks in
    blocks of about ``most_chars`` characters, with one pass over the documents for each.
    """
    schema = "doc_id long, item_id long, distance int"

    def pass_over(items: list[tuple[int, str]]) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton, known = item_index(items, error_rate)
            for batch in batches:
                rows = [(d, items[n][0], e) for d, t in zip(batch["doc_id"], batch["text"]) for n, e in items_in(t, automaton, known).items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"])

        return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, schema)

    found = documents.sparkSession.createDataFrame([], schema)
    for items in blocks_of(benchmark, most_chars):
        found = found.unionByName(pass_over(items))
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, most_chars: int = 20_000_000) -> DataFrame:
    """The documents, all columns, that hold no benchmark item; matching is the same."""

    def is_clean(items: list[tuple[int, str]]) -> Callable[[str], Column]:
        @F.pandas_udf("boolean")
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton, known = item_index(items, error_rate)
            for texts in batches:
                yield texts.map(lambda t: not items_in(t, automaton, known)).astype(bool)

        return clean

    for items in blocks_of(benchmark, most_chars):
        documents = documents.where(is_clean(items)("text"))
    return documents
