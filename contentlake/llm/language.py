"""Language identification by rank-order n-gram profiles.

A language's profile ranks the most frequent letter n-grams of its training texts. A
document is ranked the same way, and the distance to a profile is the sum of how far each
of its n-grams is out of place there; an n-gram that the profile lacks costs the full
profile length. The nearest profile names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.llm.samples import sample_ids_per, with_texts
from contentlake.llm.storage import use_small_batches

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4


@dataclass(frozen=True)
class Profiles:
    """Per language, n-gram keys in ascending order and the rank of each."""

    languages: list[str]
    keys: list[np.ndarray]
    ranks: list[np.ndarray]
    size: int


def letter_runs(text: str) -> list[str]:
    """Runs of letters. Word characters also include numbers that are no digits, such as fractions."""
    runs = WORDS.findall(text)
    return runs if "".join(runs).isalpha() else "".join(c if c.isalpha() else " " for c in text).split()


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 4-gram keys of a text's lower-cased letters, and their counts.

    Every run of other characters counts as one blank. Keys are 64-bit polynomial hashes.
    """
    words = letter_runs(text.lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    grams, key = [codes[codes != 32]], codes
    for n in range(2, min(LONGEST_GRAM, len(codes)) + 1):
        key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        grams.append(key)
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent keys, most frequent first, ties by key."""
    if len(keys) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        keys, counts = keys[keep], counts[keep]
    return keys[np.argsort(-counts, kind="stable")][:size]


def fit_profiles(documents: DataFrame, training: DataFrame, size: int = 400, sample_rows: int = 20_000) -> Profiles:
    """Learn one profile per language from ``training`` (doc_id, lang).

    Rows without a language are left out. A language with over ``sample_rows`` rows learns
    from about as many of them, chosen by a hash of the id; rarer ones learn from all. If no
    training text has a letter, there are no profiles.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [gram_counts(t) for t in texts if t]
                if found:
                    keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                    n = np.bincount(place, np.concatenate([c for _, c in found]), len(keys))
                    yield pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": n.astype(np.int64)})

    use_small_batches(documents.sparkSession)
    chosen = sample_ids_per(training.where("lang IS NOT NULL").select("doc_id", "lang"), "lang", sample_rows)
    counts = with_texts(documents, chosen).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order) - 1)
    rows = ranked.where(F.col("rank") < size).select("lang", "gram", "rank").toPandas()
    languages, keys, ranks = [], [], []
    for lang, own in sorted(rows.groupby("lang")):
        key = own["gram"].to_numpy(np.int64).view(np.uint64)
        order_of_key = np.argsort(key)
        languages.append(lang)
        keys.append(key[order_of_key])
        ranks.append(own["rank"].to_numpy(np.int64)[order_of_key])
    return Profiles(languages, keys, ranks, size)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language with the least out-of-place distance, and 1 - distance / greatest distance.

    Ties go to the first language by name. Texts that are null or have no letter are
    undetermined, with score 0; so are all texts if there are no profiles.
    """
    top = most_frequent(*gram_counts(text or ""), profiles.size)
    if not len(top) or not profiles.languages:
        return UNDETERMINED, 0.0
    place, best = np.arange(len(top)), None
    for lang, keys, ranks in zip(profiles.languages, profiles.keys, profiles.ranks):
        at = np.minimum(np.searchsorted(keys, top), len(keys) - 1)
        distance = int(np.where(keys[at] == top, np.abs(ranks[at] - place), profiles.size).sum())
        if best is None or distance < best[1]:
            best = lang, distance
    return best[0], 1 - best[1] / (len(top) * profiles.size)


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text.

    One row per input row, repeated rows included; other columns are ignored.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [nearest_language(t, profiles) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(identify, "doc_id long, lang_pred string, score double")


def without_undetermined(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents, all columns, whose texts show n-grams of a known language.

    Texts without a letter go, and those none of whose frequent n-grams any profile holds.
    """

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: nearest_language(t, profiles)[1] > 0).astype(bool)

    return documents.where(known("text"))
