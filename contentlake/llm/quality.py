"""Text quality by positive-unlabelled learning.

Only good documents are trusted as labels; all other web text is a mixture of good and bad.
A linear model over binned text statistics minimises the non-negative unbiased risk, which
estimates the error on bad text from the mixture minus the known share of good text, and
never lets that estimate fall below zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.samples import sample_ids, with_texts

STATISTICS = (
    "log_bytes", "upper_share", "digit_share", "stop_share", "mark_share", "symbol_share", "newline_share", "non_ascii_share",
    "log_words", "word_length", "distinct_share", "repeat_share", "top_word_share", "single_share", "distinct_line_share",
)
BINS = 12


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per statistic, a weight per bin, and the intercept."""

    edges: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one text; a null or empty text has them all at 0."""
    data = (text or "").encode("utf-8", "replace")
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, size, n = byte[65:91].sum(), byte[97:123].sum(), len(data), len(words)
    counts, lines = Counter(words), text.split("\n")
    marks = byte[[33, 63]].sum()
    stops = byte[[44, 46, 58, 59]].sum()
    ascii_rest = byte[33:127].sum() - upper - lower - byte[48:58].sum() - marks - stops
    return [
        np.log1p(size), upper / max(1, upper + lower), byte[48:58].sum() / size, stops / n, marks / n, ascii_rest / n, byte[10] / n, byte[128:].sum() / size,
        np.log1p(n), size / n, len(counts) / n, sum(map(eq, words, words[1:])) / n, max(counts.values()) / n,
        sum(len(w) == 1 for w in counts) / len(counts), len(set(lines)) / len(lines),
    ]


def binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Index of each row's bin per statistic, numbered across all statistics."""
    own = np.stack([np.searchsorted(e, v, side="right") for e, v in zip(edges, values.T)], axis=1)
    return own + np.arange(len(edges)) * (edges.shape[1] + 1)


def fit_nonnegative_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, n_weights: int, steps: int = 1500, rate: float = 0.2, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative risk with the logistic loss.

    Where the estimated risk on bad text is negative, the step raises it instead, which
    keeps the model from fitting the unlabelled rows one by one.
    """
    w, first, second = np.zeros(n_weights + 1), np.zeros(n_weights + 1), np.zeros(n_weights + 1)
    margin = lambda rows: w[:-1][rows].sum(axis=1) + w[-1]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def gradient(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(rows.ravel(), np.repeat(slope, rows.shape[1]), n_weights), slope.sum()) / len(rows)

    for step in range(1, steps + 1):
        zp, zu = margin(positive), margin(unlabelled)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad = gradient(unlabelled, sigmoid(zu)) - prior * gradient(positive, sigmoid(zp))
        good = prior * gradient(positive, sigmoid(zp) - 1)
        g = (good + bad if bad_risk >= 0 else -bad) + decay * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> QualityModel:
    """Fit on at most ``sample_rows`` trusted good documents and as many unlabelled ones.

    ``labels`` holds ``doc_id`` and ``quality`` of the rows to learn from. The share of good
    text (the class prior) is that among them, kept within 0.02 and 0.98. If none is good,
    every text will score 0.5.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "values": [text_statistics(t) for t in batch["text"]]})

    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    good = sample_ids(known.where("quality = 1").select("doc_id"), sample_rows).withColumn("good", F.lit(True))
    mixed = sample_ids(documents.where("doc_id IS NOT NULL").select("doc_id"), sample_rows).withColumn("good", F.lit(False))
    share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    rows = with_texts(documents, good.unionByName(mixed)).select("good", "text").mapInPandas(measure, "good boolean, values array<double>").toPandas()
    if not share or not rows["good"].any():
        return QualityModel(np.zeros((len(STATISTICS), 0)), np.zeros(len(STATISTICS)), 0.0, 0.5)
    values, is_good = np.stack(rows["values"].to_numpy()), rows["good"].to_numpy(bool)
    prior = float(np.clip(share, 0.02, 0.98))
    edges = np.quantile(values[~is_good], np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    tails = np.quantile(values[~is_good], [0.01, 0.03, 0.97, 0.99], axis=0).T
    edges = np.sort(np.concatenate([edges, tails], axis=1), axis=1)
    bins = binned(values, edges)
    weights, intercept = fit_nonnegative_risk(bins[is_good], bins[~is_good], prior, edges.size + len(edges))
    return QualityModel(edges, weights, intercept, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document's whole text.

    Null and empty texts get the score of an empty text. One row per input row.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bins = binned(np.array([text_statistics(t) for t in batch["text"]]), model.edges)
                z = model.weights[bins].sum(axis=1) + model.intercept
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")
