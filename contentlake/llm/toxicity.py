"""Toxicity scores from a weighted finite-state grammar of clauses.

Words become symbols (insult, threat, target, negation, report, other). Three small
transducers read a clause's symbols: one spots insults and threats aimed at a target, one
softens what a negation governs, one softens what is only reported. Their composition
weighs every match; a document's score grows with the weight of its matched clauses.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.samples import sample_ids, with_texts

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"

# English words of each class. Insults of the corpus and of other languages are learned.
WORDS = {
    INSULT: "idiot moron loser scum trash pathetic stupid worthless disgusting imbecile dumbass bastard asshole bitch cunt retard faggot slut whore".split(),
    THREAT: "kill murder strangle stab shoot hurt destroy beat burn".split(),
    TARGET: "you your yourself he him she her they them u".split(),
    NEGATION: "not never no nobody neither nor without isn't aren't wasn't don't doesn't won't".split(),
    REPORT: "said says wrote writes called claimed reported alleged quoted accused".split(),
}
TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
CLAUSE_ENDS = frozenset(".!?;\n")
STEM = 4


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer over symbols.

    ``arcs`` maps (state, symbol) to (next state, weight); a missing arc keeps the state
    with weight ``idle`` for that state, 1 if not given.
    """

    start: str
    arcs: dict[tuple[str, str], tuple[str, float]]
    idle: dict[str, float] = field(default_factory=dict)

    def step(self, state: str, symbol: str) -> tuple[str, float]:
        return self.arcs.get((state, symbol)) or (state, self.idle.get(state, 1.0))


def compose(parts: list[Transducer]) -> dict[tuple[tuple[str, ...], str], tuple[tuple[str, ...], float]]:
    """The product of transducers that read the same symbols; weights multiply."""
    start = tuple(p.start for p in parts)
    table, todo = {}, [start]
    while todo:
        state = todo.pop()
        for symbol in (*WORDS, OTHER):
            if (state, symbol) not in table:
                steps = [p.step(s, symbol) for p, s in zip(parts, state)]
                after = tuple(s for s, _ in steps)
                table[state, symbol] = after, float(np.prod([w for _, w in steps]))
                todo.append(after)
    return table


ABUSE = Transducer("plain", {("plain", TARGET): ("aimed", 0.0), ("aimed", TARGET): ("aimed", 0.0), ("plain", INSULT): ("plain", 1.0), ("aimed", INSULT): ("aimed", 1.5), ("plain", THREAT): ("threat", 0.0), ("aimed", THREAT): ("threat", 0.0), ("threat", TARGET): ("aimed", 1.0), ("threat", INSULT): ("aimed", 1.5)}, {"plain": 0.0, "aimed": 0.0, "threat": 0.0})
NEGATED = Transducer("open", {("open", NEGATION): ("negated", 1.0), ("negated", INSULT): ("open", 0.4), ("negated", TARGET): ("negated", 0.4)})
REPORTED = Transducer("direct", {("direct", REPORT): ("reported", 1.0)}, {"reported": 0.5})
START = (ABUSE.start, NEGATED.start, REPORTED.start)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult words and stems with weights, and the logistic curve of clause weight."""

    words: dict[str, float]
    stems: dict[str, float]
    slope: float
    intercept: float


def insult_weight(word: str, words: dict[str, float], stems: dict[str, float]) -> float:
    return words.get(word) or stems.get(word[:STEM], 0.0)


def clause_weight(text: str | None, words: dict[str, float], stems: dict[str, float]) -> float:
    """Summed weight of a whole text's matched clauses; 0 for null and empty texts."""
    tokens = TOKENS.findall((text or "").lower())
    if not any(w in words or w[:STEM] in stems or w in THREATS for w in set(tokens)):
        return 0.0
    total, state = 0.0, START
    for token in tokens:
        if token in CLAUSE_ENDS:
            state = START
            continue
        own = insult_weight(token, words, stems)
        state, weight = GRAMMAR[state, INSULT if own else SYMBOLS.get(token, OTHER)]
        total += weight * (own or 1.0)
    return total


GRAMMAR = compose([ABUSE, NEGATED, REPORTED])
THREATS = frozenset(WORDS[THREAT])
SYMBOLS = {w: symbol for symbol, words in WORDS.items() if symbol != INSULT for w in words}


def terms_of(text: str) -> set[str]:
    """Distinct words of a text, and its distinct word stems marked by a final ``*``."""
    words = {w for w in TOKENS.findall(text.lower()) if w not in CLAUSE_ENDS}
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def learn_insults(texts: pd.Series, toxic: pd.Series, clean_terms: Counter, n_clean: int, least: int = 3, depth: int = 3) -> dict[str, float]:
    """Terms that mark toxic texts, by greedy covering.

    A candidate occurs in ``least`` toxic texts or more, at 20 times its rate in clean texts.
    The term found in the most toxic texts with fewer than ``depth`` chosen terms comes
    first. So words that merely stand in copies of one toxic text are left out, once the real
    insults of that text are chosen. Weights are log rate ratios, scaled to at most 1.
    """
    where = defaultdict(set)
    bad = texts[toxic.astype(bool)]
    for i, text in enumerate(bad):
        for term in terms_of(text or ""):
            where[term].add(i)
    ratio = {t: (len(d) / max(1, len(bad))) / ((clean_terms[t] + 0.5) / max(1, n_clean)) for t, d in where.items() if len(d) >= least}
    candidates = {t for t, r in ratio.items() if r >= 20 or (r >= 5 and not clean_terms[t])}
    seen, chosen = Counter(), {}
    while candidates:
        gain = lambda t: (sum(seen[i] < depth for i in where[t]), ratio[t], t.endswith("*"), t)
        best = max(candidates, key=gain)
        if gain(best)[0] < least:
            break
        chosen[best] = min(1.0, float(np.log(ratio[best])) / 4)
        seen.update(where[best])
        candidates.discard(best)
    return chosen


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> ToxicityModel:
    """Learn insults and the score curve from ``labels`` (doc_id, toxic).

    At most ``sample_rows`` toxic rows and as many clean ones are used, chosen by a hash of
    the id. Without toxic rows only the English word list scores.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    chosen = sample_ids(known.where("toxic = 1"), sample_rows).unionByName(sample_ids(known.where("toxic = 0"), sample_rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = Counter(t for text in batch["text"] for t in terms_of(text or ""))
            yield pd.DataFrame({"term": list(terms.keys()), "n": list(terms.values())})

    rows = with_texts(documents, chosen)
    clean = rows.where("toxic = 0")
    bad = rows.where("toxic = 1").select("text").toPandas()
    frequent = clean.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    wanted = documents.sparkSession.createDataFrame([(t,) for t, n in Counter(t for text in bad["text"] for t in terms_of(text or "")).items() if n >= 3] or [("",)], "term string")
    clean_terms = Counter({r["term"]: r["n"] for r in frequent.join(F.broadcast(wanted), "term").toLocalIterator()})
    n_clean = clean.count()
    learned = learn_insults(bad["text"], pd.Series(True, index=bad.index), clean_terms, n_clean)
    words = {w: 1.0 for w in WORDS[INSULT]} | {t: w for t, w in learned.items() if not t.endswith("*")}
    stems = {t[:-1]: w for t, w in learned.items() if t.endswith("*")}

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "weight": [clause_weight(t, words, stems) for t in batch["text"]]})

    weighed = rows.select("toxic", "text").mapInPandas(weigh, "toxic int, weight double").toPandas()
    return ToxicityModel(words, stems, *fit_curve(np.log1p(weighed["weight"].to_numpy(float)), weighed["toxic"].to_numpy(float)))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic curve by Newton's method, classes weighted alike."""
    if len(set(y)) < 2:
        return 3.0, -2.0
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge * w
        hessian = (design * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + ridge * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``clause_weight`` of every document's whole text.

    Null and empty texts have weight 0. One row per input row, repeated rows included.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weight = np.array([clause_weight(t, model.words, model.stems) for t in batch["text"]], dtype=float)
            z = model.slope * np.log1p(weight) + model.intercept
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(z, -30, 30))), "clause_weight": weight})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double, clause_weight double")
