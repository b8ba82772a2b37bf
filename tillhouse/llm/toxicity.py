"""Toxic passages by maximum-scoring segments.

Words are scored by the log-odds of toxic against clean documents, with an informative Dirichlet prior from both together and
at the low end of their confidence interval, so that words seen a few times say little. Every word costs the same, so
weak words count only beside others. A linear scan then finds all maximal segments: runs of words whose score can't be
raised at either end. How surprising a segment is depends on the text's length as for the largest of many scores (its
E-value); a document's evidence is what its segments add up to on that scale, turned into a probability by a logistic
fit. The cost of a word is the one with which that fit explains the labels best: few labels leave all words weak and
need a low one, many labels make toxic words stand out and need a high one against chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import word_values

#: Labelled rows that a model is fitted on at most, chosen by hash.
FIT_ROWS = 20_000
LEAST_DOCUMENTS = 3
PRIOR = 500.0
#: Standard errors that a score is lowered by.
CAUTION = 1.96
#: What a word may cost, in log-odds.
COSTS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
#: The least a word scores after its cost, known or not.
FLOOR = -0.5
PREFIXES = (4, 5, 6)
TEXTS_AT_ONCE = 1000
#: Words that a task keeps the scores of.
KNOWN_WORDS = 250_000
_OTHER = re.compile(r"[\W\d_]+")


@dataclass
class ToxicityModel:
    """Log-odds of words and of their first letters (``abcd*``), slope and shift of the logistic fit, and a word's cost."""

    odds: dict[str, float]
    slope: float = 1.0
    shift: float = 0.0
    cost: float = COSTS[0]

    def word(self, word: str) -> float:
        found = [self.odds[f] for f in _features(word) if f in self.odds] if self.odds else []
        return max(found) if found else -np.inf

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30)))


def _features(word: str) -> list[str]:
    """A word's letters, and its first letters, which endings leave alone."""
    letters = word if word.isalpha() else _OTHER.sub("", word)
    return [letters, *(letters[:n] + "*" for n in PREFIXES if len(letters) > n)] if letters else []


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), left to right, in linear time.

    Each new positive run is merged with earlier candidates for as long as that raises their score. Words between two
    positive ones are summed up first, so the scan takes as many steps as there are positive words.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum up to the end
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, end, upto = i, sums[i], i + 1, sums[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= upto:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, before, upto))
    return [(a, b, float(upto - before)) for a, b, before, upto in found]


def _evidence(found: list[tuple[int, int, float]], words: int) -> float:
    """The segments' scores on the scale of E-values: 0 without any, larger the less likely they are by chance."""
    return float(np.log1p(sum(np.exp(min(s, 50.0)) for _, _, s in found) / max(words, 1))) if found else 0.0


def _scores(odds: np.ndarray, cost: float) -> np.ndarray:
    return np.maximum(odds - cost, FLOOR)


def _texts_with_evidence(scores: np.ndarray, cuts: np.ndarray) -> list[int]:
    return np.unique(np.searchsorted(cuts, np.flatnonzero(scores > 0), "right") - 1).tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, evidence, score (0 to 1) and passages (text, score).

    Null and empty texts have no passages and the score of a text without evidence. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    passage = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        own = shared.value

        def value(word: str) -> float:
            if word not in known:
                known[word] = own.word(word)
            return known[word]

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = part["text"].to_pylist()
                odds, cuts = word_values(texts, value)
                scores = _scores(odds, own.cost)
                evidence, passages = np.zeros(len(texts)), [[] for _ in texts]
                for i in _texts_with_evidence(scores, cuts):
                    found = segments(scores[cuts[i] : cuts[i + 1]])
                    evidence[i] = _evidence(found, int(cuts[i + 1] - cuts[i]))
                    words = re.split(r"\s+", texts[i])
                    passages[i] = [{"text": " ".join(words[a:b]), "score": s} for a, b, s in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(evidence), pa.array(own.probability(evidence)), pa.array(passages, passage)],
                    ["doc_id", "evidence", "score", "passages"],
                )

    schema = f"doc_id {kind}, evidence double, score double, passages array<struct<text: string, score: double>>"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, schema)


def _evidence_by_cost(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each row of ``docs`` (text, toxic): toxic, and the evidence at each of ``COSTS``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                odds, cuts = word_values(part["text"].to_pylist(), shared.value.word)
                evidence = np.zeros((part.num_rows, len(COSTS)))
                for k, cost in enumerate(COSTS):
                    scores = _scores(odds, cost)
                    for i in _texts_with_evidence(scores, cuts):
                        evidence[i, k] = _evidence(segments(scores[cuts[i] : cuts[i + 1]]), int(cuts[i + 1] - cuts[i]))
                yield pa.RecordBatch.from_arrays([part["toxic"].cast(pa.int64()), pa.array(list(evidence), pa.list_(pa.float64()))], ["toxic", "evidence"])

    return docs.select(F.col("text").cast("string").alias("text"), "toxic").mapInArrow(score, "toxic long, evidence array<double>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Labels without an id or value are left out; of several for one id the highest counts. Without toxic documents no word
    is evidence.
    """
    sample = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic > 0].update({f for w in set((text or "").lower().split()) for f in _features(w)})
                seen[toxic > 0][""] += 1
        features = list(seen[0] | seen[1])
        counts = [pa.array([c[f] for f in features], pa.int64()) for c in seen]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), *counts], ["feature", "clean", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "feature string, clean long, toxic long")
    totals = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = totals.where((F.col("toxic") >= LEAST_DOCUMENTS) | (F.col("feature") == "")).toPandas().set_index("feature")
    if "" not in found.index or not found.toxic.get("") or not found.clean.get(""):
        return ToxicityModel({}, 0.0, -10.0)
    clean, toxic = found.clean.pop(""), found.toxic.pop("")
    found = found.drop(index="")
    prior = PRIOR * (found.clean + found.toxic) / (clean + toxic) / max(1.0, PRIOR / (clean + toxic) ** 0.5)
    a, b = found.toxic + prior, found.clean + prior
    mass = prior / ((found.clean + found.toxic) / (clean + toxic))
    odds = np.log(a / (toxic + mass - a)) - np.log(b / (clean + mass - b))
    low = odds - CAUTION * np.sqrt(1 / a + 1 / b)
    odds = {f: float(s) for f, s in low[low > COSTS[0] + FLOOR].items()}  # the others score the floor at any cost
    scored = _evidence_by_cost(labelled, ToxicityModel(odds)).toPandas()
    evidence, truth = np.stack(scored.evidence), (scored.toxic > 0).to_numpy(float)
    models = [ToxicityModel(odds, *_logistic(e, truth), cost) for e, cost in zip(evidence.T, COSTS)]
    misfits = [-np.log(np.where(truth > 0, p, 1 - p)).sum() for p in (m.probability(e) for m, e in zip(models, evidence.T))]
    return models[int(np.argmin(misfits))]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift by Newton's method, with a weak pull to zero that keeps separable data finite."""
    inputs, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + 1e-3 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5.0 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])
