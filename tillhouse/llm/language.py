"""Language of every word by a linear-chain conditional random field.

A word's features are its affixes, its letter n-grams and the word itself; learned transitions tie neighbouring words
together, so text that switches between languages is labelled run by run. Forward-backward gives each word's
probabilities. Texts are handled many at once, one position of all of them per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import coded_words

#: Labelled rows that a model is fitted on at most, chosen by hash.
FIT_ROWS = 1_000
FEATURE_BITS = 18
ROUNDS = 15
RATE = 0.5
TEXTS_AT_ONCE = 500
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, a row of weights per hashed feature and the weights of moving from one language to the next."""

    languages: list[str]
    features: np.ndarray
    moves: np.ndarray


def _hashed(*parts: np.ndarray) -> np.ndarray:
    """Numbers put together to one feature each."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = (out + part.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return (out >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, where each word's begin, and which words have letters.

    Letters are taken as bytes between ``<`` and ``>``. Each byte has two features, the pair and the triple that start
    with it; where those would run into the next word stand the word itself, its first four bytes and its last four.
    """
    kept = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words]
    letters = np.fromiter(map(bool, kept), bool, len(kept))
    text = np.frombuffer("".join([f"<{w}>" for w in kept]).encode(), np.uint8)
    ends = np.flatnonzero(text == ord(">"))
    starts = np.append(0, ends[:-1] + 1)
    ahead = np.concatenate([text, np.zeros(3, np.uint8)])
    one, two, three, four = (ahead[k : k + len(text)] for k in range(4))
    found = np.stack([_hashed(one, two), _hashed(one, two, three)], 1)
    places = np.arange(len(text), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(text * _hashed_places(places - np.repeat(starts, ends - starts + 1).astype(np.uint64))))
    found[ends, 0] = _hashed(sums[ends + 1] - sums[starts])
    found[ends, 1] = _hashed(*(text[np.maximum(ends - k, starts)] for k in range(1, 5)))
    found[ends - 1, 1] = _hashed(one[starts], two[starts], three[starts], four[starts], three[starts])
    return found.ravel(), 2 * starts, letters


def _hashed_places(places: np.ndarray) -> np.ndarray:
    """An odd factor for each place in a word."""
    factors = (places + np.uint64(1)) * np.uint64(0xC4CEB9FE1A85EC53)
    return (factors ^ (factors >> np.uint64(31))) | np.uint64(1)


def _steps(cuts: np.ndarray) -> Iterator[np.ndarray]:
    """For each position: the words at it, of all texts that reach it, longest text first."""
    sizes = np.diff(cuts)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = cuts[:-1][order], sizes[order]
    reach = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    for t, n in enumerate(reach.tolist()):
        yield first[:n] + t


def probabilities(emissions: np.ndarray, moves: np.ndarray, cuts: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Each word's probability of each label, by forward-backward over every text at once.

    ``emissions`` has a row of scores per word, ``cuts`` the bounds of the texts. With ``pairs`` the expected moves between labels
    are added to it.
    """
    local = emissions - emissions.max(axis=1, keepdims=True)
    np.exp(local, out=local)
    step, forward, steps = np.exp(moves), np.empty_like(local), list(_steps(cuts))
    last = None
    for at in steps:
        now = local[at] if last is None else (last[: len(at)] @ step) * local[at]
        last = now / now.sum(axis=1, keepdims=True)
        forward[at] = last
    ahead = np.zeros((0, local.shape[1]))
    for t in range(len(steps) - 1, -1, -1):
        at = steps[t]
        behind = np.ones((len(at), local.shape[1]))
        if len(ahead):
            behind[: len(ahead)] = ahead @ step.T
            if pairs is not None:
                joint = forward[at[: len(ahead)], :, None] * step * ahead[:, None, :]
                pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        ahead = behind * local[at]
        ahead /= ahead.sum(axis=1, keepdims=True)
        own = forward[at] * behind
        forward[at] = own / own.sum(axis=1, keepdims=True)
    return forward


def fit_language(docs: DataFrame, rows: int = FIT_ROWS) -> LanguageModel:
    """A model from at most ``rows`` rows of ``docs`` (doc_id, text, lang); rows without text or lang are left out.

    Training texts are put in rows of several, in random order, so that the model also learns how rarely languages change.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    place = F.xxhash64("doc_id")
    last = known.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]  # no texts are sorted
    sample = known.where(place <= F.lit(last)).limit(rows).toPandas().sort_values(["doc_id", "text"])
    sample = sample.sample(frac=1, random_state=0)
    languages = sorted(sample.lang.unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))
    words, codes, cuts = coded_words(list(sample.text))
    found, starts, _ = _features(words)
    truth = np.repeat(np.searchsorted(languages, sample.lang), np.diff(cuts))
    runs = np.unique(np.append(cuts[:-1:3], cuts[-1]))
    k, size = len(languages), 1 << FEATURE_BITS
    weights, moves = np.zeros((size, k), np.float32), np.zeros((k, k))
    seen, seen_moves = np.full((size, k), 1e-6, np.float32), np.full((k, k), 1e-6)
    inside = np.ones(len(codes), bool)
    inside[runs[:-1]] = False
    true_moves = np.zeros((k, k))
    np.add.at(true_moves, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)
    word_of = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(found))))
    for _ in range(ROUNDS):
        pairs = np.zeros((k, k))
        error = -probabilities(np.add.reduceat(weights[found], starts)[codes], moves, runs, pairs)
        error[np.arange(len(codes)), truth] += 1
        per_word = np.stack([np.bincount(codes, error[:, j], len(words)) for j in range(k)], 1)
        slope = np.stack([np.bincount(found, per_word[word_of, j], size) for j in range(k)], 1)
        seen += slope**2
        weights += (RATE * slope / np.sqrt(seen)).astype(np.float32)
        seen_moves += (true_moves - pairs) ** 2
        moves += RATE * (true_moves - pairs) / np.sqrt(seen_moves)
    return LanguageModel(languages, weights, moves.astype(np.float32))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, lang, score and spans (lang, start, words).

    ``lang`` is the language of most words with letters and ``score`` their mean probability of it; spans are runs of words
    of one language. A null text or one without letters is ``und`` with score 0 and has no spans. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                words, codes, cuts = coded_words(part["text"].to_pylist())
                n = part.num_rows
                best, score, spans = np.full(n, len(own.languages)), np.zeros(n), [[] for _ in range(n)]
                if len(codes) and own.languages:
                    found, starts, letters = _features(words)
                    likely = probabilities(np.add.reduceat(own.features[found], starts)[codes], own.moves, cuts)
                    counted = letters[codes]
                    text = np.repeat(np.arange(n), np.diff(cuts))
                    total = np.bincount(text, counted, n)
                    shares = np.stack([np.bincount(text, p * counted, n) for p in likely.T], 1) / np.maximum(total, 1)[:, None]
                    some = total > 0
                    best[some], score[some] = shares[some].argmax(axis=1), np.minimum(shares[some].max(axis=1), 1)
                    labels = likely.argmax(axis=1)
                    edges = np.union1d(np.flatnonzero(np.diff(labels)) + 1, cuts[:-1][np.diff(cuts) > 0])
                    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(codes)]):
                        if some[text[a]]:
                            spans[text[a]].append({"lang": names[labels[a]], "start": a - int(cuts[text[a]]), "words": b - a})
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(spans, span)], ["doc_id", "lang", "score", "spans"]
                )

    schema = f"doc_id {kind}, lang string, score double, spans array<struct<lang: string, start: int, words: int>>"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(label, schema)
