"""Importance resampling against a plain Python version."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import resampling
from tillhouse.llm.words import text_slices

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def _expected(docs, target, percent, min_words):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(_features(text)[1])
    for text in target:
        wanted.update(_features(text)[1])
    n, m = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((source[b] + 1) * (m + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        words, buckets = _features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {id(r): i for i, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((*map(repr, r[:4]), repr(ranks.get(id(r)))) for r in rows)


def _found(drawn):
    return sorted(tuple(map(repr, r)) for r in drawn.collect())


@pytest.mark.parametrize("percent, min_words", [(25, 3), (100, 0), (0, 1)])
def test_odd_texts_as_in_plain_python(spark, percent, min_words):
    # Made up: other scripts, one giant word, control characters, repeated rows and ids.
    texts = ["Der Hund und die Katze", "", None, "über ÄRGER 12 a", "x" * 700 + " y " + "é" * 200, "a\x00b\x7fc d", "日本語 の テキスト", "one " * 5000, "-- !!"]
    docs = [(i, t) for i, t in enumerate(texts * 4)] + [(None, "no id at all here"), (3, texts[3]), (3, texts[3]), (-5, "the dog and the cat")]
    target = ["the dog and the cat", "und die Katze", None, ""]
    found = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, min_words=min_words,
    )
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert _found(found) == _expected(docs, target, percent, min_words)


def test_slices_of_a_batch_are_hashed_alike():
    texts = [None if i % 7 == 0 else f"Ärger {'Wort ' * (i % 40)} {i} 日本" for i in range(2000)]
    batch, hasher = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]), resampling.FeatureHasher()
    found = []
    for part in text_slices(batch, most=3000):
        words, pairs, cuts = hasher(part["text"])
        found += [sorted([*words[a:b], *pairs[a:b][:-1]]) for a, b in zip(cuts, cuts[1:])]
    assert found == [sorted(_features(t)[1]) for t in texts]


def test_ties_go_to_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(resampling, "gumbel_noise", lambda doc_id, seed: F.lit(0))
    docs = spark.createDataFrame([(i, "same words here") for i in [5, -3, 9, 2**62, 7, -(2**62), None]], "doc_id long, text string")
    found = resampling.resample(docs, docs, percent=60, min_words=1)
    assert [r.doc_id for r in found.where("rank is not null").orderBy("rank").collect()] == [-(2**62), -3, 5, 7]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).collect() == []
    assert resampling.resample(docs, docs.limit(0), percent=100, min_words=1).first().rank == 1


def test_kth_highest(spark):
    rows = spark.createDataFrame([(v,) for v in [-(2**60), -5, -5, 0, 3, 3, 3, 2**61]], "v long")
    values = sorted((r.v for r in rows.collect()), reverse=True)
    assert [resampling.kth_highest(rows, "v", k) for k in range(1, 9)] == values
