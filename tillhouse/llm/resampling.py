"""Drawing documents so that the sample resembles a target collection (importance resampling).

Every word and pair of neighbouring words falls into one of a fixed number of buckets. Buckets that are more frequent in the target
than in the documents gain weight; a document's weight is the mean gain of its features. Adding Gumbel noise to the weights turns
"take the highest" into a weighted draw without replacement.

The highest scores are found without sorting all documents: counting jobs over the stored scores narrow down the lowest score that
is still drawn, and among documents with just that score the highest doc_id. Only what is drawn is sorted, for its ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import text_slices
from tillhouse.operators.numbering import number_rows
from tillhouse.session import scratch_path

BUCKETS = 10_000
MIN_WORDS = 20
# Everything in ASCII but digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CUTS = 15
_LONGEST = 255


def _appending(length: int) -> np.ndarray:
    """What ``length`` more bytes do to a checksum: a table for each of its four bytes, to be combined by exclusive or."""
    zeros = bytes(length)
    return np.array([[zlib.crc32(zeros, b << (8 * k)) ^ zlib.crc32(zeros) for b in range(256)] for k in range(4)], np.uint32)


class FeatureHasher:
    """CRC-32 buckets of the words and word pairs of many texts at once.

    Words are runs of digits, letters a to z (A to Z count as such) and all characters beyond ASCII. A pair is joined by one space;
    its checksum follows from those of its words, so only distinct words are hashed.
    """

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self._tables = np.stack([_appending(n) for n in range(_LONGEST + 1)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of each word, that of the pair it begins (-1 after a text's last word), and where each text's words begin."""
        split = pc.split_pattern_regex(texts.cast(pa.large_string()).fill_null(""), _BETWEEN_WORDS)
        flat = split.flatten()
        real = pc.greater(pc.binary_length(flat), 0)
        before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
        cuts = before[split.offsets.to_numpy() - split.offsets[0].as_py()]
        coded = flat.filter(real).dictionary_encode()
        words = [w.encode().lower() for w in coded.dictionary.to_pylist()]  # of bytes, this lowers A to Z only
        own = np.array([zlib.crc32(w) for w in words], np.uint32)
        spaced = np.array([zlib.crc32(b" ", zlib.crc32(w)) for w in words], np.uint32)
        sizes = np.array([len(w) for w in words], np.int64)
        at = coded.indices.to_numpy()
        first, second = at[:-1], at[1:]
        start, table = spaced[first], np.minimum(sizes[second], _LONGEST)
        pairs = own[second].copy()
        for k in range(4):
            pairs ^= self._tables[table, k, (start >> np.uint32(8 * k)) & np.uint32(255)]
        for i in np.flatnonzero(sizes[second] > _LONGEST):
            pairs[i] = zlib.crc32(words[second[i]], int(start[i]))
        pairs = np.append(pairs % self.buckets, 0)[: len(at)].astype(np.int64)
        ends = cuts[1:][cuts[1:] > cuts[:-1]] - 1
        pairs[ends] = -1
        return (own % self.buckets)[at].astype(np.int64), pairs, cuts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket; the driver gets one number a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = FeatureHasher(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                words, pairs, _ = hasher(part["text"])
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs + 1, minlength=buckets + 1)[1:]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's share of the target to its share of the source, one added to each count."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    ratios = ((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of each document's features rounded down (none: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own = FeatureHasher(len(shared.value)), np.append(shared.value, 0)  # the last one is for -1
        for batch in batches:
            for part in text_slices(batch):
                words, pairs, cuts = hasher(part["text"])
                sums = np.append(0, np.cumsum(own[words] + own[pairs]))[cuts]
                n = np.diff(cuts)
                features = np.maximum(2 * n - 1, 0)
                columns = [n, features, np.diff(sums) // np.maximum(features, 1)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {key}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Whole thousandths of Gumbel noise, the same for a doc_id whenever it is drawn with the same seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_highest(rows: DataFrame, column: str, k: int) -> int:
    """The ``k``-th highest whole number of a column that has at least ``k``, by counting jobs that narrow it down."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        points = sorted({low + 1 + (high - low - 1) * i // _CUTS for i in range(_CUTS + 1)})
        counts = rows.agg(*[F.count_if(F.col(column) >= F.lit(p)) for p in points]).first()
        reached = sum(n >= k for n in counts)  # counts fall as points rise
        low, high = points[reached - 1] if reached else low, points[reached] - 1 if reached < len(points) else high
    return low


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words so that they resemble the texts of ``target``.

    ``docs`` has doc_id (a whole number) and text, ``target`` text. Returns doc_id, n_features, weight, score and rank for every
    document: 1 for the highest score, ties by smaller doc_id, null for what isn't drawn.

    Null texts, and texts without words, have weight 0 and are never drawn if ``min_words`` is at least 1. Null ids come last among
    ties. Rows that share an id are documents of their own. An empty table gives no rows; with an empty target, documents of
    words that are rare in ``docs`` gain most. Other columns are ignored.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    path = scratch_path(spark, "scores")
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    weigh(docs, gains).select("*", score.alias("score")).write.parquet(path)
    scored = spark.read.parquet(path)
    fit = scored.where(F.col("n_words") >= min_words)
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = percent * fit.count() // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))

    lowest = kth_highest(fit, "score", drawn)
    above = fit.where(F.col("score") > lowest).count()
    early = F.coalesce(F.bitwise_not("doc_id"), F.lit(-(2**63)))  # falls as doc_id rises
    last = kth_highest(fit.where(F.col("score") == lowest).select(early.alias("early")), "early", drawn - above)
    taken = (F.col("n_words") >= min_words) & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (early >= last)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.col("row")]
    best = scored.where(taken).select(*columns, F.monotonically_increasing_id().alias("row"))
    ranked = number_rows(best.repartitionByRange(*order).sortWithinPartitions(*order), "rank").select(
        *columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")  # repeated ids may be one too many
    )
    return ranked.union(scored.where(~taken).select(*columns, F.lit(None).cast("long")))
