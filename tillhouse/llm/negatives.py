"""Mining hard negatives: vectors of another label that score high against an anchor, but clearly lower than its own kind.

Both searches, for an anchor's positives and for its negatives, ask for the highest inner products inside a band of scores, and both
are exact. Vectors are dealt by label and length into shards of bounded size, and anchors go only to shards whose box and length
can hold a score that still matters. There, vectors of about the same length form a bucket with a sorted list for each coordinate.
A score inside the band bounds the angle between two vectors, and so the value that a vector can have in a coordinate: an anchor's
largest coordinates each allow a range of their list, and only vectors in all these ranges are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import stored

SHARD_CELLS = 1 << 22
BUCKET_ROWS = 2048
SAMPLE_ROWS = 2000
FOCUS = 3
#: Products of vectors shorter than this are exact as doubles.
LONGEST = 2.0**26
_LAST_ID = 2**63 - 1
_SLACK = 1e-9


class LengthBucket:
    """Vectors of one label and about the same length, with a sorted list of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        self.vectors, self.ids, self.rows = vectors, ids, rows
        self.shortest, self.longest = lengths.min(), lengths.max()
        directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        self.order = np.argsort(directions, axis=1).astype(np.int32)
        self.lists = np.take_along_axis(directions, self.order, axis=1)

    def feasible(self, values: np.ndarray, length: float, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest value a vector can have in the coordinates where a query's direction has ``values``."""
        least = -1.0 if low == -np.inf else low / max(length * (self.longest if low > 0 else self.shortest), 1e-300)
        most = 1.0 if high == np.inf else high / max(length * (self.shortest if high > 0 else self.longest), 1e-300)
        widest, narrowest = np.arccos(np.clip([least, most], -1, 1))
        own = np.arccos(np.clip(values, -1, 1))
        near = np.maximum(np.maximum(own - widest, narrowest - own), 0)
        far = np.minimum(np.minimum(own + widest, 2 * np.pi - own - narrowest), np.pi)
        return np.cos(far) - _SLACK, np.cos(near) + _SLACK

    def candidates(self, query: np.ndarray, length: float, low: float, high: float) -> np.ndarray:
        """Positions of all vectors that can score from ``low`` to ``high``, and some others."""
        focus = np.argpartition(-np.abs(query), min(FOCUS, len(query)) - 1)[:FOCUS]
        least, most = self.feasible(query[focus] / max(length, 1e-300), length, low, high)
        found = np.zeros(len(self.ids), np.uint8)
        for f, a, b in zip(focus, least, most):
            start, stop = np.searchsorted(self.lists[f], (a, b), "left")
            stop += np.searchsorted(self.lists[f][stop:], b, "right")
            found[self.order[f, start:stop]] += 1
        return np.flatnonzero(found == len(focus))


def _kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, len(scores) - k)[len(scores) - k]


def _search(buckets: list[LengthBucket], query: np.ndarray, own_row: int, lows: np.ndarray, highs: np.ndarray, k: int) -> Iterator[tuple]:
    """(band, ids, scores) of the ``k`` best vectors inside each band, ties by smaller id."""
    length, lows = float(np.sqrt(query @ query)), lows.copy()
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for bucket in buckets:
        low, high = lows.min(), highs.max()
        if length * bucket.longest < low:
            continue
        at = bucket.candidates(query, length, low, high)
        found = bucket.vectors[at] @ query
        good = (found >= low) & (found <= high) & (bucket.rows[at] != own_row)
        if not good.any():
            continue
        ids, scores = np.append(ids, bucket.ids[at[good]]), np.append(scores, found[good])
        for i, high in enumerate(highs):
            inside = scores[scores <= high]
            if len(inside) >= k:
                lows[i] = max(lows[i], _kth(inside, k))
        keep = scores >= lows.min()
        ids, scores = ids[keep], scores[keep]
    for i, (low, high) in enumerate(zip(lows, highs)):
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        first = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
        yield i, ids[first], scores[first]


def _runs(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Neighbouring rows that are equal in ``columns``, with their vectors as a matrix."""
    changed = np.zeros(max(0, batch.num_rows - 1), bool)
    for c in columns:
        changed |= np.diff(batch[c].to_numpy()) != 0
    edges = [0, *np.flatnonzero(changed) + 1, batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            run = batch.slice(a, b - a)
            yield run, run["vector"].flatten().to_numpy().reshape(b - a, -1)


_BOX = "shard int, size int, label long, longest double, low array<double>, high array<double>"


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sides of the box around a shard's vectors of each label, and their greatest length."""
    boxes: dict[tuple, tuple] = {}
    for batch in batches:
        for run, m in _runs(batch, "size", "label"):
            key = run["shard"][0].as_py(), m.shape[1], run["label"][0].as_py()
            longest, low, high = boxes.get(key, (0.0, m[0], m[0]))
            boxes[key] = max(longest, *run["length"].to_pylist()), np.minimum(low, m.min(axis=0)), np.maximum(high, m.max(axis=0))
    if boxes:
        columns = zip(*[(*key, longest, low.tolist(), high.tolist()) for key, (longest, low, high) in boxes.items()])
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [c.split()[0] for c in _BOX.split(", ")])


class Shards:
    """Vectors dealt by label and length, with what is needed to send queries only where they can find something.

    The driver and each task hold a box for each shard and label (16 bytes a dimension: about 16 MB for a billion vectors of 64
    dimensions) and a sample of fixed size, whose scores give each search its first bound.
    """

    def __init__(self, rows: DataFrame):
        spark, order = rows.sparkSession, ["size", "label", "length", "row"]
        cells = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-cells // SHARD_CELLS))
        dealt = rows.withColumn("size", F.size("vector")).repartitionByRange(shards, *order).sortWithinPartitions(*order)
        self.vectors = stored(dealt.withColumn("shard", F.spark_partition_id()))
        boxes = self.vectors.select("shard", "size", "label", "length", "vector").mapInArrow(_boxes, _BOX).collect()
        self.number = 1 + max((b.shard for b in boxes), default=0)
        sample = self.vectors.orderBy(F.xxhash64("row")).select("size", "label", "vector").limit(SAMPLE_ROWS).collect()
        known = {}
        for size in {b.size for b in boxes}:
            own, some = [b for b in boxes if b.size == size], [r for r in sample if r.size == size]
            known[size] = (
                [np.array([b[c] for b in own]) for c in ("shard", "label", "longest", "low", "high")],
                (np.array([r.label for r in some]), np.array([r.vector for r in some]).reshape(len(some), size)),
            )
        self.known = spark.sparkContext.broadcast(known)

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` highest scores in each band of each query, among vectors of its own label or of all others.

        ``queries`` has row, size, label, vector, lows and highs (the ends of its bands). Returns row, band (from 0), rank, vec_id, score.
        """
        known = self.known

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                taken, shards, lows = [], [], []
                for i, q in enumerate(batch.to_pylist()):
                    (shard, label, longest, low, high), (labels, sample) = known.value[q["size"]]
                    query, bounds = np.array(q["vector"]), np.array(q["lows"])
                    scores = (sample @ query)[(labels == q["label"]) == same_label]
                    for b, top in enumerate(q["highs"]):
                        inside = scores[scores <= top]
                        if len(inside) > k:  # one more than k, as the query may be in the sample itself
                            bounds[b] = max(bounds[b], _kth(inside, k + 1))
                    most = np.minimum(np.maximum(query, 0) @ high.T + np.minimum(query, 0) @ low.T, np.sqrt(query @ query) * longest + 1e-3)
                    least = np.maximum(query, 0) @ low.T + np.minimum(query, 0) @ high.T
                    to = np.unique(shard[((label == q["label"]) == same_label) & (most >= bounds.min()) & (least <= max(q["highs"]))])
                    taken += [i] * len(to)
                    shards += to.tolist()
                    lows += [bounds.tolist()] * len(to)
                sent = batch.take(pa.array(taken, pa.int64()))
                columns = [pa.array(shards, pa.int32()), *(sent[c] for c in ("size", "label", "row", "vector")), pa.array(lows, pa.list_(pa.float64())), sent["highs"]]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "size", "label", "row", "vector", "lows", "highs"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buckets: dict[tuple[int, int], list[LengthBucket]] = {}
            for batch in batches:
                for run, m in _runs(batch, "asks", "size", "label"):
                    size, label, rows = m.shape[1], run["label"][0].as_py(), run["row"].to_numpy()
                    if not run["asks"][0].as_py():
                        for a in range(0, len(m), BUCKET_ROWS):
                            b = slice(a, a + BUCKET_ROWS)
                            own = LengthBucket(m[b], run["length"].to_numpy()[b], run["vec_id"].to_numpy()[b], rows[b])
                            buckets.setdefault((size, label), []).append(own)
                        continue
                    fit = [x for key, own in buckets.items() if key[0] == size and (key[1] == label) == same_label for x in own]
                    fit.sort(key=lambda x: -x.longest)
                    lows, highs, out = run["lows"].to_pylist(), run["highs"].to_pylist(), []
                    for i, query in enumerate(m):
                        for band, ids, scores in _search(fit, query, rows[i], np.array(lows[i]), np.array(highs[i]), k):
                            out.append((np.full(len(ids), rows[i]), np.full(len(ids), band), ids, scores.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["row", "band", "vec_id", "score"])

        sent = queries.select("row", "size", "label", "vector", "lows", "highs").mapInArrow(
            route, "shard int, size int, label long, row long, vector array<double>, lows array<double>, highs array<double>"
        )
        none = F.lit(None).cast("array<double>")
        columns = ["shard", "asks", "size", "label", "length", "row", "vec_id", "vector", "lows", "highs"]
        held = self.vectors.withColumns({"asks": F.lit(0), "lows": none, "highs": none}).select(*columns)
        asked = sent.withColumns({"asks": F.lit(1), "length": F.lit(0.0), "vec_id": F.lit(0).cast("long")}).select(*columns)
        together = held.union(asked).repartitionById(self.number, "shard").sortWithinPartitions("asks", "size", "label", "length")
        order = Window.partitionBy("row", "band").orderBy(F.desc("score"), "vec_id")
        found = together.mapInArrow(search, "row long, band long, vec_id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """The best vectors of other labels that score from ``least_percent`` to ``most_percent`` of an anchor's positive.

    ``vectors`` has vec_id, label and vector (whole numbers, as doubles); ``is_anchor`` marks the anchors. The score is the inner
    product with the anchor, its positives are the ``positives`` best other rows of its label. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score, up to ``negatives`` rows for each positive; ties go to the smaller vec_id.

    Rows without a label or vector, with null or non-finite components, or as long as 2**26 (where scores are no longer exact) take no
    part. Only vectors of the anchor's own size count. Rows without an id come last among ties; repeated rows and ids count each
    time. A positive with a score below 0 has no negatives. An empty table gives no rows.
    """
    x = F.col("vector")
    length = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    whole = x.isNotNull() & (F.size(x) > 0) & F.col("label").isNotNull() & F.coalesce(length < LONGEST, F.lit(False))
    shards = Shards(vectors.where(whole).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce("vec_id", F.lit(_LAST_ID)).alias("vec_id"), F.col("label").cast("long").alias("label"),
        "vector", length.alias("length"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ))
    anchors = shards.vectors.where("anchor").select("row", F.col("vec_id").alias("anchor_id"), "size", "label", "vector")

    def ends(value: float) -> Column:
        return F.array(F.lit(value))

    kind = shards.best(anchors.withColumns({"lows": ends(-np.inf), "highs": ends(np.inf)}), positives, same_label=True)
    kind = stored(kind.where("score >= 0").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("kind")))
    bands = {
        "lows": F.transform("kind", lambda p: F.ceil(p.score * least_percent / 100).cast("double")),
        "highs": F.transform("kind", lambda p: F.floor(p.score * most_percent / 100).cast("double")),
    }
    asked = anchors.join(kind, "row")
    found = shards.best(asked.withColumns(bands), negatives, same_label=False)
    positive = F.get("kind", F.col("band").cast("int"))
    return found.join(asked.select("row", "anchor_id", "kind"), "row").select(
        F.nullif("anchor_id", F.lit(_LAST_ID)).alias("anchor_id"), F.nullif(positive.vec_id, F.lit(_LAST_ID)).alias("positive_id"), "rank",
        F.nullif("vec_id", F.lit(_LAST_ID)).alias("negative_id"), positive.score.alias("positive_score"), F.col("score").alias("negative_score"),
    )
