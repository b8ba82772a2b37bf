"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt over shards of bounded size. A task builds one tree per shard (median splits along the widest side, tight
boxes around the leaves), then answers every query that is sent to it, leaf by leaf in the order of the best score a leaf
could hold, until no leaf can beat the query's k-th score. That score starts from a bounded sample of the vectors, so a
shard is searched only where it can matter; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 65_536
LEAF_ROWS = 256
SAMPLE_ROWS = 2_000
#: Integers below this are exact as doubles.
EXACT = 2.0**53
_LAST_ID = 2**63 - 1


class KdTree:
    """The leaves of a KD-tree over integer vectors held as doubles."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.vectors = vectors
        self.leaves = self._split(np.arange(len(vectors)), leaf_rows)
        self.low = np.array([vectors[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.array([vectors[leaf].max(axis=0) for leaf in self.leaves])

    def _split(self, rows: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
        leaves, todo = [], [rows]
        while todo:
            rows = todo.pop()
            if len(rows) <= leaf_rows:
                leaves.append(rows)
                continue
            own = self.vectors[rows]
            side = np.ptp(own, axis=0).argmax()
            order, middle = np.argpartition(own[:, side], len(rows) // 2), len(rows) // 2
            todo += [rows[order[:middle]], rows[order[middle:]]]
        return leaves

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each leaf's box allows for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all vectors that can be among the k best, ties with the k-th included."""
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(-bounds):
            if bounds[leaf] < least:
                break
            found = self.vectors[self.leaves[leaf]] @ query
            good = found >= least
            rows, scores = np.append(rows, self.leaves[leaf][good]), np.append(scores, found[good])
            if len(scores) >= k:
                least = max(least, np.partition(scores, len(scores) - k)[len(scores) - k])
                good = scores >= least
                rows, scores = rows[good], scores[good]
        return rows, scores


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def top_k(vectors: DataFrame, is_query: Column, k: int, shards: int | None = None) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row, exactly.

    ``vectors`` has vec_id and vector (whole numbers, as doubles); ``is_query`` marks the rows that are also queries. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A row is no candidate for itself, but a
    repeated row or id is one. Only vectors of the query's own length are candidates. Rows without an id are ranked
    last among ties. Scores are exact while length times the largest component squared stays below 2**53.
    """
    spark = vectors.sparkSession
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // SHARD_ROWS))
    sample = [r[0] for r in vectors.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE_ROWS).collect()]
    shared = spark.sparkContext.broadcast({n: np.array([v for v in sample if len(v) == n]) for n in set(map(len, sample))})
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce("vec_id", F.lit(_LAST_ID)).alias("vec_id"), "vector",
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    own = F.array(F.struct((F.col("row") % shards).cast("int").alias("shard"), F.lit(False).alias("query")))
    sent = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(s.alias("shard"), F.lit(True).alias("query")))
    dealt = (
        rows.select("row", "vec_id", F.size("vector").alias("length"), "vector", F.explode(F.when(F.col("asks"), F.concat(own, sent)).otherwise(own)).alias("to"))
        .select("to.shard", "to.query", "length", "row", "vec_id", "vector")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("length", "query")
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, length, ids, rows, parts = None, None, [], [], []
        for batch in batches:
            lengths, asks = batch["length"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                part = batch.slice(a, b - a)
                matrix = part["vector"].flatten().to_numpy().reshape(b - a, lengths[a])
                part_ids, part_rows = part["vec_id"].to_numpy(), part["row"].to_numpy()
                if lengths[a] != length:
                    built, length, ids, rows, parts = None, lengths[a], [], [], []
                if not asks[a]:
                    parts.append(matrix), ids.append(part_ids), rows.append(part_rows)
                elif parts:
                    if built is None:
                        built = KdTree(np.concatenate(parts)), np.concatenate(ids), np.concatenate(rows)
                    yield _best(*built, matrix, part_ids, part_rows, k, shared.value.get(length))

    found = dealt.mapInArrow(answer, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(_LAST_ID)).alias("query_id"), "rank", F.nullif("vec_id", F.lit(_LAST_ID)).alias("vec_id"), "score"
    )


def _best(tree: KdTree, ids, rows, queries, query_ids, query_rows, k: int, sample) -> pa.RecordBatch:
    """The k best vectors of a shard for each of its queries."""
    bounds, out = tree.bounds(queries), []
    for i, query in enumerate(queries):
        least = -np.inf
        if sample is not None and len(sample) > k:  # one more than k, as the query may be in the sample itself
            least = np.partition(sample @ query, len(sample) - k - 1)[len(sample) - k - 1]
        at, scores = tree.search(query, bounds[i], k + 1, least)
        keep = rows[at] != query_rows[i]
        at, scores = at[keep], scores[keep]
        first = np.lexsort((ids[at], -scores))[:k]
        out.append((np.full(len(first), query_rows[i]), np.full(len(first), query_ids[i]), ids[at[first]], scores[first].astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["row", "query_id", "vec_id", "score"])
