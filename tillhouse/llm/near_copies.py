"""Near copies by n-gram Jaccard join.

Two texts link when their shingle sets overlap enough. Sets are ordered rarest shingle first; a pair that links must then
share a shingle in a short prefix of both. Candidates from such shared shingles pass a length, a positional and a suffix
filter (shingles counted by hash range) and are verified once, on the whole sets.

What is asked for is who belongs together, so no group is expanded into all its pairs. Equal sets are one class from the
start. Of the classes that share a prefix shingle, the one in whose order it comes first, the most central, is tried against
all others. Only classes that are still in different components are then tried against each other, so no link between
different components is missed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.shingles import shingle_sets
from tillhouse.session import scratch_path

#: Counts of shingles are kept by hash, in a table of this many bits' worth of places.
COUNT_BITS = 21
COUNT_BLOCKS = 32
#: Rows are thinned out before shuffles by a filter of this many bits.
FILTER_BITS = 24
#: Shingles are also counted by the range their hash falls in, up to 127 for each range.
RANGES_BITS = 8
TEXTS_AT_ONCE = 500


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple]:
    """Each row's first column and its shingle set."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield from zip(part.column(0).to_pylist(), shingle_sets(part["text"], words))


def _rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How common shingles are over all texts, on a logarithmic scale, by the first bits of their hash.

    The table has the same size for any corpus; shingles that share a place are taken as equally common, which changes
    how many candidates there are, never which pairs link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(1 << COUNT_BITS, np.uint32), [], 0
        for _, own in _sets(batches, words):
            held.append(own >> np.uint64(64 - COUNT_BITS))
            size += len(own)
            if size > 1 << COUNT_BITS:
                counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counts)).astype(np.uint32)
                held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        blocks = [zlib.compress(np.ascontiguousarray(b.view(np.uint8).reshape(-1, 4).T).tobytes(), 1) for b in np.split(counts, COUNT_BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["counts"]):
                planes = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8).reshape(4, -1)
                sums[block] = sums.get(block, 0) + np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.float64)
        scaled = [np.minimum(255, 8 * np.log2(s + 1)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(scaled, pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    counted = docs.select("text").selectExpr("0 AS row", "text").mapInArrow(count, schema)
    rows = counted.repartition(COUNT_BLOCKS, "block").mapInArrow(total, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.uint8) for r in sorted(rows)] or [np.zeros(1 << COUNT_BITS, np.uint8)])


def _filter_of(values: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of a column of longs, by its last bits; of fixed size."""
    place = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    blocks = values.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for block, bits in blocks.collect():
        out[4096 * (block - 1) : 4096 * block] = np.frombuffer(bits, np.uint8)
    return out


def _passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a value may be among those of the filter; never false for one that is."""
    place = values.astype(np.int64) & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _sketched(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row's set: its size, a digest of it, its prefix (rarest first) and its shingles counted by hash range."""
    shared = docs.sparkSession.sparkContext.broadcast(_rarity(docs, words))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, out = shared.value, []
        names = ["doc_id", "n", "digest", "prefix", "ranges"]
        types = [None, pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int8())]

        def written() -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for key, own in _sets(batches, words):
            n = len(own)
            length = n - -(-percent * n // 100) + 1 if n else 0
            order = np.argsort(rarity[own >> np.uint64(64 - COUNT_BITS)], kind="stable")[:length]
            ranges = np.minimum(np.bincount((own >> np.uint64(64 - RANGES_BITS)).astype(np.int64), minlength=1 << RANGES_BITS), 127).astype(np.int8)
            out.append((key, n, hashlib.md5(own.tobytes()).digest(), own[order].view(np.int64), ranges))
            if len(out) >= 500:
                yield written()
        if out:
            yield written()

    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n long, digest binary, prefix array<bigint>, ranges array<tinyint>")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """The overlap that links sets of sizes ``n`` and ``m``."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _candidates(left: DataFrame, right: DataFrame, percent: int, other: Column) -> DataFrame:
    """Pairs (a, b) of classes that share a prefix shingle and pass the length and the positional filter, each once."""
    l, r = left.alias("l"), right.alias("r")
    return (
        l.join(r, (F.col("l.token") == F.col("r.token")) & other
               & (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n"))
               & (F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place")) >= _needed(F.col("l.n"), F.col("r.n"), percent)))
        .select(F.least("l.class", "r.class").alias("a"), F.greatest("l.class", "r.class").alias("b"))
        .distinct()
    )


def _close(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The suffix filter: pairs whose counts by hash range don't differ by more than linked sets can."""
    sides = [classes.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("ranges").alias(f"ranges_{c}")) for c in "ab"]
    apart = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda s, x: s + x)
    most = F.col("n_a") + F.col("n_b") - 2 * _needed(F.col("n_a"), F.col("n_b"), percent)
    return pairs.join(sides[0], "a").join(sides[1], "b").where(apart <= most).select("a", "b")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Texts link when their sets of distinct ``words``-word shingles have at least ``percent`` % of their union in common.
    ``component_id`` is the smallest doc_id that links lead to, the row's own included. A text with fewer words is one
    shingle; a null text or one without words has none and links with nothing. Repeated rows and ids are rows of their own;
    a null id is never the smallest. Other columns are ignored.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored(_sketched(docs, words, percent), "sets")
    classes = stored(
        rows.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("n", "prefix", "ranges")).alias("set"))
        .select(F.monotonically_increasing_id().alias("class"), "digest", "doc_id", "set.*"),
        "classes",
    )
    index = stored(_shared_tokens(classes), "index")
    links = stored(_links_to_centres(docs, classes, index, words, percent), "links")
    found = connected_components(links)
    left = index.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    links = links.union(stored(_links_between(docs, classes, stored(left, "split"), words, percent), "links"))
    found = connected_components(links)
    named = classes.join(found.withColumnRenamed("node", "class"), "class", "left").select("digest", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = stored(named.join(smallest, "component").select("digest", "component_id"), "members")
    return rows.select("doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(members, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_tokens(classes: DataFrame) -> DataFrame:
    """The prefix index: a row for each class and prefix shingle that another class may have in its prefix too."""
    tokens = classes.select(F.explode("prefix").alias("token")).groupBy("token").count().where("count > 1")
    shared = classes.sparkSession.sparkContext.broadcast(_filter_of(tokens, "token"))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prefix"]
            tokens = lists.flatten().to_numpy()
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = _passes(shared.value, tokens)
            own = batch.select(["class", "n"]).take(pa.array(row[keep]))
            columns = [pa.array(tokens[keep]), pa.array(place[keep]), *own.columns]
            yield pa.RecordBatch.from_arrays(columns, ["token", "place", "class", "n"])

    return classes.select("class", "n", "prefix").mapInArrow(thin, "token long, place long, class long, n long")


def _links_to_centres(docs: DataFrame, classes: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of each class to the most central class of every prefix shingle it shares."""
    centres = index.groupBy("token").agg(F.count("*").alias("classes"), F.min(F.struct("place", "class", "n")).alias("centre"))
    path = scratch_path(index.sparkSession, "centres")
    centres.where("classes > 1").select("token", "centre.*").write.parquet(path)
    centres = index.sparkSession.read.parquet(path)
    pairs = _candidates(index, centres, percent, F.col("l.class") != F.col("r.class"))
    return _verified(docs, classes, pairs, words, percent)


def _links_between(docs: DataFrame, classes: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different components: of each shingle's classes, those outside its largest component against all."""
    sizes = index.groupBy("token", "component").count().groupBy("token").agg(F.count("*").alias("parts"), F.max_by("component", "count").alias("largest"))
    path = scratch_path(index.sparkSession, "mixed")
    sizes.where("parts > 1").select("token", "largest").write.parquet(path)
    mixed = index.join(index.sparkSession.read.parquet(path), "token")
    outside = mixed.where("component <> largest")
    other = (F.col("l.component") != F.col("r.component")) & ((F.col("r.component") == F.col("r.largest")) | (F.col("l.class") < F.col("r.class")))
    return _verified(docs, classes, _candidates(outside, mixed, percent, other), words, percent)


def _verified(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""
    spark = docs.sparkSession
    path = scratch_path(spark, "pairs")
    _close(pairs, classes, percent).write.parquet(path)
    pairs = spark.read.parquet(path)
    nodes = pairs.select("a").union(pairs.select("b")).distinct().select(F.col("a").alias("class"))
    wanted = classes.select("class", "doc_id", "digest").join(nodes, "class").select("class", "digest", F.xxhash64("doc_id").alias("key"))
    bits = spark.sparkContext.broadcast(_filter_of(wanted, "key"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (b.filter(pa.array(_passes(bits.value, b["key"].to_numpy()))) for b in batches)
        for batch in some:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                sets = [own for _, own in _sets([batch.slice(at, TEXTS_AT_ONCE)], words)]
                digests = pa.array([hashlib.md5(own.tobytes()).digest() for own in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([digests, pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64()))], ["digest", "shingles"])

    fetched = docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(fetch, "digest binary, shingles array<bigint>")
    path = scratch_path(spark, "shingles")
    fetched.dropDuplicates(["digest"]).join(wanted.select("class", "digest"), "digest").select("class", "shingles").write.parquet(path)
    sets = spark.read.parquet(path)
    both = pairs.join(sets.toDF("b", "shingles_b"), "b").join(sets.toDF("a", "shingles_a"), "a")
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = _needed(F.size("shingles_a"), F.size("shingles_b"), percent)
    return both.where(overlap >= enough).select("a", "b")
