"""Hard negatives against a plain search over all pairs, on small rows made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import negatives


def _expected(rows, every):
    """All pairs of (vec_id, label, vector) rows, in the order that the job asks for."""
    out = []
    for i, (anchor, label, vector) in enumerate(rows):
        if anchor is None or anchor % every:
            continue
        scored = sorted((-int(np.dot(vector, v)), float("inf") if key is None else key, own == label)
                        for j, (key, own, v) in enumerate(rows) if j != i and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out += [(anchor, positive, rank, key, -score, -s) for rank, (s, key, _) in enumerate(fit, 1)]
    return sorted(repr(tuple(None if x == float("inf") else x for x in r)) for r in out)


@pytest.fixture
def small_batches(spark):
    """Rows reach the workers a few at a time, so that a shard has many buckets."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("spread", [3, 200])
def test_equals_all_pairs(spark, monkeypatch, small_batches, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (5, 6))
    rows = []
    for i in rng.permutation(900).tolist():
        label = int(rng.integers(0, 5))
        vector = rng.integers(-spread, spread + 1, 6) // 2 + centres[label] * int(rng.integers(0, 4))
        rows.append((i // 2 * 2, label, [float(x) for x in vector]))
    # One vector in very many copies, zeros, another size, no id.
    rows += [(2000 + i, 1, rows[0][2]) for i in range(400)] + [(20, 0, [0.0] * 6), (40, 2, [0.0] * 6), (60, 3, [1.0, 2.0]), (62, 4, [1.0, 1.0]), (63, 3, [2.0, 2.0]), (None, 2, rows[5][2])]
    unfit = [(80, None, rows[1][2]), (100, 1, None), (120, 1, [None] * 6), (140, 1, [float("nan")] * 6), (160, 1, [float("inf")] * 6), (180, 1, []), (200, 1, [2.0**40] * 6)]
    table = spark.createDataFrame(rows + unfit, "vec_id long, label int, vector array<double>").withColumn("score", F.lit("clash"))
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 50)
    found = negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0).collect()
    assert sorted(repr(tuple(r)) for r in found) == _expected(rows, 20)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, vector array<double>")
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert negatives.hard_negatives(table, F.lit(True)).collect() == []
    assert negatives.hard_negatives(table, F.lit(None).cast("boolean")).collect() == []


def test_buckets_find_every_vector_in_the_band():
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 100, (500, 4))
    vectors = (vectors / np.sqrt((vectors**2).sum(axis=1))[:, None] * rng.uniform(900, 1000, (500, 1))).round()
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = negatives.LengthBucket(vectors, lengths, np.arange(500), np.arange(500))
    fewer = 0
    for query in rng.normal(0, 100, (50, 4)).round():
        scores, length = vectors @ query, np.sqrt(query @ query)
        for low, high in ((scores.max() * 0.8, np.inf), (-np.inf, scores.min() * 0.8), (-5, 5), (-np.inf, np.inf)):
            found = bucket.candidates(query, length, low, high)
            assert set(np.flatnonzero((scores >= low) & (scores <= high))) <= set(found)
            fewer += len(found) < 250
    assert fewer >= 100  # lists do rule vectors out
