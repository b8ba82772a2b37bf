import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.latest import latest_per_key, merge_latest
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.order_stats import exact_order_statistics
from tillhouse.operators.versions import dated_versions


def test_number_rows_is_one_to_n(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("x", F.col("id") % 3)
    ids = [r.SalesID for r in number_rows(df, "SalesID").collect()]
    assert sorted(ids) == list(range(1, 5001))
    ids = [r.SalesID for r in number_rows(df.repartition(5, "x"), "SalesID", start=101).collect()]
    assert sorted(ids) == list(range(101, 5101))


def test_latest_per_key_ordering(spark):
    import datetime as dt
    d = dt.date
    rows = [
        ("C1", d(2020, 1, 1), "O10", "old"), ("C1", d(2020, 1, 1), "O9", "nine"),  # O9 beats O10 as text
        ("C2", None, "O99", "undated"), ("C2", d(2019, 1, 1), "O1", "dated"),     # undated loses
        ("C3", None, "O1", "only"),                                               # undated-only kept
        ("C4", d(2021, 5, 5), "O5", "b"), ("C4", d(2021, 5, 5), "O5", "a"), ("C4", d(2021, 5, 5), "O5", "a"),
    ]
    df = spark.createDataFrame(rows, "CustomerID string, OrderDate date, OrderID string, Email string")
    got = {r.CustomerID: r.Email for r in latest_per_key(df, "CustomerID", ["Email"]).collect()}
    assert got == {"C1": "nine", "C2": "dated", "C3": "only", "C4": "b"}


def test_merge_latest_equals_full_recompute(spark):
    import datetime as dt
    random.seed(7)
    rows = [(f"K{random.randint(1, 30)}", dt.date(2020, 1, 1) + dt.timedelta(days=random.randint(0, 60)) if random.random() > 0.1 else None,
             f"O{random.randint(1, 500)}", random.choice(["a", "b", "", None])) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, OrderDate date, OrderID string, v string")
    old = df.where(F.col("OrderDate") < F.lit(dt.date(2020, 2, 1)))
    new = df.where(~(F.col("OrderDate") < F.lit(dt.date(2020, 2, 1))) | F.col("OrderDate").isNull())
    merged = merge_latest(latest_per_key(old, "k", ["v"]), new, "k", ["v"])
    full = latest_per_key(df, "k", ["v"])
    assert sorted(merged.collect()) == sorted(full.collect())
    again = merge_latest(merged, new, "k", ["v"])
    assert sorted(again.collect()) == sorted(full.collect())


def test_dated_versions_value_returns(spark):
    import datetime as dt
    d = dt.date
    rows = [("S1", d(2020, 1, 1), "O1", "Ann"), ("S1", d(2020, 1, 5), "O2", "Bob"), ("S1", d(2020, 1, 9), "O3", "Ann"),
            ("S1", d(2020, 1, 9), "O1", "Zed"), ("S1", d(2020, 1, 12), "O4", "Ann")]
    df = spark.createDataFrame(rows, "StoreID string, OrderDate date, OrderID string, Mgr string")
    got = [tuple(r) for r in dated_versions(df, "StoreID", ["Mgr"]).orderBy("valid_from").collect()]
    assert got == [("S1", "Ann", d(2020, 1, 1), d(2020, 1, 4), False), ("S1", "Bob", d(2020, 1, 5), d(2020, 1, 8), False),
                   ("S1", "Ann", d(2020, 1, 9), None, True)]


@pytest.mark.parametrize("accuracy, most", [(200, 20), (20, 1), (10_000, 10_000)])
def test_exact_order_statistics_against_sort(spark, accuracy, most):
    random.seed(3)
    values = [Decimal(random.randint(0, 400)) / 4 for _ in range(3000)] + [Decimal(0)] * 1000
    df = spark.createDataFrame([(v,) for v in [*values, None]], "m decimal(18,2)")
    ranks = [0, 1, 800, 1001, 2000, 3999, 4000, 4001]
    got = exact_order_statistics(df, "m", ranks, len(values), accuracy=accuracy, most=most)
    ordered = sorted(values)
    assert got == {r: ordered[r - 1] for r in ranks[1:-1]}


def test_order_statistics_collect_no_more_for_longer_columns(spark, monkeypatch):
    frame, collected = type(spark.range(1)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: collected.append(collect(df)) or collected[-1])
    for n in (2_000, 200_000):
        collected.clear()
        values = spark.range(n).select((F.col("id") * 7919 % n).alias("v"))
        assert exact_order_statistics(values, "v", [n // 5, n // 2], n, accuracy=400, most=100) == {n // 5: n // 5 - 1, n // 2: n // 2 - 1}
        assert sum(map(len, collected)) <= 220


def test_number_rows_after_an_adaptive_shuffle(spark):
    # Adaptive merging may deal the shuffled rows out differently each time the plan runs.
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        rows = spark.range(20_000).withColumn("wide", F.repeat(F.lit("x"), F.col("id").cast("int") % 50))
        kept = rows.join(spark.range(0, 20_000, 2).hint("merge"), "id", "left_semi")
        assert sorted(r.n for r in number_rows(kept, "n").select("n").collect()) == list(range(1, 10_001))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
