"""Reports over small made-up facts, with the expected rows written out."""

import datetime
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.plans import  kpis, overlap, quality

FACT = "OrderDate date, OrderID string, StoreID string, CustomerID string, ProductID string, Quantity int, TotalAmount decimal(18,2)"


def _day(text):
    return datetime.date.fromisoformat(text)


def _fact(spark, *rows):
    return spark.createDataFrame([(_day(d), o, "S1", c, p, q, None if t is None else Decimal(t)) for d, o, c, p, q, t in rows], FACT)


def test_double_counts(spark):
    day = "2014-01-01"
    primary = _fact(spark, (day, "O1", "A", "P", 1, "1"), (day, "O1", "A", "P", 1, "2"), (day, "", "A", "P", 1, "1"), (day, "O2", "A", "P", 1, "1"))
    legacy = _fact(spark, ("2015-01-01", "O1", "A", "P", 1, None), (day, "", "A", "P", 1, "1"), (day, "O2", "B", "P", 1, "1"))
    found = overlap.double_counted_sales(primary, legacy).collect()
    assert [tuple(r) for r in found] == [("O1", "S1", "A", "P", 1, 2, Decimal("0.00"), Decimal("3.00"))]


def test_amount_mismatches(spark):
    money = ["UnitPrice", "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount"]
    rows = [(1, "9", "9", "1", "0", "8"), (2, "9", "9", "1", "0", "8"), (None, "9", "9", "1", "0", "9"), (None, "9", "9", None, "0", "9")]
    staged = spark.createDataFrame([(r[0], *[None if v is None else Decimal(v) for v in r[1:]]) for r in rows],
                                   "Quantity int, " + ", ".join(f"{c} decimal(18,2)" for c in money))
    staged = staged.select("*", *[F.lit("x").alias(c) for c in ("SourceFile", "OrderID", "StoreID", "CustomerID", "ProductID")])
    gaps = {(r.total_gap, r.amount_gap) for r in quality.amount_mismatches(staged).collect()}
    assert gaps == {(Decimal("0.00"), Decimal("-9.00")), (Decimal("1.00"), None)}


def test_repeat_sales_split_a_hot_customer(spark):
    # Most sales belong to one shared account; small sizes stand in for a large table.
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
             "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "12"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        n = F.col("id")
        fact = spark.range(0, 60_000, 1, 8).select(
            F.expr("date'2024-01-01'").alias("OrderDate"), F.concat(F.lit("O"), n.cast("string")).alias("OrderID"),
            F.when(n % 10 > 0, "WALKIN").otherwise(n.cast("string")).alias("CustomerID"),
            F.lit(None).cast("string").alias("LoyalityProgramID"), F.lit(1).cast("decimal(18,2)").alias("TotalAmount"))
        report = kpis.kpi_loyalty_repeat_sales(fact, spark.createDataFrame([("L", "Gold")], "LoyalityProgramID string, TierLevel string"))
        (row,) = report.collect()
        assert (row.orders, row.repeat_orders) == (60_000, 53_999)
        assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
