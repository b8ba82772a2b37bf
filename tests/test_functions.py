from decimal import Decimal
import datetime

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions import clean_number, parse_day_first
from tillhouse.functions.numbers import clean_numbers
from tillhouse.plans import staging

MONEY = [
    ("$1,234.50", Decimal("1234.50"), False), ("(12)", Decimal("-12.00"), False),
    ("($1,234.50)", Decimal("-1234.50"), False), ("15%", Decimal("15.00"), False),
    (" 7 ", Decimal("7.00"), False), (" 7 ", Decimal("7.00"), False), ("1e3", Decimal("1000.00"), False),
    ("1.005", Decimal("1.01"), False), ("1.234,56", Decimal("1.23"), False), ("-1.005", Decimal("-1.01"), False),
    ("(-5)", None, False), ("€5", None, False), ("N/A", None, False), ("inf", None, False), ("", None, False),
    (None, None, False), ("12345678901234567.00", None, True), ("9999999999999999.994", Decimal("9999999999999999.99"), False),
    ("9999999999999999.995", None, True), ("1e400", None, True), (".5", Decimal("0.50"), False), ("1.2345e3", Decimal("1234.50"), False),
]
QUANTITY = [("3.0", 3, False), ("2.7", 2, False), ("-2.7", -2, False), ("(2)", -2, False), (" 3", 3, False),
            ("2147483647", 2147483647, False), ("2147483648", None, True), ("", None, False), ("x", None, False)]
DATES = [
    ("03-04-2020", datetime.date(2020, 4, 3)), ("3/4/2020", datetime.date(2020, 4, 3)),
    ("03.04.2020", datetime.date(2020, 4, 3)), ("2020-04-03", datetime.date(2020, 4, 3)),
    ("03-04-2020 10:30", datetime.date(2020, 4, 3)), ("29-02-2020", datetime.date(2020, 2, 29)),
    ("31-02-2020", None), ("04-13-2020", None), ("03-04-20", None), ("", None), (None, None), ("NULL", None),
    ("3/4-2020", None), (" 3/4/2020 ", datetime.date(2020, 4, 3)), ("2020/04/03", None), ("29-02-2019", None),
]


def test_money_cleaning(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MONEY], "s string")
    got = df.select(clean_number(F.col("s"), "OrderAmount").alias("c")).collect()
    assert [(r.c.value, r.c.out_of_range) for r in got] == [(v, o) for _, v, o in MONEY]


def test_quantity_truncates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in QUANTITY], "s string")
    got = clean_numbers(df, [("s", "Quantity", "q")]).collect()
    assert [(r.q.value, r.q.out_of_range) for r in got] == [(v, o) for _, v, o in QUANTITY]


def test_multiplier_range(spark):
    df = spark.createDataFrame([("9999999.99",), ("10000000",), ("1.500",)], "s string")
    got = clean_numbers(df, [("s", "PointsMultiplier", "p")]).collect()
    assert [(r.p.value, r.p.out_of_range) for r in got] == [
        (Decimal("9999999.99"), False), (None, True), (Decimal("1.50"), False)]


def test_day_first_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "s string")
    got = [r.d for r in df.select(parse_day_first(F.col("s")).alias("d")).collect()]
    assert got == [d for _, d in DATES]


@settings(max_examples=25, deadline=None)
@given(st.decimals(min_value=Decimal("-99999999999"), max_value=Decimal("99999999999"), places=2),
       st.sampled_from(["plain", "dollar", "thousands", "brackets"]))
def test_formatted_money_round_trips(spark, value, style):
    text = f"{value:.2f}"
    if style == "dollar":
        text = "$" + text
    elif style == "thousands":
        text = f"{value:,.2f}"
    elif style == "brackets" and value < 0:
        text = f"({-value:.2f})"
    got = spark.createDataFrame([(text,)], "s string").select(clean_number(F.col("s"), "TotalAmount").alias("c")).first().c
    assert got.value == value and not got.out_of_range


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2099, 12, 31)),
       st.sampled_from(["%d-%m-%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y-%m-%d", "%d-%m-%Y 10:30"]))
def test_formatted_dates_round_trip(spark, day, fmt):
    text = day.strftime(fmt)
    got = spark.createDataFrame([(text,)], "s string").select(parse_day_first(F.col("s")).alias("d")).first().d
    assert got == day


def test_text_limits_count_characters_not_bytes(spark):
    rows = spark.createDataFrame([("é" * 20,), ("é" * 21,)], "t string").select(*[F.col("t").alias(c) for c in schema.EXTRACT_COLUMNS])
    fits, long = staging.assess(rows).orderBy("OrderID").select("load_ok", "load_reasons", "fact_reasons").collect()
    assert fits == (True, [], ["no_order_date"])
    assert long == (False, ["too_long:CustomerZipCode", "too_long:Gender", "too_long:StoreZipCode"], ["no_order_date"])


def test_cleaning_is_compiled(spark, tmp_path):
    # The JVM only ever interprets methods of more than 8000 bytes of code.
    spark.range(1).select(*[F.lit("1").alias(c) for c in schema.EXTRACT_COLUMNS]).write.parquet(f"{tmp_path}/lines")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = staging.clean_lines(spark.read.parquet(f"{tmp_path}/lines"))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    assert stages.size() and max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000
