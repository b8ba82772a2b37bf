import datetime
import decimal

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse import jobs, schema
from tillhouse.duckdb_sql import oracle_queries
from tillhouse.plans import dimensions, forecast, kpis, staging
from tillhouse.sources import landing


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_queries_match_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in ("landing_files", "retail_sales_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    mismatched = []
    for name, sql in oracle_queries().items():
        got = _rows(getattr(jobs, name)(spark, folder).collect())
        want = _rows(con.execute(sql).fetchall())
        if got != want:
            mismatched.append(name)
    assert mismatched == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_no_line_goes_missing(spark, request, which):
    folder = request.getfixturevalue(which)
    load = jobs.open_load(spark, folder)
    n_in = load.rows.count()
    rejects = staging.sales_rejects(load.rows)
    load_rejects = rejects.where(staging.has_load_reason(F.col("reasons"))).count()
    fact = jobs.fact_sales(spark, folder)
    assert load.staged.count() + load_rejects == n_in
    assert fact.count() + rejects.count() == n_in
    ids = [r.SalesID for r in fact.select("SalesID").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_warehouse_checks_are_clean(spark, request, which):
    folder = request.getfixturevalue(which)
    assert jobs.check_primary_keys(spark, folder).count() == 0
    assert jobs.check_foreign_keys(spark, folder).count() == 0
    assert jobs.check_not_null(spark, folder).where("nulls > 0").count() == 0


def test_breakdowns_sum_to_total(spark, small):
    total = jobs.kpi_headline(spark, small).first().total_revenue
    for name in ("kpi_store_revenue", "kpi_category_profit", "kpi_discount_effect", "kpi_yearly_performance",
                 "kpi_weekday_weekend", "kpi_region_performance", "kpi_category_brand_share", "kpi_yoy", "kpi_mom",
                 "kpi_loyalty_tier_revenue", "kpi_region_monthly", "kpi_customer_summary", "kpi_store_summary"):
        assert getattr(jobs, name)(spark, small).agg(F.sum("revenue")).first()[0] == total, name
    nr = jobs.kpi_new_returning_monthly(spark, small).agg(F.sum(F.col("new_revenue") + F.col("returning_revenue"))).first()[0]
    assert nr == total


def test_calendar_edges(spark):
    rows = [("28-02-2020",), ("01-03-2020",)]
    staged = spark.createDataFrame([(datetime.date(2020, 2, 28),), (datetime.date(2020, 3, 1),)], "OrderDate date")
    cal = dimensions.dim_date(staged).orderBy("FullDate").collect()
    assert [r.DateKey for r in cal] == [20200228, 20200229, 20200301]
    assert [r.IsWeekend for r in cal] == [False, True, True]
    assert [r.DayName for r in cal] == ["Friday", "Saturday", "Sunday"]
    del rows


def test_no_order_date_fails(spark):
    staged = spark.createDataFrame([(None,)], "OrderDate date")
    with pytest.raises(Exception, match="no order date"):
        dimensions.dim_date(staged).collect()


def test_conflicting_programs_fail(spark):
    staged = spark.createDataFrame(
        [("LP01", "Basic", "Bronze", decimal.Decimal("1.00"), decimal.Decimal("0.00")),
         ("LP01", "Basic", "Bronze", decimal.Decimal("1.00"), decimal.Decimal("5.00")),
         ("", "", "", None, None)],
        "LoyalityProgramID string, ProgramName string, TierLevel string, PointsMultiplier decimal(9,2), AnnualFee decimal(18,2)",
    )
    with pytest.raises(dimensions.ConflictingPrograms, match="LP01"):
        dimensions.dim_loyalty_program(staged)


def test_file_choice_and_header_checks(spark):
    schema = "file_name string, folder string, size_bytes long, modified_at timestamp_ntz, header_line string"
    ts = datetime.datetime(2020, 1, 1)
    only_fallback = spark.createDataFrame([
        ("sales_2014_1.csv", "landing/retail", 1, ts, "﻿OrderDate , OrderID"),
        ("raw_offline_retail_sales_x.csv", "landing/retail/archive", 1, ts, "OrderDate"),
        ("raw_offline_retail_sales_y.csv.part", "landing/retail", 1, ts, "OrderDate"),
    ], schema)
    chosen = landing.select_extract_files(only_fallback).collect()
    assert [(r.file_name, r.pattern) for r in chosen] == [("sales_2014_1.csv", "fallback")]
    heads = landing.extract_headers(only_fallback).collect()
    assert [(r.raw_name, r.column_name) for r in heads] == [("﻿OrderDate ", "OrderDate"), (" OrderID", "OrderID")]
    with pytest.raises(landing.MissingColumns, match="sales_2014_1.csv"):
        landing.require_columns(only_fallback)
    nothing = only_fallback.where("folder <> 'landing/retail'")
    with pytest.raises(landing.NoExtractFiles):
        landing.require_extract_files(landing.select_extract_files(nothing))


def test_rejects_carry_every_reason(spark):
    from tillhouse import schema
    base = {c: "x" for c in schema.EXTRACT_COLUMNS}
    base.update(OrderDate="03-04-2020", OrderID="ORD1", StoreID="STR1", CustomerID="C1", ProductID="SKU1",
                Quantity="1", OrderAmount="1", DiscountAmount="0", ShippingCost="0", TotalAmount="1",
                UnitPrice="1", PointsMultiplier="1", AnnualFee="0", StoreOpeningDate="", DOB="", SourceFile="f.csv")
    odd_rows = [
        dict(base, OrderID="O" * 51),                       # too long
        dict(base, TotalAmount="12345678901234567.00"),     # out of range
        dict(base, AnnualFee=None),                         # ragged
        dict(base, StoreID="   ", OrderDate="31-02-2020"),  # blank store and no date
        dict(base),                                         # clean
    ]
    df = spark.createDataFrame([tuple(r[c] for c in schema.EXTRACT_COLUMNS) for r in odd_rows], schema.raw_schema())
    got = [r.reasons for r in staging.sales_rejects(df).collect()]
    assert sorted(map(tuple, got)) == sorted([
        ("too_long:OrderID",), ("out_of_range:TotalAmount",), ("ragged",), ("blank_store", "no_order_date")])
    assert staging.stage_sales(df).count() == 2


def test_forecast_matches_least_squares(spark, small):
    staged, fact = jobs._model(spark, small)
    mom = kpis.kpi_mom(fact, dimensions.dim_date(staged))
    months = mom.orderBy("Year", "Month").collect()
    t = np.array([i for i, m in enumerate(months) if not m.partial_month], dtype=float)
    y = np.array([float(m.revenue) for m in months if not m.partial_month])
    b, a = np.polyfit(t, y, 1)
    got = forecast.revenue_trend_forecast(mom).orderBy("month_index").collect()
    assert len(got) == 12 and got[0].month_index == len(months)
    for r in got:
        assert r.forecast == pytest.approx(a + b * r.month_index, rel=1e-6, abs=1e-6)


def test_approximations_within_bounds(spark, small):
    fact = jobs._model(spark, small)[1]
    exact = {(r.StoreID, r.Year): r.n for r in fact.groupBy("StoreID", "Year").agg(F.count_distinct("CustomerID").alias("n")).collect()}
    for r in jobs.approx_distinct_customers(spark, small).collect():
        n = exact[(r.StoreID, r.Year)]
        assert abs(r.customers_estimate - n) <= max(1, 0.1 * n)


def test_quantities_beyond_an_int_are_rejected(spark):
    # Made up for the test: ten-digit quantities, one of which still fits.
    quantities = ["2147483647", "2147483648", "9999999999"]
    rows = [tuple({"Quantity": q, "OrderDate": "01-02-2020"}.get(c, "1") for c in schema.EXTRACT_COLUMNS) for q in quantities]
    raw = spark.createDataFrame(rows, schema.raw_schema())
    assert [r.Quantity for r in staging.stage_sales(raw).collect()] == [2147483647]
    assert staging.sales_rejects(raw).count() == 2
    profile = {r.column_name: r for r in staging.column_quality_profile(raw).collect()}
    assert (profile["Quantity"].out_of_range, profile["Quantity"].unparseable) == (2, 2)
