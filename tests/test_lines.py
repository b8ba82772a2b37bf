"""Line-level reports and wide tables over a few extract lines made up for the test, with the expected rows written out."""

import datetime
from decimal import Decimal

import pytest

from tillhouse import schema
from tillhouse.plans import dimensions, estimates, facts, kpis, lineage, staging, wide

D, day = Decimal, datetime.date
PLAIN = dict.fromkeys(schema.EXTRACT_COLUMNS, "") | {
    "OrderDate": "05-03-2023", "OrderID": "O1", "StoreID": "S1", "CustomerID": "C1", "ProductID": "P1", "Quantity": "1", "TotalAmount": "10",
    "StoreName": "Mill", "StoreType": "Mall", "StoreRegion": "North", "Category": "Tea", "ProductName": "Green", "StoreManagerName": "Ann", "SourceFile": "a.csv",
}
GOLD = {"LoyalityProgramID": "LP1", "ProgramName": "Gold club", "TierLevel": "Gold"}
LINES = [
    {}, {}, {"SourceFile": "b.csv"},
    {"OrderDate": "2022-03-20", "OrderID": "O2", "StoreID": "s1 ", "TotalAmount": "4", "StoreType": "Outlet", "StoreManagerName": " ANN "} | GOLD,
    {"OrderDate": "13-03-2022", "OrderID": "O3", "ProductID": "P2", "TotalAmount": "6", "ProductName": "Black", "StoreManagerName": ""} | GOLD,
    {"OrderDate": "31-02-2023", "OrderID": "O4"}, {"OrderID": "O5", "CustomerID": "  "},
    {"OrderID": "O6", "Quantity": "99999999999", "SourceFile": "b.csv"}, {"OrderID": "x" * 51, "SourceFile": "b.csv"}, {"OrderID": "O7", "AnnualFee": None},
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([tuple((PLAIN | line)[c] for c in schema.EXTRACT_COLUMNS) for line in LINES], schema.raw_schema())


@pytest.fixture(scope="module")
def staged(rows):
    return staging.stage_sales(rows).cache()


@pytest.fixture(scope="module")
def fact(staged):
    return facts.fact_rows(staged).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_lines(rows):
    (found,) = staging.duplicate_sales_rows(rows).collect()
    assert (found.OrderID, found.copies, found.files, found.file_list) == ("O1", 3, 2, ["a.csv", "b.csv"])


def test_only_lines_that_may_be_repeated_are_compared_as_text(rows):
    once, others = staging.split_repeats(rows)
    assert (once.count(), others.count()) == (7, 3)
    assert "BroadcastHashJoin" in staging.duplicate_sales_rows(rows)._jdf.queryExecution().executedPlan().toString()


def test_columns_are_profiled_in_one_scan(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "lines"))
    profile = staging.column_quality_profile(spark.read.parquet(str(tmp_path / "lines")))
    assert profile._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    found = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert len(found) == 39 and found["Quantity"] == (0, 0, 1, 1, 0, 2) and found["OrderDate"] == (0, 0, 1, 0, 0, 4)
    assert found["OrderID"] == (0, 0, 0, 0, 1, 8) and found["AnnualFee"] == (1, 9, 0, 0, 0, 1) and found["CustomerID"] == (0, 1, 0, 0, 0, 2)
    assert {tuple(r)[1:] for r in staging.column_quality_profile(rows.limit(0)).collect()} == {(0, 0, 0, 0, 0, 0)}


def test_rejected_lines(rows):
    reasons = {r.OrderID[:2]: r.reasons for r in staging.sales_rejects(rows).collect()}
    assert reasons == {"O4": ["no_order_date"], "O5": ["blank_customer"], "O6": ["out_of_range:Quantity"], "xx": ["too_long:OrderID"], "O7": ["ragged"]}
    sample = staging.sample_rejects(staging.sales_rejects(rows), n=2).collect()
    assert [(r.SourceFile, r.OrderID, r.Quantity) for r in sample] == [("a.csv", "O7", "1"), ("b.csv", "O6", "99999999999")]


def test_ids_written_differently(staged):
    assert _rows(staging.key_variants(staged)) == [("StoreID", "s1", ["S1", "s1"], 7)]


def test_dates_that_could_be_month_first(spark, rows):
    files = spark.createDataFrame([("a.csv",), ("none.csv",)], "file_name string")
    assert _rows(staging.ambiguous_dates(rows, files)) == [("a.csv", 6, 4, 4 / 6), ("none.csv", 0, 0, None)]


def test_files_account_for_their_lines(spark, rows, fact):
    files = spark.createDataFrame([("a.csv",), ("b.csv",), ("none.csv",)], "file_name string")
    assert _rows(lineage.file_lineage_summary(files, staging.clean_lines(rows))) == [
        ("a.csv", 7, 6, 4, 3, D("30.00"), day(2022, 3, 13), day(2023, 3, 5)),
        ("b.csv", 3, 1, 1, 2, D("10.00"), day(2023, 3, 5), day(2023, 3, 5)),
        ("none.csv", 0, 0, 0, 0, D("0.00"), None, None),
    ]
    listing = spark.createDataFrame([("a.csv", datetime.datetime(2022, 3, 15)), ("b.csv", datetime.datetime(2024, 1, 1))], "file_name string, modified_at timestamp")
    late = lineage.future_dated_sales(fact, listing)
    assert _rows(late) == [("a.csv", day(2022, 3, 15), 3, day(2022, 3, 20), day(2023, 3, 5), D("24.00"))]


def test_reports_by_store_product_and_program(staged, fact):
    stores, products = dimensions.dim_store(staged), dimensions.dim_product(staged)
    assert _rows(kpis.kpi_store_type_performance(fact, stores)) == [("Mall", 1, D("36.00"), 2, 18.0, 36.0), ("Outlet", 1, D("4.00"), 1, 4.0, 4.0)]
    assert _rows(kpis.kpi_top_products(fact, products, n=1)) == [("Tea", 1, "P1", "Green", D("34.00"), 4)]
    assert _rows(kpis.loyalty_program_mismatch(fact, dimensions.dim_customer(staged))) == [("LP1", None, 2, 1, D("10.00"))]
    (north,) = estimates.approx_order_value_quantiles(fact, stores).collect()
    assert north.StoreRegion == "North"


def test_managers_and_comparable_stores(staged, fact):
    assert _rows(kpis.kpi_manager_performance(staged)) == [
        ("S1", "", day(2022, 3, 13), day(2022, 3, 13), 1, D("6.00"), 1, 6.0),
        ("S1", "ann", day(2023, 3, 5), day(2023, 3, 5), 1, D("30.00"), 1, 30.0),
        ("s1", "ann", day(2022, 3, 20), day(2022, 3, 20), 1, D("4.00"), 1, 4.0),
    ]
    months = {r[:2]: r[2:] for r in _rows(kpis.kpi_like_for_like(fact, dimensions.dim_date(staged)))}
    assert len(months) == 13
    assert months[2022, 3] == (0, D("0.00"), D("0.00"), None, D("10.00"), True)
    assert months[2022, 4] == (0, D("0.00"), D("0.00"), None, D("0.00"), False)
    assert months[2023, 3] == (1, D("30.00"), D("6.00"), 4.0, D("0.00"), True)


def test_wide_tables(staged, fact):
    tables = (facts.fact_sales(staged), dimensions.dim_store(staged), dimensions.dim_customer(staged), dimensions.dim_product(staged),
              dimensions.dim_loyalty_program(staged))
    columns = ["OrderID", "StoreType", "ProductName", "DayName", "IsWeekend", "TierLevel"]
    at_sale = [("O1", "Mall", "Green", "Sunday", True, None)] * 3
    assert _rows(wide.sales_wide(*tables).select(*columns)) == [
        *at_sale, ("O2", "Outlet", "Green", "Sunday", True, "Gold"), ("O3", "Mall", "Black", "Sunday", True, "Gold")]
    current = wide.sales_wide_current_program(*tables)
    assert current.count() == 5 and current.where("TierLevel is not null").count() == 0
