"""Key and null checks over small tables with faults made up for the test."""

import datetime

import pytest

from tillhouse.operators import storage
from tillhouse.plans import quality, warehouse
from tillhouse.sources import extract, landing

FACT = "SalesID long, DateKey int, StoreID string, CustomerID string, ProductID string, LoyalityProgramID string"


@pytest.fixture
def tables(spark):
    day = (20240101, datetime.date(2024, 1, 1), 2024, 1, "January", 1, 2, "Monday", 1)
    names = "DateKey int, FullDate date, Year int, Month int, MonthName string, Day int, DayOfWeek int, DayName string, Quarter int, IsWeekend boolean"
    return quality.Warehouse(
        dim_date=spark.createDataFrame([(*day, False), (20240102, *day[1:], None)], names),
        dim_loyalty_program=spark.createDataFrame([("LP1",), ("LP2",), ("LP2",)], "LoyalityProgramID string"),
        dim_customer=spark.createDataFrame([("A", "LP1"), ("B", "LP9"), ("C", None), (None, None)], "CustomerID string, LoyalityProgramID string"),
        dim_product=spark.createDataFrame([("P",)], "ProductID string"),
        dim_store=spark.createDataFrame([("S",)], "StoreID string"),
        fact_sales=spark.createDataFrame([
            (1, 20240101, "S", "A", "P", None), (2, 20240101, "S", "A", "P", "LP2"), (2, 20240103, "s", "B", "P", "LP3"), (4, None, "S", None, "LP1", "LP3"),
        ], FACT),
    )


def _rows(found):
    return sorted(map(tuple, found.collect()), key=repr)


def test_every_fault_is_found(tables):
    assert _rows(quality.check_primary_keys(tables)) == [("dim_customer", None, 1), ("dim_loyalty_program", "LP2", 2), ("fact_sales", "2", 2)]
    assert _rows(quality.check_foreign_keys(tables)) == [
        ("dim_customer", "LoyalityProgramID", "LP9", 1), ("fact_sales", "DateKey", "20240103", 1), ("fact_sales", "LoyalityProgramID", "LP3", 2),
        ("fact_sales", "ProductID", "LP1", 1), ("fact_sales", "StoreID", "s", 1),
    ]
    nulls = {r[:2]: r[2] for r in _rows(quality.check_not_null(tables))}
    assert len(nulls) == 16 and {k: n for k, n in nulls.items() if n} == {
        ("dim_customer", "CustomerID"): 1, ("dim_date", "IsWeekend"): 1, ("fact_sales", "DateKey"): 1}
    with pytest.raises(quality.WarehouseCheckFailed, match=r"fact_sales=2 x2.*fact_sales.LoyalityProgramID=LP3 x2.*dim_date.IsWeekend x1"):
        quality.require_clean(tables)


def test_the_fact_is_scanned_once(spark, tables, tmp_path):
    tables.fact_sales.write.parquet(str(tmp_path / "fact"))
    tables.fact_sales = spark.read.parquet(str(tmp_path / "fact"))
    for check in (quality.check_primary_keys, quality.check_foreign_keys, quality.check_not_null):
        assert check(tables)._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_a_load_that_only_changes_dimensions_is_checked(spark, small, tmp_path, monkeypatch):
    listing, raw, root = extract.read_listing(spark, small), extract.read_raw(spark, small), str(tmp_path / "warehouse")
    names = sorted(r.file_name for r in landing.select_extract_files(listing).collect())
    warehouse.build_warehouse(spark, listing.where(~listing.file_name.isin(names[1:])), raw, root)
    before, checked = storage.published_tables(spark, root), []

    def refuse(w):
        checked.append(w.fact_sales.count())
        raise quality.WarehouseCheckFailed("refused")

    monkeypatch.setattr(quality, "require_clean", refuse)
    undated = raw.withColumn("OrderDate", raw.OrderDate.substr(1, 0))  # such lines reach staging, but not the fact
    with pytest.raises(quality.WarehouseCheckFailed):
        warehouse.load_new_files(spark, listing, undated, root)
    assert checked == [0] and storage.published_tables(spark, root) == before
