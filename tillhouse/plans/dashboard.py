"""Dashboard reports stored with the warehouse, all from the same state of it.

Once stored, the reports are tables of the warehouse like any other.  Every load or withdrawal of files writes them anew from its own
tables and publishes both together, so readers never see reports of different states, and a load that fails leaves all as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import storage
from tillhouse.plans import kpis

# Each report with the dimensions it takes beside the fact.
REPORTS = {
    kpis.kpi_headline: [],
    kpis.kpi_store_revenue: ["dim_store"],
    kpis.kpi_loyalty_repeat_sales: ["dim_loyalty_program"],
    kpis.kpi_category_profit: ["dim_product"],
    kpis.kpi_discount_effect: [],
    kpis.kpi_yearly_performance: ["dim_date"],
    kpis.kpi_weekday_weekend: ["dim_date"],
    kpis.kpi_region_performance: ["dim_store"],
    kpis.kpi_category_brand_share: ["dim_product"],
    kpis.kpi_yoy: ["dim_date"],
    kpis.kpi_mom: ["dim_date"],
    kpis.kpi_loyalty_tier_revenue: ["dim_loyalty_program"],
    kpis.kpi_shipping_impact: ["dim_product"],
}
AT_ONCE = 4
NAMES = [report.__name__ for report in REPORTS]


def write_reports(spark: SparkSession, root: str, build: str, tables: dict[str, list[str]]) -> dict[str, list[str]]:
    """Writes all reports from the warehouse made of these table folders; returns the reports' own folders."""
    day = F.to_date(F.col("DateKey").cast("string"), "yyyyMMdd")
    fact = storage.read_parts(spark, root, tables["fact_sales"]).withColumn("OrderDate", day)

    def write(report: Callable[..., DataFrame]) -> None:
        rows = report(fact, *[storage.read_parts(spark, root, tables[d]) for d in REPORTS[report]])
        rows.coalesce(1).write.parquet(storage.build_path(root, build, report.__name__))  # a report is small

    with ThreadPoolExecutor(AT_ONCE) as pool:  # one report alone leaves most task slots idle
        list(pool.map(write, REPORTS))
    return {name: [storage.part_name(build, name)] for name in NAMES}


def renewed(spark: SparkSession, root: str, build: str, tables: dict[str, list[str]]) -> dict[str, list[str]]:
    """The reports' new folders for tables that are about to be published; none if the warehouse stores no reports."""
    return write_reports(spark, root, build, tables) if NAMES[0] in storage.published_tables(spark, root) else {}


def store_reports(spark: SparkSession, root: str) -> None:
    """Adds the reports to a published warehouse; from then on each load keeps them current."""
    tables = storage.published_tables(spark, root)
    storage.publish(spark, root, tables | write_reports(spark, root, storage.new_build_id(), tables))


def read_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: storage.read_table(spark, root, name) for name in NAMES}


def _equal(a: Column, b: Column, kind: str) -> Column:
    """Null equals null; fractional numbers may differ by a billionth of their size."""
    near = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False)) if kind == "double" else a.eqNullSafe(b)


def report_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``(report, rows_before, rows_after, rows_new)``: how many rows each report has that it lacked before."""
    rows = []
    for name, old in before.items():
        new, old = after[name].alias("new"), old.alias("old")
        same = reduce(Column.__and__, [_equal(F.col(f"new.{c}"), F.col(f"old.{c}"), kind) for c, kind in after[name].dtypes])
        rows.append((name, old.count(), new.count(), new.join(old, same, "left_anti").count()))
    return next(iter(before.values())).sparkSession.createDataFrame(rows, "report string, rows_before bigint, rows_after bigint, rows_new bigint")
