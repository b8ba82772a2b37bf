"""The calendar and the four current-state dimensions, plus their dated histories.

Dimensions are read from staging.  Each keeps the attributes of its key's
latest sale (latest order date, undated last, then greatest order number as
text, then greatest attributes), so an ID is one row however many sales carry
it.  The histories keep every change of those attributes as a dated version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions.text import blank_to_null
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.versions import dated_versions
from tillhouse.plans.staging import order_date_bounds

DIM_DATE_COLUMNS = [
    "DateKey", "FullDate", "Year", "Month", "MonthName", "Day", "DayOfWeek", "DayName", "Quarter", "IsWeekend",
]


class ConflictingPrograms(RuntimeError):
    """One loyalty program ID carries two attribute tuples."""


def date_key(d: Column) -> Column:
    """yyyymmdd as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of a date: Sunday is day 1, names are English."""
    return [
        date_key(d).alias("DateKey"),
        d.alias("FullDate"),
        F.year(d).alias("Year"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.dayofmonth(d).alias("Day"),
        F.dayofweek(d).alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayName"),
        F.quarter(d).alias("Quarter"),
        F.dayofweek(d).isin(1, 7).alias("IsWeekend"),
    ]


def dim_date(staged: DataFrame) -> DataFrame:
    """Every day from the first to the last staged order date, gaps included.

    The span comes from one aggregate row and is expanded by ``sequence``; the
    load fails (lazily, when the plan runs) if staging has no order date.
    """
    bounds = order_date_bounds(staged)
    days = bounds.select(F.explode(F.sequence("first_date", "last_date")).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def loyalty_tuples(staged: DataFrame) -> DataFrame:
    """Distinct program attribute tuples with a non-blank ID."""
    return staged.where(F.col("LoyalityProgramID") != "").select(*schema.LOYALTY_COLUMNS).distinct()


def loyalty_conflicts(tuples: DataFrame) -> DataFrame:
    """Program IDs carrying more than one tuple, with the tuples."""
    return (
        tuples.groupBy("LoyalityProgramID")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct(*schema.LOYALTY_COLUMNS[1:])).alias("tuples"))
        .where(F.col("n") > 1)
    )


def dim_loyalty_program(staged: DataFrame, check: bool = True) -> DataFrame:
    """The loyalty program dimension: distinct tuples, one per program ID.

    With ``check`` the tuples are persisted (the table is one row per program),
    conflicts are looked up in one job, and any conflict fails with the IDs and
    their tuples listed.
    """
    tuples = loyalty_tuples(staged)
    if check:
        tuples = tuples.persist()
        require_unique_programs(tuples)
    return tuples


def require_unique_programs(tuples: DataFrame) -> None:
    bad = loyalty_conflicts(tuples).orderBy("LoyalityProgramID").collect()
    if bad:
        detail = "; ".join(
            f"{r['LoyalityProgramID']}: " + ", ".join(str(tuple(t)) for t in r["tuples"]) for r in bad
        )
        raise ConflictingPrograms(f"Loyalty program IDs with conflicting attributes: {detail}")


def _customer_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("CustomerID") != "").withColumn(
        "LoyalityProgramID", blank_to_null(F.col("LoyalityProgramID"))
    )


def customer_state(staged: DataFrame) -> DataFrame:
    """Latest customer rows with the winner's OrderDate and OrderID kept for merging."""
    return latest_per_key(_customer_rows(staged), "CustomerID", schema.CUSTOMER_ATTRIBUTES)


def product_state(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged.where(F.col("ProductID") != ""), "ProductID", schema.PRODUCT_ATTRIBUTES)


def store_state(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged.where(F.col("StoreID") != ""), "StoreID", schema.STORE_ATTRIBUTES)


def dim_customer(staged: DataFrame) -> DataFrame:
    """Each customer's attributes and current program from their latest sale."""
    return customer_state(staged).select("CustomerID", *schema.CUSTOMER_ATTRIBUTES)


def dim_product(staged: DataFrame) -> DataFrame:
    """Each product's name, category, brand and latest unit price."""
    return product_state(staged).select("ProductID", *schema.PRODUCT_ATTRIBUTES)


def dim_store(staged: DataFrame) -> DataFrame:
    """Each store's name, type, opening date, address, region and manager."""
    return store_state(staged).select("StoreID", *schema.STORE_ATTRIBUTES)


def dim_customer_history(staged: DataFrame) -> DataFrame:
    """Dated versions of each customer's attributes and program."""
    return dated_versions(_customer_rows(staged), "CustomerID", schema.CUSTOMER_ATTRIBUTES)


def dim_product_history(staged: DataFrame) -> DataFrame:
    """Dated versions of each product's attributes and unit price."""
    return dated_versions(staged.where(F.col("ProductID") != ""), "ProductID", schema.PRODUCT_ATTRIBUTES)


def dim_store_history(staged: DataFrame) -> DataFrame:
    """Dated versions of each store's attributes, such as manager changes."""
    return dated_versions(staged.where(F.col("StoreID") != ""), "StoreID", schema.STORE_ATTRIBUTES)
