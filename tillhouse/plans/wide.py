"""The wide reporting table: fact rows with their dimension attributes.

Calendar attributes are computed from the order date with the calendar's own
expressions (the same values as joining the calendar, without the join).  The
other dimensions are joined on their keys; each key matches exactly one
dimension row, so no fact row is lost or repeated.  Dimensions are stored
before the join, so that adaptive execution can split the sales of a hot
store, customer or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.session import stored

DATE_ATTRIBUTES = ["FullDate", "Month", "MonthName", "Quarter", "DayOfWeek", "DayName", "IsWeekend"]
STORE_ATTRIBUTES = ["StoreName", "StoreType", "StoreCity", "StoreState", "StoreCountry", "StoreRegion"]
CUSTOMER_ATTRIBUTES = ["FirstName", "LastName", "Gender", "CustomerCity", "CustomerCountry"]
PRODUCT_ATTRIBUTES = ["ProductName", "Category", "Brand"]


def _date_attributes(date_key: str) -> list:
    d = F.to_date(F.col(date_key).cast("string"), "yyyyMMdd")
    return [
        d.alias("FullDate"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).alias("Quarter"),
        F.dayofweek(d).alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayName"),
        F.dayofweek(d).isin(1, 7).alias("IsWeekend"),
    ]


def _joined(fact: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        fact.select(*schema.FACT_COLUMNS, *_date_attributes("DateKey"))
        .join(stored(dim_store.select("StoreID", *STORE_ATTRIBUTES)), "StoreID", "left")
        .join(stored(dim_customer.select("CustomerID", *CUSTOMER_ATTRIBUTES, F.col("LoyalityProgramID").alias("CurrentProgramID"))),
              "CustomerID", "left")
        .join(stored(dim_product.select("ProductID", *PRODUCT_ATTRIBUTES)), "ProductID", "left")
    )


def sales_wide(
    fact: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_loyalty: DataFrame
) -> DataFrame:
    """One row per fact row, loyalty as held at the time of sale."""
    programs = dim_loyalty.select("LoyalityProgramID", "ProgramName", "TierLevel")
    return _joined(fact, dim_store, dim_customer, dim_product).join(programs, "LoyalityProgramID", "left").select(
        *schema.FACT_COLUMNS, *DATE_ATTRIBUTES, *STORE_ATTRIBUTES, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES,
        "ProgramName", "TierLevel",
    )


def sales_wide_current_program(
    fact: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_loyalty: DataFrame
) -> DataFrame:
    """The wide table with loyalty taken from each customer's current program."""
    programs = dim_loyalty.select(F.col("LoyalityProgramID").alias("CurrentProgramID"), "ProgramName", "TierLevel")
    return _joined(fact, dim_store, dim_customer, dim_product).join(programs, "CurrentProgramID", "left").select(
        *schema.FACT_COLUMNS, *DATE_ATTRIBUTES, *STORE_ATTRIBUTES, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES,
        "ProgramName", "TierLevel", "CurrentProgramID",
    )
