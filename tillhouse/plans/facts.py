"""The sales fact: one row per dated staged line with all three IDs.

``DateKey`` is computed from the order date with the same expression as the
calendar's key, so no join with the calendar is needed: the calendar spans the
first to the last order date, so every key exists there by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions.text import blank_to_null
from tillhouse.operators.numbering import number_rows
from tillhouse.plans.dimensions import date_key

MEASURES = ["Quantity", "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount"]


def fact_filter(staged: DataFrame) -> DataFrame:
    """Staged lines that reach the fact: a date and non-blank store, customer and product."""
    return staged.where(
        F.col("OrderDate").isNotNull()
        & (F.col("StoreID") != "")
        & (F.col("CustomerID") != "")
        & (F.col("ProductID") != "")
    )


def fact_rows(staged: DataFrame, keep_order_date: bool = True) -> DataFrame:
    """Fact lines without the surrogate key (all a report needs).

    ``OrderDate`` is kept for date arithmetic in reports unless
    ``keep_order_date`` is false.
    """
    extra = ["OrderDate"] if keep_order_date else []
    return fact_filter(staged).select(
        date_key(F.col("OrderDate")).alias("DateKey"),
        "StoreID",
        "CustomerID",
        "ProductID",
        blank_to_null(F.col("LoyalityProgramID")).alias("LoyalityProgramID"),
        *MEASURES,
        "SourceFile",
        "OrderID",
        F.year("OrderDate").alias("Year"),
        *extra,
    )


def fact_sales(staged: DataFrame, stable: bool = False) -> DataFrame:
    """The fact table, with ``SalesID`` numbered 1..n in no required order."""
    rows = fact_rows(staged, keep_order_date=False)
    return number_rows(rows, "SalesID", stable=stable).select(*schema.FACT_COLUMNS)
