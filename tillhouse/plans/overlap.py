"""Sales that two sources both report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.kpis import revenue

SALE_KEY = ["OrderID", "StoreID", "CustomerID", "ProductID"]


def double_counted_sales(primary: DataFrame, legacy: DataFrame) -> DataFrame:
    """Fact rows and revenue of each order, store, customer and product that both sources hold.

    Each side is reduced to one row per combination before the join.  Lines without an order number match nothing.
    """
    def per_sale(fact: DataFrame, side: str) -> DataFrame:
        counted = F.count(F.lit(1)).alias(f"{side}_rows"), revenue().alias(f"{side}_revenue")
        return fact.where((F.col("OrderID") != "")).groupBy(*SALE_KEY).agg(*counted)

    both = per_sale(legacy, "legacy").join(per_sale(primary, "primary"), SALE_KEY)
    return both.select(*SALE_KEY, "legacy_rows", "primary_rows", "legacy_revenue", "primary_revenue")
