"""Cheap estimates for dashboards over very large fact tables.

Distinct customers use HyperLogLog++ sketches (2% or better relative error,
fixed memory per group); order-value quantiles use Greenwald-Khanna style
sketches whose answers are actual order values.  Both aggregate partially on
every task, so a busy store costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(fact: DataFrame) -> DataFrame:
    """Per (StoreID, Year): exact lines and an estimate of distinct customers."""
    return fact.groupBy("StoreID", "Year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("CustomerID", DISTINCT_RSD).alias("customers_estimate"),
    )


def approx_order_value_quantiles(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store region: exact order count and estimated p50, p90 and p99 order value.

    An order is an (OrderID, StoreID) pair valued at the sum of its amounts;
    orders whose amounts are all null are left out.
    """
    per_order = (
        fact.groupBy("OrderID", "StoreID")
        .agg(F.sum("TotalAmount").alias("_v"))
        .where(F.col("_v").isNotNull())
        .join(dim_store.select("StoreID", "StoreRegion"), "StoreID", "left")
    )
    q = F.percentile_approx(F.col("_v").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_order.groupBy("StoreRegion").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "StoreRegion", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
