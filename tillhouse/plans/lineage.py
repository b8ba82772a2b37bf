"""File lineage: what each delivered file contributed, and sales dated after delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.kpis import REVENUE_TYPE, revenue


def file_lineage_summary(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per chosen file: rows read, staged, loaded and rejected, revenue and order-date span.

    One pass over the cleaned lines gives every count; chosen files without
    rows are kept with zeros.
    """
    in_fact, rejected = F.col("rejected").isNull(), F.col("rejected").isNotNull()
    per_file = cleaned.groupBy(F.col("SourceFile").alias("file_name")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("staged").alias("staged_rows"),
        F.count_if(in_fact).alias("fact_rows"),
        F.count_if(rejected).alias("rejected_rows"),
        F.sum(F.when(in_fact, F.col("TotalAmount"))).alias("revenue"),
        F.min(F.when(in_fact, F.col("OrderDate"))).alias("first_order_date"),
        F.max(F.when(in_fact, F.col("OrderDate"))).alias("last_order_date"),
    )
    counts = ["input_rows", "staged_rows", "fact_rows", "rejected_rows"]
    return files.select("file_name").join(per_file, "file_name", "left").select(
        "file_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        "first_order_date",
        "last_order_date",
    )


def future_dated_sales(fact: DataFrame, listing: DataFrame) -> DataFrame:
    """Files holding sales dated after the file was written (its modification date)."""
    per_day = fact.groupBy(F.col("SourceFile").alias("file_name"), "OrderDate").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("TotalAmount").alias("_r")
    )
    files = listing.select("file_name", F.to_date("modified_at").alias("modified_date"))
    late = per_day.join(files, "file_name").where(F.col("OrderDate") > F.col("modified_date"))
    return late.groupBy("file_name", "modified_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.min("OrderDate").alias("first_date"),
        F.max("OrderDate").alias("last_date"),
        revenue("_r").alias("revenue"),
    )
