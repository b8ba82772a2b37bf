"""Erasing the personal data of customers from a published warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions.text import rtrim_spaces
from tillhouse.operators import storage
from tillhouse.plans.warehouse import state_name

REPORTED = ["stage_sales", "sales_rejects", "dim_customer"]


def _customer(table: str) -> Column:
    """The customer of a row; rejected lines are stored as delivered."""
    return rtrim_spaces(F.col("CustomerID")) if table == "sales_rejects" else F.col("CustomerID")


def erase_customers(spark: SparkSession, customers: DataFrame, root: str) -> DataFrame:
    """Blank the personal fields of the customers that ``customers.CustomerID`` lists in every table; their sales stay.

    Texts become '' and dates null; all other values stay, so every figure does too.  Returns ``(table_name, rows, erased_rows,
    personal_rows)``, read back: how many rows belong to erased customers, and how many of all rows still hold personal data.  Only
    table folders that hold one of these customers are written anew, and all tables change together.

    The replaced folders still hold the erased values, and nothing here deletes them: an erasure is complete only once the folders
    that ``storage.unused_folders`` lists are deleted, as well as the delivered files and the cleaned lines under
    ``spark.checkpoint.dir``.  Loading a file again brings its values back.
    """
    version, tables = storage.publication(spark, root)
    build = storage.new_build_id()
    ids = storage.write_table(
        customers.where(F.col("CustomerID") != "").select(F.col("CustomerID").alias("_customer")).distinct(),
        storage.build_path(root, build, "erased_customers"))
    parts = dict(tables)
    for table in [*REPORTED, state_name("dim_customer")]:
        keys = reduce(DataFrame.unionByName, [
            storage.read_parts(spark, root, [p]).select(F.lit(p).alias("part"), _customer(table).alias("_customer")) for p in tables[table]])
        touched = [r.part for r in keys.join(ids, "_customer", "left_semi").select("part").distinct().collect()]
        if touched:
            storage.write_table(_erased(storage.read_parts(spark, root, touched), ids, table), storage.build_path(root, build, table))
            parts[table] = [*[p for p in tables[table] if p not in touched], storage.part_name(build, table)]
    if parts != tables:
        storage.publish(spark, root, parts, version)
    return reduce(DataFrame.unionByName, [_counts(storage.read_parts(spark, root, parts[t]), ids, t) for t in REPORTED])


def _marked(rows: DataFrame, ids: DataFrame, table: str) -> DataFrame:
    return rows.join(ids.withColumn("_erase", F.lit(True)), _customer(table) == F.col("_customer"), "left")


def _erased(rows: DataFrame, ids: DataFrame, table: str) -> DataFrame:
    blank = {c: F.lit(None if kind == "date" else "").cast(kind) for c, kind in rows.dtypes if c in schema.PERSONAL_COLUMNS}
    return _marked(rows, ids, table).select(*[
        F.when(F.col("_erase"), blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c) for c in rows.columns])


def _counts(rows: DataFrame, ids: DataFrame, table: str) -> DataFrame:
    personal = reduce(Column.__or__, [F.coalesce(F.col(c).cast("string") != "", F.lit(False)) for c in schema.PERSONAL_COLUMNS])
    return _marked(rows, ids, table).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_erase").alias("erased_rows"), F.count_if(personal).alias("personal_rows"),
    ).select(F.lit(table).alias("table_name"), "*")
