"""Warehouse checks: key violations, orphans, nulls and the load counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import duplicate_keys, null_counts, orphan_references, value_counts
from tillhouse.plans.dimensions import DIM_DATE_COLUMNS
from tillhouse.session import scratch_path


@dataclass
class Warehouse:
    """The built tables, by query name."""

    dim_date: DataFrame
    dim_loyalty_program: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    fact_sales: DataFrame


class WarehouseCheckFailed(RuntimeError):
    """Key or null violations were found; no table was replaced."""


PRIMARY_KEYS = {
    "dim_date": "DateKey", "dim_loyalty_program": "LoyalityProgramID", "dim_customer": "CustomerID", "dim_product": "ProductID",
    "dim_store": "StoreID", "fact_sales": "SalesID",
}
REFERENCES = {
    ("fact_sales", "DateKey"): ("dim_date", "DateKey"),
    ("fact_sales", "StoreID"): ("dim_store", "StoreID"),
    ("fact_sales", "CustomerID"): ("dim_customer", "CustomerID"),
    ("fact_sales", "ProductID"): ("dim_product", "ProductID"),
    ("fact_sales", "LoyalityProgramID"): ("dim_loyalty_program", "LoyalityProgramID"),
    ("dim_customer", "LoyalityProgramID"): ("dim_loyalty_program", "LoyalityProgramID"),
}
REQUIRED = {
    "dim_date": DIM_DATE_COLUMNS, "fact_sales": ["SalesID", "DateKey"],
    **{t: [PRIMARY_KEYS[t]] for t in ("dim_loyalty_program", "dim_customer", "dim_product", "dim_store")},
}


def _counts(w: Warehouse, *places: tuple[str, str]) -> DataFrame:
    """The value counts of these columns, from one scan of each table."""
    columns: dict[str, list[str]] = {}
    for table, column in dict.fromkeys(places):
        columns.setdefault(table, []).append(column)
    return value_counts(vars(w), columns)


def _required() -> list[tuple[str, str]]:
    return [(t, c) for t, columns in REQUIRED.items() for c in columns]


def check_primary_keys(w: Warehouse) -> DataFrame:
    """Null or repeated keys in the six tables; a correct build returns no rows."""
    return duplicate_keys(_counts(w, *PRIMARY_KEYS.items()), PRIMARY_KEYS)


def check_foreign_keys(w: Warehouse) -> DataFrame:
    """References to no dimension row; null references are allowed."""
    return orphan_references(_counts(w, *REFERENCES, *REFERENCES.values()), REFERENCES)


def check_not_null(w: Warehouse) -> DataFrame:
    """Null counts of the sixteen required columns; all are 0 in a correct build."""
    return null_counts(_counts(w, *_required()), REQUIRED)


def require_clean(w: Warehouse) -> None:
    """Fail when any key or null check finds rows, with the first of them and the table that holds them all.

    Each table is scanned once for all checks; the counts and what they show to be wrong are kept as tables.
    """
    problems = []

    def stored(found: DataFrame, name: str) -> tuple[DataFrame, str]:
        path = scratch_path(found.sparkSession, name)
        found.write.parquet(path)
        return found.sparkSession.read.parquet(path), path

    counts = _counts(w, *PRIMARY_KEYS.items(), *REFERENCES, *REFERENCES.values(), *_required())
    sound = (F.col("table_name") == "fact_sales") & (F.col("column_name") == "SalesID") & (F.col("rows") == 1) & F.col("value").isNotNull()
    counts, _ = stored(counts.where(~sound), "key-counts")  # nothing refers to a SalesID, so those held once are done with
    found, path = stored(duplicate_keys(counts, PRIMARY_KEYS), "key-violations")
    if pk := found.limit(10).collect():
        problems.append("repeated or null keys: " + ", ".join(f"{r.table_name}={r.key_value} x{r.rows}" for r in pk) + f" (all: {path})")
    found, path = stored(orphan_references(counts, REFERENCES), "reference-violations")
    if fk := found.limit(10).collect():
        problems.append("orphan references: " + ", ".join(f"{r.child_table}.{r.child_column}={r.value} x{r.rows}" for r in fk) + f" (all: {path})")
    if nn := null_counts(counts, REQUIRED).where(F.col("nulls") > 0).collect():
        problems.append("nulls: " + ", ".join(f"{r.table_name}.{r.column_name} x{r.nulls}" for r in nn))
    if problems:
        raise WarehouseCheckFailed("; ".join(problems))


def _as_metrics(counts: DataFrame, names: list[str]) -> DataFrame:
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in names]))
    )


def validation_metrics(staged: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """The four load counts: staged rows, fact rows, distinct customers and products in staging.

    Without a built fact, fact rows are counted from staging with the fact's
    own row rule, in the same single pass over staging.
    """
    is_fact = (
        F.col("OrderDate").isNotNull() & (F.col("StoreID") != "") & (F.col("CustomerID") != "") & (F.col("ProductID") != "")
    )
    counts = staged.agg(
        F.count(F.lit(1)).alias("stg_count"),
        F.count_if(is_fact).alias("fact_count"),
        F.count_distinct("CustomerID").alias("distinct_customers"),
        F.count_distinct("ProductID").alias("distinct_products"),
    )
    if fact is None:
        return _as_metrics(counts, ["stg_count", "fact_count", "distinct_customers", "distinct_products"])
    fact_count = _as_metrics(fact.agg(F.count(F.lit(1)).alias("fact_count")), ["fact_count"])
    return _as_metrics(counts, ["stg_count", "distinct_customers", "distinct_products"]).unionByName(fact_count)


def amount_mismatches(staged: DataFrame) -> DataFrame:
    """Staged lines whose amounts contradict each other, such as a percent discount read as an amount.

    ``total_gap`` is what the total differs by from amount less discount plus shipping; ``amount_gap`` what the amount differs by
    from quantity times unit price.  A gap is null where a value is missing; lines without any gap are left out.
    """
    total_gap = F.col("TotalAmount") - (F.col("OrderAmount") - F.col("DiscountAmount") + F.col("ShippingCost"))
    amount_gap = F.col("OrderAmount") - F.col("Quantity") * F.col("UnitPrice")
    return staged.select(
        "SourceFile", "OrderID", "StoreID", "CustomerID", "ProductID",
        "Quantity", "UnitPrice", "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount",
        total_gap.cast("decimal(28,2)").alias("total_gap"), amount_gap.cast("decimal(28,2)").alias("amount_gap"),
    ).where("total_gap != 0 or amount_gap != 0")
