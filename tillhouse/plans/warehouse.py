"""The whole load, its restart and incremental loads, and dimension merges.

``build_warehouse`` runs: file choice, header check, staging, calendar,
dimensions, fact, rejects, then the key and null checks, and publishes the
build only when every check passes.  Staging is written once and every other
table is read from it, so the extract is cleaned once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions.text import blank_to_null
from tillhouse.operators import storage
from tillhouse.operators.latest import merge_latest
from tillhouse.operators.numbering import number_rows
from tillhouse.plans import dashboard, dimensions, facts, quality, staging
from tillhouse.sources import extract, landing
from tillhouse.sources.deliveries import read_extract_folder

FILE_COUNTS = ["staged_rows", "fact_rows", "rejected_rows"]

log = logging.getLogger("tillhouse.warehouse")

STATE_TABLES = {
    "dim_customer": ("CustomerID", schema.CUSTOMER_ATTRIBUTES),
    "dim_product": ("ProductID", schema.PRODUCT_ATTRIBUTES),
    "dim_store": ("StoreID", schema.STORE_ATTRIBUTES),
}


def state_name(dim: str) -> str:
    return f"{dim}_state"


TABLES = [
    "stage_sales", "sales_rejects", "dim_date", "dim_loyalty_program", "fact_sales", "loaded_files",
    *STATE_TABLES, *map(state_name, STATE_TABLES),
]


def build_warehouse(spark: SparkSession, listing: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Build and publish the warehouse under ``root``; returns the four validation counts."""
    files = landing.select_extract_files(listing)
    n_files = landing.require_extract_files(files)
    landing.require_columns(listing)
    rows = extract.rows_of_files(raw, files, n_files)
    return _build(spark, rows, root)


def build_from_folder(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Build and publish the warehouse from a landing folder of delivered CSV files of any size; returns the validation counts."""
    return _build(spark, read_extract_folder(spark, path), root)


def _stage(rows: DataFrame, path: Callable[[str], str]) -> tuple[DataFrame, DataFrame]:
    """Writes staging and rejects from lines that are cleaned once."""
    cleaned = staging.clean_lines(extract.spread(rows)).persist(StorageLevel.DISK_ONLY)
    staged = storage.write_table(staging.staged_lines(cleaned), path("stage_sales"))
    rejects = storage.write_table(staging.rejected_lines(cleaned), path("sales_rejects"))
    cleaned.unpersist()
    return staged, rejects


def _build(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    build_id = storage.new_build_id()
    def path(t: str) -> str:
        return storage.build_path(root, build_id, t)

    staged, rejects = _stage(rows, path)
    fact = write_model(staged, path)
    metrics = quality.validation_metrics(staged, fact)
    counts = {r.metric: r.value for r in metrics.collect()}
    log.info("build %s: %s", build_id, counts)
    names = staged.select("SourceFile").unionByName(rejects.select("SourceFile")).distinct()
    storage.write_table(names.withColumnRenamed("SourceFile", "file_name"), path("loaded_files"))
    storage.publish(spark, root, {t: [storage.part_name(build_id, t)] for t in TABLES})
    return spark.createDataFrame(list(counts.items()), "metric string, value bigint")


def write_model(staged: DataFrame, path: Callable[[str], str]) -> DataFrame:
    """Writes calendar, dimensions and fact from stored staging and checks their keys and nulls; returns the fact."""
    dim_date = storage.write_table(dimensions.dim_date(staged), path("dim_date"))
    loyalty = dimensions.dim_loyalty_program(staged)
    loyalty_t = storage.write_table(loyalty, path("dim_loyalty_program"))
    loyalty.unpersist()
    states = {
        "dim_customer": dimensions.customer_state(staged),
        "dim_product": dimensions.product_state(staged),
        "dim_store": dimensions.store_state(staged),
    }
    dims = {}
    for name, state in states.items():
        key, attrs = STATE_TABLES[name]
        written = storage.write_table(state, path(state_name(name)))
        dims[name] = storage.write_table(written.select(key, *attrs), path(name))
    storage.write_fact(facts.fact_sales(staged), path("fact_sales"))
    fact = staged.sparkSession.read.parquet(path("fact_sales"))
    quality.require_clean(quality.Warehouse(dim_date, loyalty_t, dims["dim_customer"], dims["dim_product"], dims["dim_store"], fact))
    return fact


def rerun_warehouse(spark: SparkSession, listing: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Restart after a stop at any point: build again from the input.

    Every build writes to a folder of its own and is published only when
    complete, so whatever a stopped attempt left behind is never read; the
    new build equals one uninterrupted run.
    """
    return build_warehouse(spark, listing, raw, root)


def load_new_files(spark: SparkSession, listing: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Load the chosen files that the published warehouse does not hold yet; returns one row per file.

    The new lines are added as by :func:`add_lines`.  A second run finds no new file.
    """
    build_id = storage.new_build_id()
    files = landing.select_extract_files(listing)
    landing.require_extract_files(files)
    landing.require_columns(listing)
    loaded = storage.read_table(spark, root, "loaded_files")
    new_files = storage.write_table(
        files.join(loaded, "file_name", "left_anti").select("file_name"), storage.build_path(root, build_id, "loaded_files"))
    n_new = new_files.count()
    if n_new == 0:
        return new_files.select("file_name", *[F.lit(0).cast("long").alias(c) for c in FILE_COUNTS])
    staged, rejects = add_lines(spark, extract.rows_of_files(raw, new_files, n_new), root, build_id)
    counts = new_files
    for name, counted in zip(FILE_COUNTS, (staged, facts.fact_filter(staged), rejects)):
        per_file = counted.groupBy(F.col("SourceFile").alias("file_name")).agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(per_file, "file_name", "left")
    return counts.select("file_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in FILE_COUNTS])


def add_lines(
    spark: SparkSession, rows: DataFrame, root: str, build_id: str, keep_programs: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add extract lines to a published warehouse; returns their staging and rejects.

    New staging, reject and fact rows and calendar days go to folders of their own beside the earlier ones; new SalesIDs continue
    after the largest.  Dimensions are merged with the new lines into new folders.  All tables change together when the load is
    published, after its checks; a load that stops before that changes nothing.  The names of the files that the lines come from
    are expected in the build's ``loaded_files``.

    A known loyalty program with other attributes in the new lines is an error, unless ``keep_programs`` says that it stays as it is.
    """

    def path(table: str) -> str:
        return storage.build_path(root, build_id, table)

    version, tables = storage.publication(spark, root)

    def published(table: str) -> DataFrame:
        return storage.read_parts(spark, root, tables[table])

    staged, rejects = _stage(rows, path)

    known_days = published("dim_date")
    dates = known_days.select(F.col("FullDate").alias("OrderDate")).unionByName(staged.select("OrderDate"))
    days = dimensions.dim_date(dates).join(known_days, "DateKey", "left_anti").select(*known_days.columns)
    days = storage.write_table(days, path("dim_date"))
    known_programs, tuples = published("dim_loyalty_program").select(*schema.LOYALTY_COLUMNS), staged.select(*schema.LOYALTY_COLUMNS)
    if keep_programs:
        tuples = tuples.join(known_programs.select("LoyalityProgramID"), "LoyalityProgramID", "left_anti")
    loyalty = dimensions.dim_loyalty_program(known_programs.unionByName(tuples))
    programs = storage.write_table(loyalty, path("dim_loyalty_program"))
    loyalty.unpersist()
    dims = {}
    for name, (key, attrs) in STATE_TABLES.items():
        state = storage.write_table(upsert_dimension(published(state_name(name)), staged, name), path(state_name(name)))
        dims[name] = storage.write_table(state.select(key, *attrs), path(name))

    parts = tables | {t: [storage.part_name(build_id, t)] for t in TABLES}
    for table in ("stage_sales", "sales_rejects", "dim_date", "loaded_files"):
        parts[table] = tables[table] + parts[table]
    parts["fact_sales"] = tables["fact_sales"]
    top = published("fact_sales").agg(F.max("SalesID")).first()[0] or 0
    new_fact = number_rows(facts.fact_rows(staged, keep_order_date=False), "SalesID", start=top + 1).select(*schema.FACT_COLUMNS)
    if not new_fact.isEmpty():
        storage.write_fact(new_fact, path("fact_sales"))
        new_fact = spark.read.parquet(path("fact_sales"))
        parts["fact_sales"] = [*tables["fact_sales"], storage.part_name(build_id, "fact_sales")]
    all_days = known_days.unionByName(days)
    quality.require_clean(quality.Warehouse(all_days, programs, dims["dim_customer"], dims["dim_product"], dims["dim_store"], new_fact))
    storage.publish(spark, root, parts | dashboard.renewed(spark, root, build_id, parts), version)
    return staged, rejects


def refresh_dashboard(spark: SparkSession, listing: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Load newly delivered files and bring the stored reports up to date; returns how each report changed."""
    before = dashboard.read_reports(spark, root)
    load_new_files(spark, listing, raw, root)
    return dashboard.report_changes(before, dashboard.read_reports(spark, root))


def dimension_rows(staged: DataFrame, dim: str) -> DataFrame:
    """The staged lines that count for a dimension, as it stores their values."""
    rows = staged.where(F.col(STATE_TABLES[dim][0]) != "")
    return rows.withColumn("LoyalityProgramID", blank_to_null(F.col("LoyalityProgramID"))) if dim == "dim_customer" else rows


def upsert_dimension(state: DataFrame, batch: DataFrame, dim: str) -> DataFrame:
    """Merge newly staged lines into a dimension's state (winner order columns kept)."""
    return merge_latest(state, dimension_rows(batch, dim), *STATE_TABLES[dim])


def write_dimension(merged_state: DataFrame, dim: str, state_path: str, table_path: str) -> DataFrame:
    """Replace a dimension and its state with a merge result; returns the dimension.

    The merge reads the old state, so it is checkpointed first: the old files
    can then be replaced safely.
    """
    key, attrs = STATE_TABLES[dim]
    merged = merged_state.checkpoint()
    merged.write.mode("overwrite").parquet(state_path)
    merged.select(key, *attrs).write.mode("overwrite").parquet(table_path)
    return merged_state.sparkSession.read.parquet(table_path)


def export_jdbc(fact: DataFrame, url: str, table: str, batch_size: int = 50_000, properties: dict | None = None) -> None:
    """Write the fact to a relational table in batches, replacing its rows.

    The table is created when absent; ``truncate`` keeps an existing table's
    definition and replaces its rows.
    """
    (
        fact.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )
