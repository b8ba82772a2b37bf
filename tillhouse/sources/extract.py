"""Rows of the chosen extract files.

The extract table holds every delivered line as text, with ``SourceFile``
naming its delivery file.  A load reads only the lines of the files the
landing-folder rules choose.  The chosen-file list is a listing, far smaller
than the rows, so it is broadcast into a semi-join when its size is below a
checked bound; above the bound the semi-join shuffles and adaptive execution
splits any file that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.sources import landing

# Most chosen file names broadcast into the row filter (about 100 bytes each).
BROADCAST_FILE_LIMIT = 200_000

LISTING_TABLE = "landing_files"
EXTRACT_TABLE = "retail_sales_raw"
LEGACY_TABLE = "retail_sales_legacy"


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{LISTING_TABLE}.parquet")


def extract_path(folder: str) -> str:
    return f"{folder}/{EXTRACT_TABLE}.parquet"


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered lines, 40 text columns in contract order."""
    return spark.read.parquet(extract_path(folder)).select(*schema.EXTRACT_COLUMNS)


def read_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The older system's lines in the same 40 text columns; its export time is left out."""
    return spark.read.parquet(f"{folder}/{LEGACY_TABLE}.parquet").select(*schema.EXTRACT_COLUMNS)


def read_raw_spread(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered lines, spread over the task slots for cleaning."""
    return spread(read_raw(spark, folder))


def spread(df: DataFrame) -> DataFrame:
    """Deal an extract stored in fewer splits than there are task slots out to all slots before it is cleaned.

    Cleaning is per line and costly, so it should not be left to the one or two tasks that read a few large row groups.  An extract
    with at least as many splits is returned as it is, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def rows_of_files(raw: DataFrame, files: DataFrame, n_files: int | None = None) -> DataFrame:
    """Keep the rows whose SourceFile is one of ``files.file_name``.

    ``n_files``, when known, decides between a broadcast and a shuffled
    semi-join; unknown sizes are counted first.
    """
    names = files.select(F.col("file_name").alias("SourceFile"))
    if n_files is None:
        n_files = names.count()
    if n_files <= BROADCAST_FILE_LIMIT:
        names = F.broadcast(names)
    return raw.join(names, "SourceFile", "left_semi").select(*schema.EXTRACT_COLUMNS)


def chosen_rows(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """The lines of the files a load reads; fails when no file is chosen."""
    chosen = landing.select_extract_files(listing)
    n = landing.require_extract_files(chosen)
    return rows_of_files(raw, chosen, n)
