"""Writing the warehouse: build folders, publishing and layout.

A build writes every table into a folder of its own, ``<root>/builds/<id>``.
Only when all tables are written and checked is the build published, by
writing one small file under ``<root>/published`` that lists the folders of
every table; readers use the latest.  A failed or interrupted build therefore
never changes the tables readers see, and a re-run simply builds again.  A load
that adds to a table lists its earlier folders and the new one.

The fact is partitioned by ``Year``.  Inside a year, date, store, customer and
product take turns in splitting the rows, so that each row group holds a part of
the dates and a part of each kind of ID.  A read by any of the four then skips
row groups: by their statistics for dates, by dictionaries and bloom filters for
IDs.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUILDS = "builds"
PUBLISHED = "published"
_PUBLICATION = "version bigint, tables map<string,array<string>>"
ID_BLOOM_COLUMNS = ["StoreID", "CustomerID", "ProductID"]


def new_build_id() -> str:
    """Sortable, unique build id: UTC time then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def build_path(root: str, build_id: str, table: str | None = None) -> str:
    path = f"{root.rstrip('/')}/{BUILDS}/{build_id}"
    return f"{path}/{table}" if table else path


def part_name(build_id: str, table: str) -> str:
    """A table folder of a build as listed when it is published."""
    return f"{BUILDS}/{build_id}/{table}"


def build_of(part: str) -> str:
    """The build that wrote a table folder."""
    return part.split("/")[1]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write (replacing) a Parquet table and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_CELL_BITS = 5


def _turns(*cells: Column) -> Column:
    """The bits of all cells in turn, the highest of each first."""
    n = len(cells)
    bits = [
        F.shiftleft(F.shiftright(cell, bit).bitwiseAND(1), bit * n + n - 1 - i)
        for bit in range(_CELL_BITS) for i, cell in enumerate(cells)
    ]
    return reduce(Column.__add__, bits)


def access_order() -> Column:
    """Where a fact row lies inside its year: near rows of about the same date whose IDs fall into the same cells."""
    cells = 1 << _CELL_BITS
    month, day = F.floor(F.col("DateKey") / 100) % 100 - 1, F.col("DateKey") % 100 - 1
    date = F.floor((month * 31 + day) * cells / (12 * 31)).cast("int")
    return _turns(date, *[F.pmod(F.xxhash64(c), F.lit(cells)).cast("int") for c in ID_BLOOM_COLUMNS])


def _laid_out(fact: DataFrame, files: int | None) -> DataFrame:
    """The fact's rows in the order in which they are stored."""
    # The place is a column, as a sort works out an expression anew for every comparison.
    order = ["Year", "_place", "DateKey", "SalesID"]
    placed = fact.withColumn("_place", access_order()).repartitionByRange(*([files] if files else []), *order)
    return placed.sortWithinPartitions(*order).drop("_place")


def write_fact(fact: DataFrame, path: str, files: int | None = None) -> None:
    """Write the fact partitioned by Year, laid out for reads by date, store, customer or product.

    ``files`` sets the number of files for rows of a single year.  Ranges go down to single lines, so a day, store or customer that holds most of the sales is spread over several tasks and files.
    """
    writer = _laid_out(fact, files).write.mode("overwrite").partitionBy("Year")
    for c in ID_BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def publish(spark: SparkSession, root: str, tables: dict[str, list[str]], after: int | None = None) -> None:
    """Make these folders (paths under ``root``) the tables that readers use, all at once.

    Each publication has the next number.  ``after`` is the number of the publication that the tables were made from: if another one
    has followed it since, this one fails, as it would undo that change.
    """
    version = (_latest(spark, root)[0] if after is None else after) + 1
    row = spark.createDataFrame([(version, tables)], _PUBLICATION)
    row.coalesce(1).write.json(f"{root.rstrip('/')}/{PUBLISHED}/{version:09d}")


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    try:
        found = spark.read.schema(_PUBLICATION).json(f"{root.rstrip('/')}/{PUBLISHED}/*").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    return (found.version, found.tables) if found else (0, {})


def publication(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The number of the latest publication and the folders of each table in use."""
    version, tables = _latest(spark, root)
    if not tables:
        raise FileNotFoundError(f"No published warehouse under {root}")
    return version, tables


def published_tables(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of each table in use."""
    return publication(spark, root)[1]


def unused_folders(spark: SparkSession, root: str) -> DataFrame:
    """``(folder, files, bytes)`` of the table folders under ``root`` that the latest publication doesn't list.

    They hold replaced tables and those of loads that stopped or still run.  Nothing here deletes them: do that when no load runs and
    no reader is left that began before the latest publication.
    """
    root = root.rstrip("/")
    used = spark.createDataFrame([(p,) for parts in published_tables(spark, root).values() for p in parts], "folder string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/{BUILDS}").select("path", "length")
    folder = F.concat(F.lit(f"{BUILDS}/"), F.array_join(F.slice(F.split(F.element_at(F.split("path", f"/{BUILDS}/"), -1), "/"), 1, 2), "/"))
    sizes = files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    return sizes.join(used, "folder", "left_anti")


def read_parts(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    """The rows of these folders of one table, however many there are, as a single scan."""
    # Without this option, folders that are each partitioned by Year can't be read together.
    return spark.read.option("ignoreInvalidPartitionPaths", "true").parquet(*[f"{root.rstrip('/')}/{part}" for part in parts])


def part_of(path: Column) -> Column:
    """The table folder, as published, that holds a file partitioned by Year."""
    return F.regexp_extract(path, rf"^.*/({BUILDS}/[^/]+/.+)/Year=[^/]*/[^/]*$", 1)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the published warehouse."""
    return read_parts(spark, root, published_tables(spark, root)[table])
