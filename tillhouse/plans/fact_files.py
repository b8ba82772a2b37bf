"""Merging the small files that frequent loads leave in the stored fact."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import storage
from tillhouse.plans.kpis import revenue

SMALL_FILE = 64 << 20  # bytes
AT_ONCE = 12  # years written side by side


def fact_files(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    """One row per file of these fact folders that holds rows: ``(part, Year, size, rows, revenue)``."""
    path = F.col("_metadata.file_path")
    return (
        storage.read_parts(spark, root, parts)
        .select("Year", "TotalAmount", path.alias("path"), F.col("_metadata.file_size").alias("size"))
        .groupBy("Year", "path", "size")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("TotalAmount").alias("revenue"))
        .select(storage.part_of(F.col("path")).alias("part"), "Year", "size", "rows", "revenue")
    )


def _to_merge(files: DataFrame, small: int) -> tuple[list[str], dict[int, int]]:
    """The folders holding small files of years that have several of them, and the bytes of each year in these folders."""
    per_year = (
        files.groupBy("part", "Year").agg(F.count_if(F.col("size") < small).alias("small"), F.sum("size").alias("bytes")).collect()
    )  # a row for each folder and year
    small_files = Counter()
    for r in per_year:
        small_files[r.Year] += r.small
    surplus = {year for year, n in small_files.items() if n > 1}
    parts = {r.part for r in per_year if r.small and r.Year in surplus}
    sizes: dict[int, int] = {}
    for r in per_year:
        if r.part in parts:
            sizes[r.Year] = sizes.get(r.Year, 0) + r.bytes
    return sorted(parts), sizes


def merge_fact_files(spark: SparkSession, root: str, small: int = SMALL_FILE) -> DataFrame:
    """Merge the published fact's small files, so that each year keeps at most one file below ``small`` bytes.

    Returns ``(Year, rows, revenue, files_before, files_after, surplus_files)``.  The rows stay the same, SalesIDs included, as does
    their layout.  Only folders with small files to merge are written anew, each year into a folder of its own: a year that fills
    large files is therefore left alone later, and a merge costs as much as was loaded since the one before.  Merged files may shrink,
    so merging repeats until nothing is left to merge.

    Readers see the new folders all at once when they are published.  If another load has been published since the start, this fails
    and changes nothing.  The replaced files stay on disk for readers that still use them; see ``storage.unused_folders``.
    """
    version, tables = storage.publication(spark, root)
    build, parts, turn = storage.new_build_id(), tables["fact_sales"], 0
    while True:
        merged, sizes = _to_merge(fact_files(spark, root, parts), small)
        if not merged:
            break
        rows = storage.read_parts(spark, root, merged)
        names = {year: f"fact_sales_{turn}_{year}" for year in sorted(sizes)}

        def write(year: int) -> None:
            path = storage.build_path(root, build, names[year])
            storage.write_fact(rows.where(F.col("Year") == year), path, max(1, sizes[year] // (2 * small)))

        with ThreadPoolExecutor(AT_ONCE) as pool:  # a year that fills one file is the work of one task
            list(pool.map(write, names))
        replaced = set(merged)
        parts = [p for p in parts if p not in replaced] + [storage.part_name(build, name) for name in names.values()]
        turn += 1
    if turn:
        storage.publish(spark, root, tables | {"fact_sales": parts}, version)

    def files(parts: list[str], *more) -> DataFrame:
        return fact_files(spark, root, parts).groupBy("Year").agg(F.count(F.lit(1)).alias("files"), *more)

    surplus = F.greatest(F.count_if(F.col("size") < small) - 1, F.lit(0)).alias("surplus_files")
    after = files(parts, F.sum("rows").alias("rows"), revenue("revenue").alias("revenue"), surplus)
    before = files(tables["fact_sales"]).withColumnRenamed("files", "files_before")
    return after.join(before, "Year").select("Year", "rows", "revenue", "files_before", F.col("files").alias("files_after"), "surplus_files")
