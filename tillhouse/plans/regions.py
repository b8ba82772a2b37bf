"""Loading the deliveries of another region into an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import storage
from tillhouse.plans import warehouse, withdrawal
from tillhouse.sources.deliveries import read_extract_folder


def load_region(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Adds all lines of a region's landing folder of CSV files; returns what changed in each table.

    All its files are new, also those named like a loaded one.  Equal IDs mean the same store, customer or product in both regions,
    so the latest sale of either supplies the attributes; loyalty programs that the warehouse knows keep theirs.
    """
    build = storage.new_build_id()
    before = {t: storage.read_table(spark, root, t) for t in withdrawal.REPORTED}
    rows = read_extract_folder(spark, path)
    names = rows.select(F.col("SourceFile").alias("file_name")).distinct()
    storage.write_table(names, storage.build_path(root, build, "loaded_files"))
    warehouse.add_lines(spark, rows, root, build, keep_programs=True)
    return withdrawal.table_changes(before, {t: storage.read_table(spark, root, t) for t in withdrawal.REPORTED})
