"""Consecutive surrogate keys 1..n without sorting everything in one task.

Each row gets its position inside its input partition
(``monotonically_increasing_id`` minus the partition's base) plus the number of
rows in all earlier partitions.  The per-partition counts are one small
aggregate with one row per partition, so the offsets are broadcast with a size
bound set by the partition count, not by the data.

The counting job and the numbering job must see the same rows in each
partition.  A shuffle can be dealt out differently in the two, so rows are
checkpointed first, unless the caller knows that they come straight from stored
files (``stable=True``).  A partition that was not counted stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition in bits 33 and up


def number_rows(df: DataFrame, name: str, start: int = 1, stable: bool = False) -> DataFrame:
    """Add ``name`` (bigint): distinct, consecutive, from ``start``; in no set order."""
    if not stable:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part", "left")
        .withColumn(name, (F.coalesce("_offset", F.raise_error(F.lit("partition without an offset")).cast("long")) + local + F.lit(start)).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
