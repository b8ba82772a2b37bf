"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for each node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest one, then its
    smaller ones. The number of rounds grows with the logarithm of the graph's size. Each state is a table in the
    shared folder, and smallest neighbours are aggregated before they are joined, so a hub is split like any other key.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "edges")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(pairs: DataFrame, both_ways: bool) -> DataFrame:
        """Links the neighbours of each node (``u``) to the smallest of them and itself."""
        around = pairs.union(pairs.select("v", "u")) if both_ways else pairs
        least = stored(around.groupBy("u").agg(F.least(F.min("v"), "u").alias("least")))
        moved = around.where("v > u") if both_ways else around
        linked = moved.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        return (linked if both_ways else linked.union(least)).where("u > v").distinct()

    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        pairs = stored(star(stored(star(pairs, True)), False))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
