"""Session settings the jobs rely on: the shared checkpoint folder.

Jobs that cut lineage (checkpoints, scratch tables) write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without one
gets a fresh private folder, so single-machine runs and tests work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-checkpoint-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The folder for tables that other sessions can find again: the one the cluster names, else this session's own."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder.

    A join can split a hot key only where the other side is read as stored, not where it is still being aggregated.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tillhouse-{name}-{uuid.uuid4().hex}"
