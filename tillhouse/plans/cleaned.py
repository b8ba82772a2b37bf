"""Cleaned extract lines, stored once and shared by all jobs over the same input.

Cleaning is the costly part of every report, so its result is written as a table that later jobs find again, at any input size and
from any session that names the same ``spark.checkpoint.dir``.  The table is looked up by what it was made from: the chosen files,
the stored files of the extract (path, size and time of change) and the code of the cleaning rules.  A change to any of them leads to
a new table; a job that stops while writing leaves nothing that others would read.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions import dates, numbers, text
from tillhouse.operators import storage
from tillhouse.plans import staging
from tillhouse.session import shared_root
from tillhouse.sources import extract

TABLE = "cleaned_lines"


def _digest(rows: DataFrame, *columns: str) -> str:
    """A checksum of all rows, in any order."""
    n, mixed = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).first()
    return f"{n}:{mixed}"


def input_key(spark: SparkSession, extract_path: str, files: DataFrame) -> str:
    """Names the input: equal as long as the same stored files and chosen file names are cleaned by the same rules."""
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(extract_path)
    rules = "".join(inspect.getsource(m) for m in (schema, staging, dates, numbers, text))
    parts = [_digest(stored, "path", "modificationTime", "length"), _digest(files, "file_name"), rules]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def cleaned_lines(rows: DataFrame, key: str) -> DataFrame:
    """The stored result of :func:`staging.clean_lines` for the input that ``key`` names; ``rows`` are cleaned if there is none yet."""
    spark = rows.sparkSession
    root = f"{shared_root(spark)}/tillhouse-cleaned/{key}"
    try:
        return storage.read_table(spark, root, TABLE)
    except FileNotFoundError:
        build = storage.new_build_id()
        storage.write_table(staging.clean_lines(extract.spread(rows)), storage.build_path(root, build, TABLE))
    try:
        storage.publish(spark, root, {TABLE: [storage.part_name(build, TABLE)]})
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":  # another job has stored the same lines meanwhile
            raise
    return storage.read_table(spark, root, TABLE)
