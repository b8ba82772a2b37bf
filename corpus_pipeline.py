"""Preparing a text corpus for training: language, toxicity, near copies, packing.

Each stage takes (spark, docs, folder) and returns what the next one works on. ``folder`` holds the tables as Parquet; ``docs`` has
the columns of ``documents``. The last stage returns packed pieces.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.language import fit_language, label_languages
from tillhouse.llm.near_copies import near_copies
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.session import scratch_path


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as a whole in place of its id, so that it goes through a scoring step and comes back complete."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Keeps documents whose predicted language is ``wanted``, by default any that the model has learned.

    Null texts and texts without letters have no language and are dropped.
    Where no document has a known language, none can be learned; texts with letters stay then too.
    """
    model = fit_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = label_languages(_rows(docs), model)
    return found.where(F.col("lang").isin(*(model.languages if wanted is None else wanted))).select("doc_id.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(_rows(docs), model).where("score < 0.5").select("doc_id.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Where ids are missing or repeated, documents are numbered first, so that one row stays even of rows that share an id.
    """
    key, rows = "doc_id", docs
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").limit(1).count():
        key, path = "_row", scratch_path(spark, "numbered")
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    groups = near_copies(rows.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return rows.join(first, key, "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, languages: Collection[str] | None = None) -> DataFrame:
    """All stages in a row over ``documents``; each result is stored and read again.

    Only documents in ``languages`` go on, by default those in any learned language.
    """
    settings = {"language": {"wanted": languages}}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder, **settings.get(name, {})).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
