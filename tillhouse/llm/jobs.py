"""One function per job of this package, taking (spark, folder); the folder holds the tables as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.language import fit_language, label_languages
from tillhouse.llm.near_copies import near_copies
from tillhouse.llm.nearest import top_k, usable
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pieces import decode_texts, encode_texts
from tillhouse.llm.resampling import resample
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.url_rules import WEB_RULES, judge_urls, rules_table
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.llm.whole_packing import pack_whole_documents
from tillhouse.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's url best, and its verdict; pages that no rule fits are allowed."""
    return judge_urls(_table(spark, folder, "pages"), rules_table(spark, WEB_RULES))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page as a WARC record and returns the catalogue read back from the archives."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others, by inner product of 8-bit components."""
    embeddings = _table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    return top_k(embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to: at least 90 % of three-word shingles in common."""
    return near_copies(_table(spark, folder, "documents"), words=3, percent=90)


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic; labels of fold 0 of 5 are held out."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document; the languages of fold 2 of 4 are held out."""
    docs = _table(spark, folder, "documents")
    model = fit_language(docs.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: size and digests of each part's ids and text."""
    return decode_texts(encode_texts(_table(spark, folder, "documents"))).select(
        "doc_id",
        "start",
        F.char_length("text").cast("long").alias("n_chars"),
        F.size("ids").cast("long").alias("n_ids"),
        F.xxhash64("ids").alias("ids_hash"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn to resemble the benchmark's texts; every document with its score."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=25, min_words=20)


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies when packed into few sequences without being cut, with a checksum of its ids."""
    pieces = pack_whole_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
