"""SentencePiece encoding and decoding of texts of any length.

Giant texts are cut into parts that tasks encode on their own. A cut falls on the first space after a word: no piece of the
vocabulary holds a space after another character, so nothing is ever merged across it, and the parts' ids in a row are
exactly the ids of the whole text. The space itself comes back as the one that SentencePiece puts before every text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Code points from which on a text is cut, and that a part has at least.
LONG_TEXT = 32_768
TEXTS_AT_ONCE = 500
_CUT = re.compile(r"(?<=[^ ▁]) ")


@lru_cache(maxsize=2)
def _processor(model_file: str) -> SentencePieceProcessor:
    """The model of a file, kept by each worker process."""
    model = SentencePieceProcessor(model_file=model_file)
    if any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{model_file} has pieces that reach over the start of a word")
    return model


def cut_text(text: str, least: int = LONG_TEXT) -> Iterator[tuple[int, str]]:
    """Parts of a text and where they start; the space at each cut belongs to neither part."""
    start = 0
    while cut := _CUT.search(text, start + least):
        yield start, text[start : cut.start()]
        start = cut.end()
    yield start, text[start:]


def encode_texts(docs: DataFrame, model_file: str | None = None, long_text: int = LONG_TEXT) -> DataFrame:
    """A row for each part of each text: doc_id, start (code points before it) and ids (array).

    ``docs`` has doc_id and text. Texts below ``long_text`` code points are one part; a null text counts as empty and has
    no ids. Repeated rows and ids stay rows of their own. Other columns are ignored.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.lit(0).cast("long").alias("start"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts, parts = zip(*cut_text(batch["text"][i].as_py(), long_text))
                keys = pa.repeat(batch["doc_id"][i], len(parts))
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts, pa.int64()), pa.array(parts, pa.string())], ["doc_id", "start", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = model.encode(part["text"].to_pylist(), num_threads=1)
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter((i for own in ids for i in own), np.int32, offsets[-1])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["start"], pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "start", "ids"])

    long = F.char_length("text") >= long_text
    parts = texts.where(long).mapInArrow(cut, f"doc_id {kind}, start long, text string")
    spread = parts.repartition(docs.sparkSession.sparkContext.defaultParallelism * 4)
    return texts.where(~long).union(spread).mapInArrow(encode, f"doc_id {kind}, start long, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Adds ``text`` to the rows of ``encode_texts``: the part that the ids stand for.

    A whole text is its parts in order of ``start`` with a space between them. U+2581, which SentencePiece writes spaces as,
    comes back as a space.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                values, cuts = part["ids"].flatten().to_numpy().tolist(), np.diff(part["ids"].offsets.to_numpy()).cumsum().tolist()
                texts = [model.decode(values[a:b]) if b > a else "" for a, b in zip([0, *cuts], cuts)]
                yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "start", "ids"]).columns, pa.array(texts, pa.string())], ["doc_id", "start", "ids", "text"])

    return encoded.select("doc_id", "start", "ids").mapInArrow(decode, f"doc_id {kind}, start long, ids array<int>, text string")
