"""Packing of tokenized documents into training sequences (vector bin packing).

A sequence has three limits at once: tokens, segments (pieces of documents) and loss-bearing tokens.
Pieces are placed by the dot-product heuristic: of the pieces that fit, the one whose demand points most
in the direction of the room that is left goes in next. What no whole piece fills is filled by a cut.

Each Spark partition packs its own documents in one pass, with a bounded window of waiting pieces: no
shuffle, no state between tasks, and a lost task is simply run again with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tokens import word_encoder

MAX_TOKENS = 2048
MAX_SEGMENTS = 64
WINDOW = 512
TEXTS_AT_ONCE = 1000
END_ID = 1


class SequencePacker:
    """Places pieces of examples into sequences under the three limits.

    An example is a key, its ids (little-endian unsigned 32-bit) and the number of leading ids that
    bear no loss. ``add`` and ``finish`` yield (key, start, ids, example length, sequence, offset).
    A sequence that no waiting piece can fill is cut into sequences whose lengths are powers of two,
    which trainers batch without padding.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int, window: int = WINDOW):
        if min(max_tokens, max_segments, max_loss_tokens, window) < 1:
            raise ValueError("all limits must be at least 1")
        self.limits = np.array([max_tokens, max_segments, max_loss_tokens], float)
        self.window = window
        self.sequence = 0
        self.waiting: list[tuple] = []  # key, ids, prompt length, start of what is left
        self.demand = np.zeros((window + 1, 3))

    def add(self, key, ids: bytes, prompt: int = 0) -> Iterator[tuple]:
        self._wait(key, ids, prompt, 0)
        while len(self.waiting) >= self.window or (self.waiting and self.demand[len(self.waiting) - 1, 0] >= self.limits[0]):
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._fill()

    def _wait(self, key, ids: bytes, prompt: int, start: int) -> None:
        n = len(ids) // 4
        if start < n:
            self.demand[len(self.waiting)] = n - start, 1, n - max(start, min(prompt, n))
            self.waiting.append((key, ids, prompt, start))

    def _take(self, i: int) -> tuple:
        """Removes a waiting piece; the last one moves to its place."""
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i] = last
            self.demand[i] = self.demand[len(self.waiting)]
        return piece

    def _fill(self) -> Iterator[tuple]:
        """Fills and closes one sequence."""
        room, placed = self.limits.copy(), []
        if self.demand[len(self.waiting) - 1, 0] >= room[0]:  # a long document fills sequences alone
            room = self._cut(len(self.waiting) - 1, room, placed)
        while self.waiting and room.min() >= 1:
            demand = self.demand[: len(self.waiting)]
            score = (demand / self.limits) @ (room / self.limits)
            fits = (demand <= room).all(axis=1)
            if fits.any():
                i = int(np.where(fits, score, -1).argmax())
                room = room - demand[i]
                placed.append((*self._take(i), None))
            else:
                room = self._cut(int(score.argmax()), room, placed)
        yield from self._close(placed, int(self.limits[0] - room[0]))

    def _cut(self, i: int, room: np.ndarray, placed: list) -> np.ndarray:
        """Places as much of a piece as there is room for; the rest waits on."""
        key, ids, prompt, start = self._take(i)
        n = len(ids) // 4
        end = int(min(n, start + room[0], max(start, prompt) + room[2]))
        placed.append((key, ids, prompt, start, end))
        self._wait(key, ids, prompt, end)
        return room - (end - start, 1, max(0, end - max(start, prompt)))

    def _close(self, placed: list, total: int) -> Iterator[tuple]:
        size = int(self.limits[0]) if total == self.limits[0] else 1 << (total.bit_length() - 1)
        offset = 0
        for key, ids, _, start, end in placed:
            n = len(ids) // 4
            end = n if end is None else end
            while start < end:
                length = min(end - start, size - offset)
                yield key, start, ids[4 * start : 4 * (start + length)], n, self.sequence, offset
                start, offset, total = start + length, offset + length, total - length
                if offset == size:
                    self.sequence, offset = self.sequence + 1, 0
                    size = 1 << (total.bit_length() - 1) if total else 0


def pack_documents(
    docs: DataFrame,
    *,
    prompt_column: str | None = None,
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int | None = None,
    end_id: int = END_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and packs them; one row for each piece of a document.

    Returns doc_id, start (ids of the document before the piece), length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset (place in the sequence, without gaps).
    ``end_id`` closes each document. With ``prompt_column`` that text comes first and bears no loss.

    Null and empty texts hold only ``end_id``. Repeated rows and repeated or null ids are packed as
    documents of their own. Other columns are ignored. An empty table gives no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    limits = max_tokens, max_segments, max_loss_tokens or max_tokens
    end = end_id.to_bytes(4, "little")
    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), prompt.cast("string").alias("prompt"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(path), SequencePacker(*limits)
        first = TaskContext.get().partitionId() << 33
        out, key_arrow = [], None

        def written() -> pa.RecordBatch:
            key, start, ids, n, sequence, offset = zip(*out)
            out.clear()
            longs = [pa.array(x, pa.int64()) for x in (start, [len(x) // 4 for x in ids], n, [first + s for s in sequence], offset)]
            columns = [pa.array(key, key_arrow), longs[0], longs[1], pa.array(ids, pa.binary()), *longs[2:]]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            key_arrow = batch.column(0).type
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                keys, texts, prompts = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                for key, ids, before in zip(keys, encoder.encode(texts), encoder.encode(prompts)):
                    out.extend(packer.add(key, before + ids + end, len(before) // 4))
                    if len(out) >= 2000:
                        yield written()
        out.extend(packer.finish())
        if out:
            yield written()

    return rows.mapInArrow(pack, schema)
