"""Packing of tokenized documents into few sequences without cutting any that fits (best-fit packing).

Which pieces share a sequence is decided by bin completion: the largest waiting piece opens a sequence, and the fillings around it that
no other filling dominates are tried, least waste first. A branch is given up once it wastes more than a better solution could.
Best-fit decreasing gives the first solution; the search only starts when that one may not be the best.

Each Spark partition packs its own documents in one pass, with a bounded pool of waiting pieces: no shuffle, no state between tasks,
and a lost task is simply run again with the same result. Only a task's last sequences can stay partly empty.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tokens import word_encoder
from tillhouse.llm.words import text_slices

MAX_TOKENS = 2048
POOL = 4096
END_ID = 0


class Supply:
    """How many pieces of each length are left. ``lengths`` has a bit for each length there is, so the best fit is one look."""

    def __init__(self, pieces: Sequence[int]):
        self.counts: dict[int, int] = defaultdict(int)
        self.lengths = 0
        for length in pieces:
            self.put(length)

    def put(self, length: int) -> None:
        self.counts[length] += 1
        self.lengths |= 1 << length

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths ^= 1 << length

    def fitting(self, room: int) -> int:
        """The largest length up to ``room``, 0 if there is none."""
        return max(0, (self.lengths & ((2 << max(room, 0)) - 1)).bit_length() - 1)


def least_sequences(pieces: Sequence[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces of over half a sequence can't share one, and next to those longer than capacity - k no piece of length k or more fits.
    """
    sizes = np.sort(np.asarray(pieces, np.int64))
    sums = np.append(0, np.cumsum(sizes))
    k = np.append(0, np.unique(sizes[sizes <= capacity // 2]))
    small, half, long = (np.searchsorted(sizes, x, side) for x, side in ((k, "left"), (capacity // 2, "right"), (capacity - k, "right")))
    free = (long - half) * capacity - (sums[long] - sums[half])
    more = -(-(sums[half] - sums[small] - free) // capacity)
    return int((len(sizes) - half + np.maximum(more, 0)).max())


def best_fit(pieces: Sequence[int], capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest sequence that has room."""
    filled, with_room, rooms = [], defaultdict(list), 0
    for length in sorted(pieces, reverse=True):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, []
            filled.append(sequence)
        sequence.append(length)
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return filled


def fillings(supply: Supply, room: int, most_waste: int, looks: int) -> Iterator[tuple[int, list[int]]]:
    """(waste, lengths) of the undominated ways to fill ``room``, larger pieces first, among the first ``looks`` fillings.

    A filling is dominated if a piece left outside could take the place of some of its pieces and waste less: what it replaces
    fits wherever that piece would have gone. Pieces are only borrowed: ``supply`` is whole again at the end.
    """
    chosen, sums, top = [], [1], room
    try:
        while looks:
            length = supply.fitting(min(room, top))
            if length:
                supply.take(length)
                chosen.append(length)
                sums.append(sums[-1] | sums[-1] << length)  # a bit for each total that some of the chosen pieces have
                room, top = room - length, length
                continue
            looks -= 1
            if room <= most_waste and not any(supply.lengths & (sums[-1] << more) for more in range(1, room + 1)):
                yield room, chosen.copy()
            while chosen:
                length = chosen.pop()
                sums.pop()
                supply.put(length)
                room, top = room + length, length - 1
                if supply.fitting(top):
                    break
            else:
                return
    finally:
        for length in chosen:
            supply.put(length)


def fill_sequences(pieces: Sequence[int], capacity: int, looks: int = 50, steps: int = 10_000) -> list[list[int]]:
    """The lengths in each sequence, with as few sequences as ``steps`` steps find; lengths go from 1 to ``capacity``.

    ``looks`` bounds the fillings compared around each largest piece. With both high enough, the number is the least possible.
    """
    best, least = best_fit(pieces, capacity), least_sequences(pieces, capacity)
    if len(best) == least:
        return best
    supply, total, waste = Supply(pieces), sum(pieces), 0
    placed: list[tuple[int, list[int]]] = []

    def ways() -> Iterator[tuple[int, list[int]]]:
        """What can go around the largest piece that is left without wasting more than a better solution could."""
        largest = supply.fitting(capacity)
        supply.take(largest)
        found = sorted(fillings(supply, capacity - largest, (len(best) - 1) * capacity - total - waste, looks), key=lambda f: f[0])
        supply.put(largest)
        return iter([(room, [largest, *rest]) for room, rest in found])

    branches = [ways()]
    while branches and steps and len(best) > least:
        steps -= 1
        if len(placed) == len(branches):  # this branch's last way has been followed to its end
            room, sequence = placed.pop()
            waste -= room
            for length in sequence:
                supply.put(length)
        way = next(branches[-1], None)
        if way is None or waste + way[0] > (len(best) - 1) * capacity - total:
            branches.pop()
            continue
        waste += way[0]
        placed.append(way)
        for length in way[1]:
            supply.take(length)
        if supply.lengths:
            branches.append(ways())
        else:
            best = [sequence for _, sequence in placed]
    return best


class WholePacker:
    """Places examples into sequences; ``add`` and ``finish`` yield (key, piece, start, ids, sequence, offset).

    ``ids`` are little-endian unsigned 32-bit. Only examples longer than a sequence are cut; their full pieces fill sequences alone.
    """

    def __init__(self, capacity: int, pool: int = POOL):
        if min(capacity, pool) < 1:
            raise ValueError("a sequence and the pool hold one token and one piece at least")
        self.capacity, self.pool = capacity, pool
        self.waiting: list[tuple] = []  # key, piece, start, ids
        self.sequence = 0

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        size = 4 * self.capacity
        for piece, at in enumerate(range(0, len(ids), size)):
            part = key, piece, at // 4, ids[at : at + size]
            if len(part[3]) == size:
                yield from self._close([part])
            else:
                self.waiting.append(part)
        if len(self.waiting) >= self.pool:
            yield from self._pack(share=0.75)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(share=1)

    def _pack(self, share: float) -> Iterator[tuple]:
        """Closes the fullest sequences, a ``share`` of all; the pieces of the others wait on."""
        by_length = defaultdict(list)
        for part in self.waiting:
            by_length[len(part[3]) // 4].append(part)
        filled = sorted(fill_sequences([len(p[3]) // 4 for p in self.waiting], self.capacity), key=sum, reverse=True)
        for sequence in filled[: int(np.ceil(share * len(filled)))]:
            yield from self._close([by_length[length].pop() for length in sequence])
        self.waiting = [part for parts in by_length.values() for part in parts]

    def _close(self, parts: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for part in parts:
            yield *part, self.sequence, offset
            offset += len(part[3]) // 4
        self.sequence += 1


def pack_whole_documents(docs: DataFrame, *, max_tokens: int = MAX_TOKENS, end_id: int = END_ID, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and packs them into few sequences of at most ``max_tokens``; one row for each piece.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, ids (binary, little-endian unsigned 32-bit),
    sequence_id and offset (place in the sequence, without gaps). ``end_id`` closes each document. Only documents longer than a
    sequence are cut, into pieces of ``max_tokens`` and a last one.

    Null and empty texts hold only ``end_id``. Repeated rows and repeated or null ids are packed as documents of their own. Other
    columns are ignored. An empty table gives no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(path), WholePacker(max_tokens)
        first, out, key_arrow = TaskContext.get().partitionId() << 33, [], None

        def written() -> pa.RecordBatch:
            key, piece, start, ids, sequence, offset = zip(*out)
            out.clear()
            length = [len(x) // 4 for x in ids]
            columns = [pa.array(key, key_arrow), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                       pa.array(ids, pa.binary()), pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

        def placed() -> Iterator[tuple]:
            nonlocal key_arrow
            for batch in batches:
                key_arrow = batch.column(0).type
                for part in text_slices(batch):
                    for key, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                        yield from packer.add(key, ids + end)
            yield from packer.finish()

        for row in placed():
            out.append(row)
            if len(out) == 2000:
                yield written()
        if out:
            yield written()

    return rows.mapInArrow(pack, f"doc_id {key_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")
