"""Packing without cuts: the least number of sequences on small cases, whole documents on odd rows."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillhouse.llm.whole_packing import WholePacker, best_fit, fill_sequences, least_sequences, pack_whole_documents

CAPACITY = 20


def _fewest(pieces, most):
    """The least number of sequences, by trying every place for every piece."""
    best = most

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            rest = rooms.copy()
            rest.remove(room)
            place(i + 1, [*rest, room - pieces[i]])
        place(i + 1, [*rooms, CAPACITY - pieces[i]])

    place(0, [])
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=9))
def test_search_finds_the_least_number(pieces):
    filled = fill_sequences(pieces, CAPACITY, looks=10**6, steps=10**6)
    assert sorted(x for sequence in filled for x in sequence) == sorted(pieces)
    assert all(sum(sequence) <= CAPACITY for sequence in filled)
    if pieces:
        assert least_sequences(pieces, CAPACITY) <= len(filled) == _fewest(pieces, len(pieces) + 1)


def test_search_beats_best_fit():
    pieces = [10, 9, 8, 8, 3, 2]  # best fit begins with 10 and 9, which leaves no room for the last piece
    assert len(best_fit(pieces, CAPACITY)) == 3 and len(fill_sequences(pieces, CAPACITY)) == 2


def test_a_small_pool_loses_nothing():
    sizes = np.random.default_rng(1).integers(1, 60, 500).tolist()
    packer, parts = WholePacker(CAPACITY, pool=16), defaultdict(list)
    for key, size in enumerate(sizes):
        for key_, piece, start, ids, sequence, offset in packer.add(key, bytes(4 * size)):
            parts[key_].append((piece, start, len(ids) // 4, sequence, offset))
    for key_, piece, start, ids, sequence, offset in packer.finish():
        parts[key_].append((piece, start, len(ids) // 4, sequence, offset))
    for key, size in enumerate(sizes):
        assert sorted(p[:3] for p in parts[key]) == [(i, s, min(CAPACITY, size - s)) for i, s in enumerate(range(0, size, CAPACITY))]
    assert packer.sequence <= 1.03 * sum(sizes) / CAPACITY + 1


def test_odd_documents_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made up: repeated rows and ids, null and empty texts, one very long text.
    rows = [(1, "a small text"), (1, "a small text"), (None, "no id"), (2, None), (3, ""), (4, "word after word " * 3000)] + [(10 + i, "x " * i) for i in range(200)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, piece int").repartition(2)
    found = pack_whole_documents(docs, max_tokens=256, tokenizer_file=path).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4 and r.start == 256 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.ids))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    for key, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        copies = 2 if key == 1 else 1
        assert b"".join(i for _, i in sorted(texts[key])) == ids * copies
    assert pack_whole_documents(docs.limit(0), tokenizer_file=path).collect() == []
