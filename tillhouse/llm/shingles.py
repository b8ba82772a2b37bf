"""Hashed word shingles of many texts at once, straight from Arrow's UTF-8 bytes.

Words are runs of bytes other than space and U+0009 to U+000D; A-Z count as lower case. All steps run over blocks of bytes
in numpy, so a text costs no Python object per word, and a text of any length is cut only between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_LETTERS = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)[_LOWER]
_STEPS = np.random.default_rng(2).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 4096), _powers(_INVERSE, BLOCK_BYTES + 4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all of them."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in a row, and where each text's words begin (one more than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, starts, a, last = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], int(offsets[0]), int(offsets[-1])
    while a < last:
        b = min(a + BLOCK_BYTES, last)
        while b < last and not _SPACE[data[b]]:  # on to the end of the word
            ahead = np.flatnonzero(_SPACE[data[b : min(b + 4096, last)]])
            b = b + int(ahead[0]) if len(ahead) else min(b + 4096, last)
        block = data[a:b]
        space = _SPACE[block]
        first = offsets[(offsets >= a) & (offsets < b)] - a
        before, after = np.append(True, space[:-1]), np.append(space[1:], True)
        before[first] = True
        after[first[first > 0] - 1] = True
        begin, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
        up, down = (_UP, _DOWN) if len(block) <= len(_UP) else (_powers(_BASE, len(block)), _powers(_INVERSE, len(block)))
        sums = np.append(np.uint64(0), np.cumsum(_LETTERS[block] * up[: len(block)]))
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + a)
        a = b
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: all runs of ``words`` words.

    A text with fewer words is one shingle; a null text or one without words has none.
    """
    hashes, cuts = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * _STEPS[k]
    runs = mix(runs)
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if b - a >= words:
            own = np.sort(runs[a : b - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            own = hashes[a:b]
            yield mix((own * _STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else own
