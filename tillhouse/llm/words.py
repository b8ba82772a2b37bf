"""Scores of words over many texts at once, computed once for each distinct word of a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coded_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """White-space separated lower-case words of all texts in a row: the distinct ones, a code for each, text bounds.

    Empty strings that splitting leaves at the ends of a text count as words.
    """
    split = pc.utf8_split_whitespace(pa.array([(t or "").lower() for t in texts], pa.large_string()))
    coded = split.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(), split.offsets.to_numpy()


def word_values(texts: list[str | None], value: Callable[[str], float]) -> tuple[np.ndarray, np.ndarray]:
    """``value`` of every word of all texts in a row, and where each text begins."""
    distinct, codes, cuts = coded_words(texts)
    values = np.array([value(w) for w in distinct]) if len(distinct) else np.zeros(1)
    return values[codes], cuts


SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose texts hold about ``most`` bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
