"""Fast exact encoding with a word-level BPE tokenizer file.

The tokenizer drops white space and never merges across it, so a text's ids are the ids of its words
in a row. Words repeat far more than texts do: each batch is split and its distinct words found by
Arrow, and each worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 250_000
_ENDS = ".,;:!?"


def _byte_letters() -> dict[int, str]:
    """How byte-level BPE writes each byte: printable bytes as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, without special tokens around them."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Splitting also cuts at the separators U+001C to U+001F, which the tokenizer keeps, and
        # lower() knows a final sigma, which it doesn't: such texts go to the tokenizer whole.
        self._unusual = ["\x1c", "\x1d", "\x1e", "\x1f", "Σ", *special]
        self._known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """The ids of one lower-case word."""
        if word.isalpha():
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            ids = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        elif word[-1] in _ENDS and word[:-1].isalpha():
            ids = self._ids(word[:-1]) + self._ids(word[-1:])
        else:
            parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(word)
            ids = array("I", [t.id for part, _ in parts for t in self._model.tokenize(part)]).tobytes()
        if len(word) <= 64:
            self._known[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        ids = self._known.get(word)
        return self._word(word) if ids is None else ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        normal, whole = [], {}
        for i, text in enumerate(texts):
            if text and any(x in text for x in self._unusual):
                whole[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                text = None
            elif text and not text.isascii():
                text = unicodedata.normalize("NFC", text)
            normal.append((text or "").lower())
        words = pc.utf8_split_whitespace(pa.array(normal, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids = [self._ids(w) if w else b"" for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        word = coded.indices.to_numpy()
        counts = sizes[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        place = np.repeat(starts[word] - ends[:-1].astype(np.int32), counts)
        place += np.arange(ends[-1], dtype=np.int32)
        out = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        cuts = (4 * ends[words.offsets.to_numpy()]).tolist()
        return [whole.get(i, out[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a file, kept by each worker process."""
    return WordEncoder(tokenizer_file)
