"""Document fingerprints: scaled sketches of five-word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Which hashes stay depends on the hashes
alone, so sketches can be merged and compared however unequal the texts are. Texts of few shingles keep all of them;
against a sketch that kept a fraction, both sides are first cut to that fraction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
#: One hash in so many is kept ...
SCALE = 8
#: ... of texts with more distinct shingles than this.
KEEP_ALL = 256
_SPACE = " \t\n\r\f\x0b"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _fraction(hashes: Column) -> Column:
    """The hashes in the lowest ``1 / SCALE`` of the range of signed longs."""
    top = -(2**63) + 2**64 // SCALE
    return F.filter(hashes, lambda h: h < F.lit(top))


def _kept(hashes: Column) -> Column:
    """The sketch of all distinct hashes of a text."""
    few = F.size(hashes) <= KEEP_ALL
    return F.struct(F.when(few, 1).otherwise(SCALE).alias("scale"), F.array_sort(F.when(few, hashes).otherwise(_fraction(hashes))).alias("hashes"))


def sketch(text: Column) -> Column:
    """A struct of ``scale`` (1 if all hashes are kept, else ``SCALE``) and ``hashes``, sorted and distinct.

    Letters count in lower case, white space only separates. A text of fewer than five words is one shingle; a null text
    or one without words has none.
    """
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE)), r"[ \t\n\r\f\x0B]+")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - WORDS, F.lit(0))
        return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WORDS)))))

    some = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE)) != ""
    none = F.struct(F.lit(1).alias("scale"), F.array().cast("array<bigint>").alias("hashes"))
    return F.when(some, _let(_let(hashed, shingles), _kept)).otherwise(none)


def fingerprint(of: Column) -> Column:
    """A sketch as a string: its scale, then its hashes in hexadecimal."""
    return F.concat_ws(":", of["scale"].cast("string"), F.array_join(F.transform(of["hashes"], lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), ""))


def _cut(of: Column, other: Column) -> Column:
    """The hashes of a sketch at the scale at which it can be compared with another."""
    return F.when(of["scale"] < other["scale"], _fraction(of["hashes"])).otherwise(of["hashes"])


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1; two texts without words are alike."""

    def share(pair: Column) -> Column:
        both, either = F.size(F.array_intersect(pair["a"], pair["b"])), F.size(pair["a"]) + F.size(pair["b"])
        return F.when(either == 0, (a["hashes"] == b["hashes"]).cast("double")).otherwise(_let(both, lambda n: n / (either - n)))

    return _let(F.struct(_cut(a, b).alias("a"), _cut(b, a).alias("b")), share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; null if ``a`` has none to compare."""
    return _let(_cut(a, b), lambda own: F.try_divide(F.size(F.array_intersect(own, _cut(b, a))), F.size(own)))


def merged(a: Column, b: Column) -> Column:
    """The sketch of the shingles of both texts together, from their sketches alone."""
    union = F.array_union(_cut(a, b), _cut(b, a))
    thinned = F.struct(F.lit(SCALE).alias("scale"), F.array_sort(union).alias("hashes"))
    return F.when(F.greatest(a["scale"], b["scale"]) == 1, _let(union, _kept)).otherwise(thinned)
