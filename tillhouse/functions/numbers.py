"""Numeric cleaning of money, quantity and multiplier text.

Cleaning steps, in order: strip surrounding white space; delete every ',', '$'
and '%'; turn an accounting negative '(x)' into '-x'; read what is left as a
decimal or scientific-notation number.  Anything else is null.  Values round
half away from zero to two decimals; quantities truncate toward zero.  A
well-formed number too large for its staged type is *out of range*: its value
is null and the flag is set, so the row can be quarantined instead of silently
losing the amount.

So '15%' is 15.00 and '1.234,56' is 1.23: commas are always thousands
separators to this load.

:func:`clean_numbers` adds the cleaned values to a DataFrame.  Text that is
already a plain number is parsed as it is; only other text goes through the
cleaning steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse import schema
from tillhouse.functions.text import unicode_trim

# A plain or scientific-notation number after cleaning: '12', '-3.5', '.5', '1e3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that cleaning leaves as it is, as nearly all values are written.
PLAIN_NUMBER = r"^[+-]?[0-9]+(?:\.[0-9]*)?\z"
# An accounting negative: the whole value wrapped in brackets.
BRACKETED = r"(?s)^\((.*)\)$"

# Quantities are truncated, so they are first read exactly: wide enough for
# 20 integer digits and 18 decimals.
_WIDE = T.DecimalType(38, 18)
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def number_text(col: Column) -> Column:
    """The text that is parsed: trimmed, symbols deleted, brackets turned into '-'.

    Written as one chain in which each step uses the previous one once, so the
    optimizer can inline it into filters without multiplying it.
    """
    removed = F.translate(unicode_trim(F.coalesce(col, F.lit(""))), ",$%", "")
    return F.regexp_replace(removed, BRACKETED, "-$1")


def _typed(text: Column, name: str) -> Column:
    """Struct (value, out_of_range) from the cleaned text.

    Money and multipliers are read straight into their staged decimal type:
    the cast rounds half away from zero once, on the exact written value, and
    gives null exactly when the rounded value needs more integer digits than
    the type holds, which is what out of range means.
    """
    is_number = text.rlike(NUMBER_PATTERN)
    if name == "Quantity":
        whole = text.try_cast(_WIDE).try_cast(T.LongType())
        out = is_number & (whole.isNull() | (whole < F.lit(_INT_MIN)) | (whole > F.lit(_INT_MAX)))
        value = F.when(is_number & ~out, whole).cast(T.IntegerType())
    else:
        typed = text.try_cast(schema.NUMERIC_TYPES[name])
        out = is_number & typed.isNull()
        value = F.when(is_number, typed)
    return F.struct(value.alias("value"), F.coalesce(out, F.lit(False)).alias("out_of_range"))


def clean_number(col: Column, name: str) -> Column:
    """Clean one numeric text column as a single expression.

    Returns a struct ``(value, out_of_range)``; ``value`` has the staged type of
    ``name`` (int for Quantity, decimal(9,2) for PointsMultiplier, decimal(18,2)
    otherwise).
    """
    return _typed(number_text(col), name)


def _written_number(source: Column) -> Column:
    """The text to parse, or null where cleaning leaves no number; only text that is neither empty nor written plainly is cleaned."""
    cleaned = F.get(F.filter(F.array(number_text(source)), lambda text: text.rlike(NUMBER_PATTERN)), F.lit(0))
    return F.when(source.rlike(PLAIN_NUMBER), source).when(source != "", cleaned)


def _parsed(text: Column, name: str) -> Column:
    """The number in its staged type (Quantity: the truncated bigint), or null."""
    if name == "Quantity":
        return text.try_cast(_WIDE).try_cast(T.LongType())
    return text.try_cast(schema.NUMERIC_TYPES[name])


def _flagged(parsed: Column, source: Column, name: str) -> Column:
    """Struct (value, out_of_range); whether a text is a number is asked again only where nothing could be parsed."""
    out = parsed.isNull() & _written_number(source).isNotNull()
    if name == "Quantity":
        beyond = F.coalesce((parsed < F.lit(_INT_MIN)) | (parsed > F.lit(_INT_MAX)), F.lit(False))
        return F.struct(F.when(~beyond, parsed).cast(T.IntegerType()).alias("value"), (beyond | out).alias("out_of_range"))
    return F.struct(parsed.alias("value"), out.alias("out_of_range"))


def clean_numbers(df: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add cleaned numbers to ``df``.

    ``columns`` holds ``(source column, rule name, output column)``; the rule
    name picks the staged type (a column name of the extract).  Each output is
    a struct ``(value, out_of_range)``.  One projection parses all values, the
    next flags those that could not be parsed.
    """
    parsed = df.select("*", *[_parsed(_written_number(F.col(source)), rule).alias(out) for source, rule, out in columns])
    return parsed.select(*df.columns, *[_flagged(F.col(out), F.col(source), rule).alias(out) for source, rule, out in columns])
