"""Text helpers: Unicode white space, trailing spaces and blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped around values: the characters Python's
# str.isspace() accepts.  Tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# Ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)
# The same set as a Java regular-expression class.
WHITE_SPACE = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included)."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def rtrim_spaces(col: Column) -> Column:
    """Remove trailing U+0020 spaces only, the way identifiers are staged."""
    return F.rtrim(col)


def is_blank(col: Column) -> Column:
    """True for '' or text made only of white space; null stays null."""
    return unicode_trim(col) == F.lit("")


def blank_to_null(col: Column) -> Column:
    """'' becomes null; any other value, null included, is kept."""
    return F.when(col != F.lit(""), col)
