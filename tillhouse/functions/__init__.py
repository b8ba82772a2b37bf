"""Column expressions that clean the extract's text into typed values.

Everything here builds plain Spark SQL expressions (regular expressions, casts
and arithmetic), so cleaning runs inside whole-stage code generation with no
Python in the data path.
"""

from tillhouse.functions.dates import date_parts, parse_day_first
from tillhouse.functions.numbers import clean_number, number_text
from tillhouse.functions.text import blank_to_null, is_blank, rtrim_spaces, unicode_trim

__all__ = [
    "blank_to_null", "clean_number", "date_parts", "is_blank", "number_text",
    "parse_day_first", "rtrim_spaces", "unicode_trim",
]
