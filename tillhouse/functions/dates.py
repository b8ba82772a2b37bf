"""Day-first date parsing of order, opening and birth dates.

A value is trimmed and anything from its first white space on (a time of day)
is dropped.  What is left must be day, month and a four-digit year separated
throughout by one of '-', '/' or '.', or year-month-day separated by '-'.  Day
always comes before month: '03-04-2020' is the 3rd of April even if the writer
meant March 4th.  Dates that do not exist on the calendar ('31-02-2020'),
two-digit years, blanks and any other text give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import WHITE_SPACE, unicode_trim

# Day, month and year with one separator used throughout.
DAY_MONTH_YEAR = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})$"
# ISO-style year-month-day.
YEAR_MONTH_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

# Text without anything to trim or drop.
_BARE = r"^[0-9./-]+\z"


def date_text(col: Column) -> Column:
    """The date part of a value: trimmed, time of day dropped."""
    t = unicode_trim(F.coalesce(col, F.lit("")))
    return F.when(col.rlike(_BARE), col).otherwise(F.regexp_replace(t, rf"(?s){WHITE_SPACE}.*$", ""))


def _parts_of_text(t: Column) -> Column:
    # Once a layout matches, splitting on the separators gives the three numbers.
    nums = F.split(t, "[-/.]")
    is_dmy = t.rlike(DAY_MONTH_YEAR)
    is_ymd = t.rlike(YEAR_MONTH_DAY)
    layout = F.when(is_dmy, F.lit("dmy")).when(is_ymd, F.lit("ymd"))
    first, second, third = (nums.getItem(i).try_cast("int") for i in range(3))
    return F.struct(
        layout.alias("layout"),
        F.when(is_dmy, third).when(is_ymd, first).alias("year"),
        F.when(is_dmy | is_ymd, second).alias("month"),
        F.when(is_dmy, first).when(is_ymd, third).alias("day"),
    )


def date_parts(col: Column) -> Column:
    """Struct ``(layout, year, month, day)`` read from a date text.

    ``layout`` is 'dmy' or 'ymd' for text that matches a layout, else null, in
    which case the parts are null too.  The parts are not yet checked against
    the calendar.
    """
    return _parts_of_text(date_text(col))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null when the day does not exist in that month."""
    valid_month = (year >= 1) & (month >= 1) & (month <= 12) & (day >= 1)
    first = F.when(valid_month, F.make_date(year, month, F.lit(1)))
    return F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1))


# A day-first date rewritten as year-month-day, the only layout then parsed.
_CANONICAL = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_day_first(col: Column) -> Column:
    """Parse a date text, day before month; null when it is not a real date.

    The day-first layout is rewritten to year-month-day and parsed strictly, so
    impossible days are null; each step uses the previous one once or twice,
    which keeps the expression small when the optimizer inlines it.
    """
    canonical = F.regexp_replace(date_text(col), DAY_MONTH_YEAR, "$4-$3-$1")
    ok = canonical.rlike(_CANONICAL) & ~canonical.startswith("0000")
    return F.when(ok, canonical.try_cast("date"))


def parse_dates(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``(source, output)`` parsed dates.

    Each output is a struct ``(layout, year, month, day, value)``: the layout
    read ('dmy', 'ymd' or null), its parts, and the date.
    """
    n = len(columns)
    step = df.select("*", *[date_text(F.col(src)).alias(f"_d1_{i}") for i, (src, _) in enumerate(columns)])
    outs = []
    for i, (_, out) in enumerate(columns):
        t = F.col(f"_d1_{i}")
        p = _parts_of_text(t)
        canonical = F.regexp_replace(t, DAY_MONTH_YEAR, "$4-$3-$1")
        ok = canonical.rlike(_CANONICAL) & ~canonical.startswith("0000")
        outs.append(F.struct(
            p["layout"].alias("layout"), p["year"].alias("year"), p["month"].alias("month"), p["day"].alias("day"),
            F.when(ok, canonical.try_cast("date")).alias("value"),
        ).alias(out))
    step = step.select("*", *outs)
    return step.drop(*[f"_d1_{i}" for i in range(n)])
