"""Typed staging of extract rows, the load's quarantine, and extract profiling.

One projection, :func:`assess`, computes for every extract line its staged
(typed) values and every reason it cannot be staged or loaded into the fact.
Staging, rejects, samples and profiles are all filters and aggregates over
that projection, so the cleaning expressions are written once and run once
per line, inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse import schema
from tillhouse.functions.dates import parse_dates as add_parsed_dates
from tillhouse.functions.dates import parse_day_first
from tillhouse.functions.numbers import clean_numbers
from tillhouse.functions.text import is_blank, rtrim_spaces, unicode_trim
from tillhouse.session import stored

STAGED_PREFIX = "_s_"
OUT_PREFIX = "_o_"

# Reason codes.  Load reasons keep a line out of staging; fact reasons keep a
# staged line out of the fact table.
RAGGED = "ragged"
TOO_LONG = "too_long:"
OUT_OF_RANGE = "out_of_range:"
NO_ORDER_DATE = "no_order_date"
BLANK_IDS = {"StoreID": "blank_store", "CustomerID": "blank_customer", "ProductID": "blank_product"}
LOAD_REASON_PATTERN = r"^(ragged|too_long:|out_of_range:)"


def staged_text(col: Column, name: str) -> Column:
    """Text as staged: null becomes ''; identifiers lose trailing spaces."""
    text = F.coalesce(col, F.lit(""))
    return rtrim_spaces(text) if name in schema.ID_COLUMNS else text


def assess(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract lines with their staged values and reasons.

    Output: the 40 raw text columns, the 40 staged columns prefixed ``_s_``,
    ``load_ok`` (no load reason), ``fact_ok`` (no fact reason), ``load_reasons``
    and ``fact_reasons`` (ascending arrays of codes), and the further columns
    named in ``keep``.

    Numbers are parsed first, then flagged; whether there are reasons comes
    next, reasons and texts last.  So few steps run more than once per value,
    and the rows between the projections stay narrow.
    """
    n = schema.NUMERIC_COLUMNS
    parsed = clean_numbers(rows.select(*schema.EXTRACT_COLUMNS, *keep), [(c, c, OUT_PREFIX + c) for c in n])
    def staged(c: str) -> Column:
        if c in n:
            return F.col(OUT_PREFIX + c)["value"]
        return F.col(STAGED_PREFIX + c) if c in schema.DATE_COLUMNS else staged_text(F.col(c), c)

    ragged = reduce(Column.__or__, [F.col(c).isNull() for c in schema.EXTRACT_COLUMNS])
    too_long = {c: _longer(staged(c), limit) for c, limit in schema.TEXT_LIMITS.items()}
    parsed = parsed.select(
        "*", *[parse_day_first(F.col(c)).alias(STAGED_PREFIX + c) for c in schema.DATE_COLUMNS],
        reduce(Column.__or__, [ragged, *too_long.values()]).alias("_bad_text"),
    )
    out = {c: F.col(OUT_PREFIX + c)["out_of_range"] for c in n}
    load_ok = ~reduce(Column.__or__, [F.col("_bad_text"), *out.values()])
    load = [F.when(ragged, F.lit(RAGGED))]
    load += [F.when(flag, F.lit(TOO_LONG + c)) for c, flag in too_long.items()]
    load += [F.when(flag, F.lit(OUT_OF_RANGE + c)) for c, flag in out.items()]

    fact = {NO_ORDER_DATE: staged("OrderDate").isNull()}
    fact |= {code: staged(c) == F.lit("") for c, code in BLANK_IDS.items()}
    fact_ok = ~reduce(Column.__or__, fact.values())
    # Few lines have reasons, so they are only put together for those that do.
    return parsed.select("*", load_ok.alias("load_ok"), fact_ok.alias("fact_ok")).select(
        *schema.EXTRACT_COLUMNS,
        *[staged(c).alias(STAGED_PREFIX + c) for c in schema.EXTRACT_COLUMNS],
        "load_ok",
        "fact_ok",
        _reasons("load_ok", load).alias("load_reasons"),
        _reasons("fact_ok", [F.when(flag, F.lit(code)) for code, flag in fact.items()]).alias("fact_reasons"),
        *keep,
    )


def _longer(text: Column, limit: int) -> Column:
    """Whether a text has more characters than ``limit``; they are counted only where its bytes could be that many."""
    return (F.octet_length(text) > limit) & (F.length(text) > limit)


def _reasons(ok: str, codes: list[Column]) -> Column:
    """The codes that are not null, ascending; none where ``ok`` holds."""
    return F.when(F.col(ok), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_compact(F.array(*codes))))


def staged_columns() -> list[Column]:
    return [F.col(STAGED_PREFIX + c).alias(c) for c in schema.EXTRACT_COLUMNS]


def stage_sales(rows: DataFrame) -> DataFrame:
    """The typed staging table: every line without a load reason, repeats kept."""
    return assess(rows).where("load_ok").select(*staged_columns())


def sales_rejects(rows: DataFrame) -> DataFrame:
    """Every line that does not reach the fact, as delivered, with all its reasons."""
    a = assess(rows)
    reasons = F.array_sort(F.array_union(F.col("load_reasons"), F.col("fact_reasons")))
    return a.where(~F.col("load_ok") | ~F.col("fact_ok")).select(*schema.EXTRACT_COLUMNS, reasons.alias("reasons"))


def clean_lines(rows: DataFrame) -> DataFrame:
    """Every line cleaned once, for staging and rejects alike.

    One row per line: the 40 staged columns, ``staged`` (no load reason) and ``rejected``, which holds the line as delivered and its
    reasons and is null for lines that reach the fact.
    """
    reasons = F.array_sort(F.array_union(F.col("load_reasons"), F.col("fact_reasons")))
    rejected = F.when(~F.col("load_ok") | ~F.col("fact_ok"), F.struct(*schema.EXTRACT_COLUMNS, reasons.alias("reasons")))
    return assess(rows).select(*staged_columns(), F.col("load_ok").alias("staged"), rejected.alias("rejected"))


def staged_lines(cleaned: DataFrame) -> DataFrame:
    """The typed staging table, read from cleaned lines."""
    return cleaned.where("staged").select(*schema.EXTRACT_COLUMNS)


def rejected_lines(cleaned: DataFrame) -> DataFrame:
    """The rows of :func:`sales_rejects`, read from cleaned lines."""
    return cleaned.where("rejected is not null").select("rejected.*")


def has_load_reason(reasons: Column) -> Column:
    return F.exists(reasons, lambda r: r.rlike(LOAD_REASON_PATTERN))


def sample_rejects(rejects: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines that could not be staged, as the failed-load report.

    Ordered by file, order number and then the other columns as text, nulls
    first.  A top-n sort keeps only ``n`` rows per task before the final merge.
    """
    order = ["SourceFile", "OrderID"] + [c for c in schema.EXTRACT_COLUMNS if c not in ("SourceFile", "OrderID")]
    return (
        rejects.where(has_load_reason(F.col("reasons")))
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .limit(n)
        .select("SourceFile", "OrderID", "reasons", *schema.NUMERIC_COLUMNS)
    )


def order_date_bounds(staged: DataFrame) -> DataFrame:
    """First and last order date and dated/undated counts; fails on no date at all."""
    agg = staged.agg(
        F.min("OrderDate").alias("first_date"),
        F.max("OrderDate").alias("last_date"),
        F.count("OrderDate").alias("dated_rows"),
        F.count_if(F.col("OrderDate").isNull()).alias("undated_rows"),
    )
    message = "Staging has no order date: the calendar cannot be built"
    return agg.select(
        F.when(F.col("first_date").isNull(), F.raise_error(F.lit(message)))
        .otherwise(F.col("first_date"))
        .cast(T.DateType())
        .alias("first_date"),
        "last_date",
        "dated_rows",
        "undated_rows",
    )


def _unpivot_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns).unpivot([], columns, "column_name", "raw")


def clean_numeric(raw: DataFrame) -> DataFrame:
    """Each distinct (column, text) of the numeric columns with its cleaned value.

    The values are made distinct first (a map-side combined aggregate) so each
    distinct text is cleaned once; Quantity truncates and PointsMultiplier has
    its own range, every value is reported as decimal(18,2).
    """
    pairs = _unpivot_text(raw, schema.NUMERIC_COLUMNS).distinct()
    return _cleaned_texts(pairs, "raw").select("column_name", "raw", "value", "out_of_range")


def _cleaned_texts(pairs: DataFrame, text: str) -> DataFrame:
    """Adds ``value`` and ``out_of_range`` of the text in column ``text``, by the rule of the column that ``column_name`` names."""
    rules = ["Quantity", "PointsMultiplier", "OrderAmount"]
    cleaned = clean_numbers(pairs, [(text, r, f"_c_{r}") for r in rules])
    pick = {r: F.col(f"_c_{r}") for r in rules}
    value = (
        F.when(F.col("column_name") == "Quantity", pick["Quantity"]["value"].cast(schema.MONEY))
        .when(F.col("column_name") == "PointsMultiplier", pick["PointsMultiplier"]["value"].cast(schema.MONEY))
        .otherwise(pick["OrderAmount"]["value"])
    )
    out = (
        F.when(F.col("column_name") == "Quantity", pick["Quantity"]["out_of_range"])
        .when(F.col("column_name") == "PointsMultiplier", pick["PointsMultiplier"]["out_of_range"])
        .otherwise(pick["OrderAmount"]["out_of_range"])
    )
    return cleaned.select(*pairs.columns, value.alias("value"), out.alias("out_of_range"))


def parse_dates(raw: DataFrame) -> DataFrame:
    """Each distinct (column, text) of the date columns with its day-first date."""
    pairs = _unpivot_text(raw, schema.DATE_COLUMNS).distinct()
    return add_parsed_dates(pairs, [("raw", "_d")]).select("column_name", "raw", F.col("_d.value").alias("value"))


# Most line hashes that are broadcast, about 100 MB.
BROADCAST_LINES = 4_000_000


def split_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that surely occur once, and all others, among them every line whose 39 sale columns another one equals as text.

    Only hashes of lines are counted and looked up, so that wide lines are shuffled only if very many of them are repeated.
    """
    hashed = rows.select(*schema.EXTRACT_COLUMNS, F.xxhash64(*schema.SALE_COLUMNS).alias("_line"))
    several = stored(hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_line"))
    if several.count() <= BROADCAST_LINES:
        several = F.broadcast(several)
    return tuple(hashed.join(several, "_line", how).select(*schema.EXTRACT_COLUMNS) for how in ("left_anti", "left_semi"))


def duplicate_sales_rows(rows: DataFrame) -> DataFrame:
    """Sale lines delivered more than once, within one file or across files.

    Lines are equal when all 39 sale columns are equal as text, null equal to
    null (grouping treats nulls as equal).  Only lines that share their hash
    with another are compared as text.  A group of copies is reduced by a
    partial aggregate on each task before the shuffle, so even a line repeated
    millions of times costs one row per task.
    """
    return (
        split_repeats(rows)[1].groupBy(*schema.SALE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("SourceFile")).alias("file_list"),
        )
        .where(F.col("copies") >= 2)
        .select(*schema.SALE_COLUMNS, "copies", F.size("file_list").cast("int").alias("files"), "file_list")
    )


def column_quality_profile(rows: DataFrame) -> DataFrame:
    """One row per source column: nulls, blanks, unparseable, out of range, too long, distinct.

    All counts follow from a field's column and text, so equal fields are
    counted first and each distinct text is judged once.
    """
    fields = _unpivot_text(rows, schema.SALE_COLUMNS).groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    column, raw = F.col("column_name"), F.col("raw")
    is_number, is_date = column.isin(schema.NUMERIC_COLUMNS), column.isin(schema.DATE_COLUMNS)
    judged = _cleaned_texts(fields.withColumn("_number", F.when(is_number, raw)), "_number")
    limits = [F.when(column == c, _longer(staged_text(raw, c), schema.TEXT_LIMITS[c])) for c in schema.SALE_COLUMNS if c in schema.TEXT_LIMITS]
    unread = (is_number & F.col("value").isNull()) | (is_date & parse_day_first(F.when(is_date, raw)).isNull())
    kinds = {
        "nulls": raw.isNull(), "blanks": is_blank(raw), "unparseable": ~is_blank(raw) & unread, "out_of_range": F.col("out_of_range"),
        "too_long": F.coalesce(*limits, F.lit(False)),
    }
    profile = judged.groupBy("column_name").agg(
        *[F.sum(F.when(holds, F.col("n"))).alias(kind) for kind, holds in kinds.items()], F.count("raw").alias("distinct_values"))
    names = F.array(*map(F.lit, schema.SALE_COLUMNS))
    return rows.sparkSession.range(1).select(F.explode(names).alias("column_name")).join(profile, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in [*kinds, "distinct_values"]])


def id_spellings(staged: DataFrame) -> DataFrame:
    """The distinct values of each ID column, how many rows hold them, and the text that IDs of one entity share (``normalised``).

    Lines are reduced to distinct (column, value) with counts on each task, so a busy
    store or the walk-in account adds one row per task, not one per sale.
    """
    return (
        _unpivot_text(staged, schema.REFERENCE_COLUMNS)
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalised", F.lower(unicode_trim(F.col("raw"))))
        .where(F.col("normalised") != "")
    )


def key_variants(staged: DataFrame) -> DataFrame:
    """IDs that differ only in case or surrounding white space, per ID column."""
    return (
        id_spellings(staged).groupBy("column_name", "normalised")
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").alias("rows"))
        .where(F.size("variants") >= 2)
        .select("column_name", "normalised", "variants", F.col("rows").cast("long"))
    )


def ambiguous_dates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per chosen file, how many order dates could also be read month first.

    A date is ambiguous when it was read day-month-year, day and month differ
    and both are 12 or less, so swapping them is also a real date.
    """
    d = add_parsed_dates(rows.select("SourceFile", "OrderDate"), [("OrderDate", "_d")])
    p = F.col("_d")
    dated = p["value"].isNotNull()
    amb = dated & (p["layout"] == "dmy") & (p["day"] != p["month"]) & (p["day"] <= 12) & (p["month"] <= 12)
    per_file = d.groupBy(F.col("SourceFile").alias("file_name")).agg(
        F.count_if(dated).alias("dated_rows"),
        F.count_if(amb).alias("ambiguous_rows"),
    )
    return files.select("file_name").join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("dated_rows", F.lit(0)).cast("long").alias("dated_rows"),
        F.coalesce("ambiguous_rows", F.lit(0)).cast("long").alias("ambiguous_rows"),
        F.try_divide(F.col("ambiguous_rows").cast("double"), F.col("dated_rows").cast("double")).alias("ambiguous_share"),
    )
