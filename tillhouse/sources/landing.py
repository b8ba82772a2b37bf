"""File selection and header checks over a landing-folder listing.

A listing has one row per delivered file: ``file_name``, ``folder``,
``size_bytes``, ``modified_at`` and ``header_line`` (the file's first line as
written).  Only files directly in the landing folder count; archived files in
subfolders, unfinished uploads and notes are ignored.  Files named
``raw_offline_retail_sales_*.csv`` are the primary extracts; ``sales_*.csv``
files, an older export, are read only when no primary file exists, so the two
are never mixed and sales are never counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.functions.text import unicode_trim

LANDING_FOLDER = "landing/retail"
# File-name prefixes of the primary extracts and of the fallback export; both
# end in '.csv'.
PRIMARY_PREFIX = "raw_offline_retail_sales_"
FALLBACK_PREFIX = "sales_"
CSV_SUFFIX = ".csv"
PREFIXES = {"primary": PRIMARY_PREFIX, "fallback": FALLBACK_PREFIX}


class NoExtractFiles(RuntimeError):
    """No file in the landing folder matches either naming pattern."""


class MissingColumns(RuntimeError):
    """A chosen extract file lacks expected columns."""


def _matches(name: Column, prefix: str) -> Column:
    return name.startswith(prefix) & name.endswith(CSV_SUFFIX)


def with_pattern(listing: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Add ``pattern`` ('primary', 'fallback' or null) and ``chosen`` to a listing.

    ``chosen`` applies the fallback rule with an uncorrelated scalar subquery,
    so the whole decision stays one Spark plan.
    """
    name = F.col("file_name")
    direct = F.col("folder") == F.lit(folder)
    pattern = (
        F.when(direct & _matches(name, PRIMARY_PREFIX), F.lit("primary"))
        .when(direct & _matches(name, FALLBACK_PREFIX), F.lit("fallback"))
    )
    tagged = listing.withColumn("pattern", pattern)
    primaries = tagged.where(F.col("pattern") == "primary").select(F.count(F.lit(1)) > 0).scalar()
    chosen = (F.col("pattern") == "primary") | ((F.col("pattern") == "fallback") & ~primaries)
    return tagged.withColumn("chosen", F.coalesce(chosen, F.lit(False)))


def select_extract_files(listing: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """The files a load reads: ``(file_name, pattern)``, lazily.

    Use :func:`require_extract_files` to fail when nothing matches.
    """
    return with_pattern(listing, folder).where("chosen").select("file_name", "pattern")


def require_extract_files(chosen: DataFrame, folder: str = LANDING_FOLDER) -> int:
    """Count the chosen files and fail, naming folder and patterns, when there are none."""
    n = chosen.count()
    if n == 0:
        raise NoExtractFiles(
            f"No extract files in {folder!r} matching "
            f"'{PRIMARY_PREFIX}*{CSV_SUFFIX}' or '{FALLBACK_PREFIX}*{CSV_SUFFIX}'"
        )
    return n


# A comma outside double quotes: the field separator of one CSV record.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    """A CSV value without enclosing quotes, doubled quotes inside them single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def normalise_header(name: Column) -> Column:
    """Strip surrounding white space, then delete every byte-order mark; case stays."""
    return F.regexp_replace(unicode_trim(name), "\ufeff", "")


def header_fields(listing: DataFrame) -> DataFrame:
    """One row per header field: ``file_name, position, raw_name, column_name``."""
    fields = F.transform(F.split(F.col("header_line"), _FIELD_SPLIT), unquote)
    return listing.select(
        "file_name", F.posexplode(fields).alias("pos", "raw_name")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalise_header(F.col("raw_name")).alias("column_name"),
    )


def extract_headers(listing: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Header fields of the chosen files, before and after normalisation."""
    chosen = with_pattern(listing, folder).where("chosen")
    return header_fields(chosen)


def missing_columns(listing: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Expected columns absent from each CSV file directly in the landing folder.

    Returns ``(file_name, missing_column, chosen)``.  Matching is exact and
    case-sensitive; extra columns are never reported.  No join is needed: each
    file's normalised names are compared with the expected list as arrays.
    """
    csv = with_pattern(listing, folder).where(
        (F.col("folder") == F.lit(folder)) & F.col("file_name").endswith(CSV_SUFFIX)
    )
    fields = F.transform(F.split(F.col("header_line"), _FIELD_SPLIT), lambda f: normalise_header(unquote(f)))
    expected = F.array(*[F.lit(c) for c in schema.SALE_COLUMNS])
    return csv.select(
        "file_name", "chosen", F.explode(F.array_except(expected, fields)).alias("missing_column")
    ).select("file_name", "missing_column", "chosen")


def require_columns(listing: DataFrame, folder: str = LANDING_FOLDER) -> None:
    """Fail, naming each chosen file and the columns it lacks, before anything is written."""
    missing = (
        missing_columns(listing, folder)
        .where("chosen")
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("missing_column")).alias("columns"))
        .collect()
    )
    if missing:
        detail = "; ".join(f"{r['file_name']}: {', '.join(r['columns'])}" for r in missing)
        raise MissingColumns(f"Chosen extract files lack expected columns: {detail}")
