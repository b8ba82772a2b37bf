"""Dated versions of a key's attributes (a type-2 history).

A key's state on a day is the attributes of that day's winning row.  A version
is a maximal run of consecutive days-with-rows whose states are equal; a value
that comes back after a change starts a new version.  Each version is valid
from its first day to the day before the next version starts; the last one is
current.

The daily reduction is a map-side combined aggregate, so the windows that
follow see at most one row per key and day: a busy key is bounded by the
calendar span, not by its sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.latest import ranking


def dated_versions(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    day: str = "OrderDate",
    order: Sequence[str] = ("OrderID",),
) -> DataFrame:
    """``key, attributes..., valid_from, valid_to, is_current`` per version."""
    daily = (
        df.where(F.col(day).isNotNull())
        .groupBy(key, day)
        .agg(F.max(ranking(order, attributes)).alias("_w"))
        .select(key, day, F.struct(*[F.col(f"_w.{a}").alias(a) for a in attributes]).alias("_state"))
    )
    by_day = Window.partitionBy(key).orderBy(day)
    starts = daily.withColumn("_prev", F.lag("_state").over(by_day)).where(
        ~F.col("_state").eqNullSafe(F.col("_prev"))
    )
    next_start = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    return starts.select(
        key,
        *[F.col(f"_state.{a}").alias(a) for a in attributes],
        F.col(day).alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )
