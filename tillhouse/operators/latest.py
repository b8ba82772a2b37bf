"""Latest row per key.

The winner of each key is the row with the greatest ``(order..., attributes...)``
tuple, compared field by field with null least.  That is a ``max`` over a
struct, an ordinary aggregate: each task reduces its rows to one candidate per
key before the shuffle, so a key holding a third of all rows (a flagship store,
the walk-in account) costs one row per task, never one task for the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINNER = "_winner"


def ranking(order: Sequence[str], attributes: Sequence[str]):
    """The struct whose maximum picks the winner."""
    return F.struct(*[F.col(c) for c in [*order, *attributes]])


def latest_per_key(
    df: DataFrame, key: str, attributes: Sequence[str], order: Sequence[str] = ("OrderDate", "OrderID")
) -> DataFrame:
    """One row per ``key``: the winner's ``order`` columns and ``attributes``.

    Rows are ranked by ``order`` descending (null least, so undated rows lose
    to any dated row), remaining ties by the attributes in the given order.
    Repeated rows change nothing.
    """
    cols = [*order, *attributes]
    return (
        df.groupBy(key)
        .agg(F.max(ranking(order, attributes)).alias(WINNER))
        .select(key, *[F.col(f"{WINNER}.{c}").alias(c) for c in cols])
    )


def merge_latest(
    existing: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str] = ("OrderDate", "OrderID"),
) -> DataFrame:
    """Merge a batch of rows into a latest-per-key table.

    ``existing`` holds one row per key with the winner's ``order`` columns and
    ``attributes`` (the output of :func:`latest_per_key`).  The batch is reduced
    to its own winners first; then one full outer join per key keeps whichever
    side ranks higher.  Keys only in ``existing`` are kept as they were, keys
    only in the batch are added.  Merging the same batch again changes nothing.
    """
    cols = [*order, *attributes]
    new = latest_per_key(batch, key, attributes, order).select(key, ranking(order, attributes).alias("_new"))
    old = existing.select(key, ranking(order, attributes).alias("_old"))
    merged = old.join(new, key, "full_outer").select(
        key, F.greatest(F.col("_old"), F.col("_new")).alias(WINNER)
    )
    return merged.select(key, *[F.col(f"{WINNER}.{c}").alias(c) for c in cols])
