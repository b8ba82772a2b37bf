"""Exact order statistics without sorting the whole column in one task.

The value of a rank is searched for in an interval that narrows with each pass over the column: a quantile sketch of the values
inside brackets the rank between two of them, and one aggregate counts exactly how many lie below, at and between the two.  Once an
interval holds few rows, its distinct values come back to the driver.  That is at most ``most`` rows a rank however long the column
is, and each pass leaves about one row in ``accuracy / 4``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 10_000


@dataclass
class _Interval:
    """Where a rank is looked for: strictly between two values (null: no end), with the rows up to the first and inside."""

    low: object = None
    high: object = None
    before: int = 0
    rows: int = 0

    def holds(self, value: Column) -> Column:
        inside = value.isNotNull()
        if self.low is not None:
            inside &= value > F.lit(self.low)
        return inside if self.high is None else inside & (value < F.lit(self.high))


def exact_order_statistics(
    df: DataFrame, col: str, ranks: Sequence[int], n: int, accuracy: int = 10_000, most: int = MOST
) -> dict[int, object]:
    """Map each 1-based rank in ``ranks`` to the value of that rank in ascending order.

    ``n`` is the number of non-null values of ``col``.  Ranks outside 1..n are skipped.
    """
    value, result = F.col(col), {}
    open_ranks = {r: _Interval(rows=n) for r in sorted({r for r in ranks if 1 <= r <= n})}
    while wide := {r: i for r, i in open_ranks.items() if i.rows > most}:
        sketches = []
        for r, i in wide.items():
            share, margin = (r - i.before) / i.rows, 2.0 / accuracy
            sketches.append(F.percentile_approx(F.when(i.holds(value), value), [max(0.0, share - margin), min(1.0, share + margin)], accuracy))
        ends = df.agg(*sketches).first()
        parts = [(i.holds(value) & (value < a), value == a, (value > a) & (value < b), value == b) for i, (a, b) in zip(wide.values(), ends)]
        counts = iter(df.agg(*[F.count_if(p) for four in parts for p in four]).first())
        for (r, i), (a, b) in zip(wide.items(), ends):
            below, at_a, between, at_b = (next(counts) for _ in range(4))
            at_b = 0 if a == b else at_b
            rank = r - i.before
            if rank <= below:
                open_ranks[r] = _Interval(i.low, a, i.before, below)
            elif rank <= below + at_a:
                result[r] = a
            elif rank <= below + at_a + between:
                open_ranks[r] = _Interval(a, b, i.before + below + at_a, between)
            elif rank <= below + at_a + between + at_b:
                result[r] = b
            else:
                passed = below + at_a + between + at_b
                open_ranks[r] = _Interval(b, i.high, i.before + passed, i.rows - passed)
        open_ranks = {r: i for r, i in open_ranks.items() if r not in result}
    if open_ranks:
        wanted = F.lit(False)
        for i in {(i.low, i.high): i for i in open_ranks.values()}.values():
            wanted |= i.holds(value)
        found = sorted(tuple(row) for row in df.where(wanted).groupBy(col).agg(F.count(F.lit(1))).collect())
        for r, i in open_ranks.items():
            seen = i.before
            for v, count in found:
                if (i.low is None or v > i.low) and (i.high is None or v < i.high):
                    seen += count
                    if seen >= r:
                        result[r] = v
                        break
    return result
