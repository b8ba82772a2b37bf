"""Monthly revenue forecast from a linear trend over complete months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revenue_trend_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Fit revenue = a + b t by least squares and project ``horizon`` months ahead.

    ``monthly`` is the month-over-month report: one row per calendar month
    with ``Year``, ``Month``, ``revenue`` and ``partial_month``.  Months are
    numbered t = 0, 1, ... in calendar order (a window over the months, one row
    each); only complete months are fitted, empty ones with revenue 0.  Fewer
    than two complete months give no rows.
    """
    t = (F.row_number().over(Window.orderBy("Year", "Month")) - 1).cast("int")
    numbered = monthly.select("Year", "Month", F.col("revenue").cast("double").alias("y"), "partial_month", t.alias("t"))
    fit = numbered.agg(
        F.count_if(~F.col("partial_month")).alias("n"),
        F.sum(F.when(~F.col("partial_month"), F.col("t"))).cast("double").alias("st"),
        F.sum(F.when(~F.col("partial_month"), F.col("y"))).alias("sy"),
        F.sum(F.when(~F.col("partial_month"), F.col("t") * F.col("y"))).alias("sty"),
        F.sum(F.when(~F.col("partial_month"), F.col("t") * F.col("t"))).cast("double").alias("stt"),
        F.max("t").alias("last_t"),
        F.max(F.make_date("Year", "Month", F.lit(1))).alias("last_month"),
    ).where(F.col("n") >= 2)
    b = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    coef = fit.select("last_t", "last_month", b.alias("b"), "n", "st", "sy")
    coef = coef.withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    ahead = coef.select("a", "b", "last_t", "last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("i"))
    month = F.add_months("last_month", F.col("i"))
    return ahead.select(
        F.year(month).alias("Year"),
        F.month(month).alias("Month"),
        (F.col("last_t") + F.col("i")).cast("int").alias("month_index"),
        (F.col("a") + F.col("b") * (F.col("last_t") + F.col("i"))).alias("forecast"),
    )
