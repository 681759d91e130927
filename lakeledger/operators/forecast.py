"""Revenue forecasts for planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.reports import as_date, revenue


def forecast_revenue(sales: DataFrame, as_of: dt.date | str | None = None, weeks: int = 4, history_weeks: int = 8) -> DataFrame:
    """Expected daily revenue per region for the ``weeks`` after ``as_of`` (default today).

    A day is expected to bring what its weekday brought on average in the
    ``history_weeks`` up to ``as_of``; days without sales count as 0.
    ``sales`` holds one valid row per sale.  Returns ``region``,
    ``forecast_date``, ``expected_revenue``, and ``low_revenue`` and
    ``high_revenue``, two standard deviations of that weekday's revenue away
    and never below 0.  NULL is a region like any other; a region without sales
    in those weeks has no rows.
    """
    today = as_date(as_of)
    recent = sales.filter((F.col("sale_date") > F.date_sub(today, 7 * history_weeks)) & (F.col("sale_date") <= today))
    daily = recent.groupBy("region", "sale_date").agg(revenue("revenue"))
    amount = F.col("revenue").cast("double")

    def per_weekday(value: Column) -> Column:
        sums = [F.sum(F.when(F.dayofweek("sale_date") == day, value).otherwise(0.0)) for day in range(1, 8)]
        return F.array(*[total / history_weeks for total in sums])

    days = F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, 7 * weeks)))
    usual = daily.groupBy("region").agg(per_weekday(amount).alias("mean"), per_weekday(amount * amount).alias("square"))
    mean, square = (F.element_at(name, F.dayofweek("forecast_date")) for name in ("mean", "square"))
    spread = 2 * F.sqrt(F.greatest(square - mean * mean, F.lit(0.0)))
    return usual.withColumn("forecast_date", days).select(
        "region",
        "forecast_date",
        F.round(mean, 2).alias("expected_revenue"),
        F.round(F.greatest(mean - spread, F.lit(0.0)), 2).alias("low_revenue"),
        F.round(mean + spread, 2).alias("high_revenue"),
    )
