"""Forecasts of the units a product sells in a month, from the months before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT = "customer_product_id"

#: Numbers of past months whose mean may serve as the forecast.
WINDOWS = (1, 2, 3, 6, 12)
#: Past months on which the windows are compared.
TRIALS = 3


def _mean_before(skipped: int, window: int) -> Column:
    """Mean of ``window`` months of ``recent`` after the newest ``skipped`` ones; months before the first sale don't count."""
    total = F.aggregate(F.slice("recent", skipped + 1, window), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return F.greatest(total / F.least(F.lit(window), F.col("age") - skipped), F.lit(0.0))


def forecast_units(items: DataFrame, month: dt.date) -> DataFrame:
    """Forecast the units of ``month`` (its first day) for every product sold before it.

    The forecast is the mean of the last months, never below zero.  How many months, is
    chosen for all products together: the window with the smallest absolute error when each
    of the last ``TRIALS`` months is forecast from those before it.  Only sales
    before ``month`` have a say in ``predicted_units``; ``actual_units`` are those sold in it.

    Null products are left out, null quantities count as 0, returns lower the units.  Line
    items are summed per product and month first, so a product's history is one short list.
    """
    number = F.year("transaction_ts") * 12 + F.month("transaction_ts")
    ago = F.lit(month.year * 12 + month.month) - number
    monthly = items.where(F.col(PRODUCT).isNotNull() & (ago >= 0)).groupBy(PRODUCT, ago.alias("ago")).agg(
        F.sum(F.coalesce("order_quantity", F.lit(0))).cast("bigint").alias("units"))
    units = F.map_from_entries(F.collect_list(F.struct("ago", "units")))
    past = F.sequence(F.lit(1), F.lit(TRIALS + max(WINDOWS)))
    history = monthly.groupBy(PRODUCT).agg(units.alias("units"), F.max("ago").alias("age")).where("age > 0").select(
        PRODUCT, "age", F.coalesce(F.element_at("units", F.lit(0)), F.lit(0)).cast("bigint").alias("actual_units"),
        F.transform(past, lambda i: F.coalesce(F.element_at("units", i), F.lit(0)).cast("bigint")).alias("recent"))

    def error(window: int) -> Column:
        return sum(F.coalesce(F.sum(F.when(F.col("age") > trial, F.abs(
            _mean_before(trial, window) - F.element_at("recent", trial)))), F.lit(0.0)) for trial in range(1, TRIALS + 1))

    errors = history.agg(*[error(w).alias(str(w)) for w in WINDOWS]).first()
    best = min(WINDOWS, key=lambda w: (errors[str(w)], -w))
    return history.select(PRODUCT, F.lit(month).alias("forecast_month"), _mean_before(0, best).alias("predicted_units"),
                          F.element_at("recent", 1).alias("last_month_units"), "actual_units")


def forecast_demand(items: DataFrame, held_out: dt.date, coming: dt.date) -> DataFrame:
    """Forecasts for a month already sold, to prove the method, and for a coming one, without ``actual_units``."""
    return forecast_units(items, held_out).unionByName(
        forecast_units(items, coming).withColumn("actual_units", F.lit(None).cast("bigint")))
