"""Weekly demand of every product in every store, forecast from the last ninety days.

Most products sell a few times a quarter in a store, so a plain recent average mostly repeats
chance. The forecast starts from the ninety-day rate, scaled by how the store as a whole is
trending. A straight line then turns that rate into a quantity. It is fitted to what was really
sold in the last four weeks after forecasts made the same way, and so learns how far a few recent
sales overstate the next week.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.config import STORES
from daybook.operators.ledger import SALE, with_class
from daybook.session import new_run_dir
from daybook.sources.tables import Tables

HORIZON_DAYS = 7
RATE_DAYS = 90
TREND_DAYS = 28  # whole weeks, as weekends sell more
FITTED_WEEKS = 4


@dataclass(frozen=True)
class DemandForecast:
    """Forecasts by product and store, and how forecasts of past weeks turned out."""

    forecasts: DataFrame
    errors: DataFrame


def _weekly_rates(t: Tables, last_day: dt.date) -> DataFrame:
    """For each week's forecast (by its `origin`, the last day known): `rate`, `naive` and what was `sold` after.

    One pass over the daily sums serves all weeks: a day counts in several of them.
    """
    first = last_day - dt.timedelta(days=RATE_DAYS - 1 + 7 * FITTED_WEEKS)
    lines = with_class(t.ledger_since(first)).filter(
        (F.col("movement_class") == SALE) & F.col("out_location").isin(*STORES)
        & F.col("day").between(F.lit(first), F.lit(last_day)))
    daily = lines.groupBy("sku", F.col("out_location").alias("store"), "day").agg(F.sum("quantity").cast("double").alias("quantity"))
    origins = F.array(*[F.lit(last_day - dt.timedelta(days=7 * w)) for w in range(FITTED_WEEKS + 1)])
    age = F.date_diff("origin", "day")

    def within(low: int, high: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(low, high), F.col("quantity"))), F.lit(0.0))

    weekly = daily.withColumn("origin", F.explode(origins)).groupBy("origin", "store", "sku").agg(
        (within(0, RATE_DAYS - 1) * HORIZON_DAYS / RATE_DAYS).alias("rate"),
        (within(0, TREND_DAYS - 1) * HORIZON_DAYS / TREND_DAYS).alias("recent"),
        within(-HORIZON_DAYS, -1).alias("sold"),
        F.count_if(age.between(0, RATE_DAYS - 1)).alias("days")).where("days > 0")
    stores = weekly.groupBy("origin", "store").agg(
        F.coalesce(F.try_divide(F.sum("recent"), F.sum("rate")), F.lit(1.0)).alias("trend"))
    return weekly.join(F.broadcast(stores), ["origin", "store"]).select(
        "origin", "sku", "store", (F.col("rate") * F.col("trend")).alias("rate"), F.greatest("recent", F.lit(0.0)).alias("naive"), "sold")


def forecast_demand(t: Tables, last_day: dt.date) -> DemandForecast:
    """Quantity that each store will sell of each product in the seven days after `last_day`.

    Products with a sale in the store within ninety days get a forecast, 0 at least. Nothing
    after `last_day` is used. `errors` has a row for each past week: the squared errors of its
    forecasts, and of the naive one, the mean of the four weeks before.
    """
    path = new_run_dir(t.spark, "demand_forecast")
    _weekly_rates(t, last_day).write.parquet(path)  # read for fitting and for forecasting
    weekly = t.spark.read.parquet(path)
    past = F.col("origin") < F.lit(last_day)
    line = weekly.where(past).agg(F.regr_slope("sold", "rate").alias("slope"), F.regr_intercept("sold", "rate").alias("base"))
    fitted = line.select("base").scalar() + line.select("slope").scalar() * F.col("rate")
    made = weekly.withColumn("forecast", F.greatest(F.coalesce(fitted, "rate"), F.lit(0.0)))
    squared = lambda c: F.sum(F.pow(F.col(c) - F.col("sold"), 2))
    errors = made.where(past).groupBy("origin").agg(
        F.count(F.lit(1)).alias("series"), squared("forecast").alias("squared_error"), squared("naive").alias("naive_squared_error"))
    return DemandForecast(made.where(~past).select("sku", "store", "forecast"), errors)
