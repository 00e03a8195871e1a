"""The demand forecast beats the naive one on weeks it has not seen, and can't see ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook import jobs
from daybook.operators.ledger import with_class
from daybook.plans.demand import forecast_demand
from daybook.sources.tables import Tables


def sold(t, first, last):
    """Quantity by product and store, and the pairs with any sale, on the days first to last."""
    lines = with_class(t.ledger).where((F.col("movement_class") == "sale") & F.col("out_location").between(101, 105)
                                       & F.col("day").between(F.lit(first), F.lit(last)))
    return {(r.sku, r.out_location): float(r.q) for r in lines.groupBy("sku", "out_location").agg(F.sum("quantity").alias("q")).collect()}


@pytest.mark.parametrize("last_day", [dt.date(2026, 6, 22), dt.date(2026, 3, 1)])
def test_error_is_well_below_the_naive_forecast(spark, sf001, last_day):
    t, days = Tables(spark, sf001), lambda n: last_day + dt.timedelta(days=n)
    made = forecast_demand(t, last_day)
    got = {(r.sku, r.store): r.forecast for r in made.forecasts.collect()}
    assert set(got) == set(sold(t, days(-89), last_day)) and min(got.values()) >= 0
    actual, recent = sold(t, days(1), days(7)), sold(t, days(-27), last_day)
    error = sum((f - actual.get(k, 0)) ** 2 for k, f in got.items())
    naive = sum((max(recent.get(k, 0) / 4, 0) - actual.get(k, 0)) ** 2 for k in got)
    assert error <= 0.9 * naive
    report = made.errors.orderBy("origin").collect()
    assert [r.origin for r in report] == [days(-7 * w) for w in (4, 3, 2, 1)]
    assert sum(r.squared_error for r in report) < sum(r.naive_squared_error for r in report)


def test_later_sales_have_no_influence(spark, sf0001):
    last_day = dt.date(2026, 4, 30)
    whole, cut = Tables(spark, sf0001), Tables(spark, sf0001)
    cut.use_ledger(whole.ledger.where(F.col("day") <= F.lit(last_day)))
    rows = lambda t: {(r.sku, r.store): pytest.approx(r.forecast) for r in forecast_demand(t, last_day).forecasts.collect()}
    assert {k: v.expected for k, v in rows(cut).items()} == rows(whole)


def test_no_sales_no_forecast(spark, sf0001):
    assert jobs.demand_forecast(spark, sf0001, dt.date(2019, 1, 1)).collect() == []
