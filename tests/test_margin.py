"""Gross margin against a plain loop over sales and price versions."""

import datetime as dt
import decimal
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybook import jobs
from daybook.operators.ledger import sales_and_returns
from daybook.operators.pricing import eligible_purchase_terms, net_price
from daybook.plans.margin import with_purchase_price
from daybook.schemas import ddl_of
from daybook.sources.tables import Tables

Dec = decimal.Decimal
half_up = lambda x: x.quantize(Dec("0.01"), decimal.ROUND_HALF_UP)


def term(number, sku, doc, valid, price, series="STD"):
    return (number, sku, dt.date(2025, 1, doc), dt.date(2025, 1, valid), dt.datetime(2025, 1, doc), series, "S", Dec(price),
            None, None, None, None, None, None)


def test_price_in_force_on_each_day(spark):
    terms = spark.createDataFrame([
        term(1, "A", 3, 5, "10.00"), term(2, "A", 2, 9, "11.00"),   # the older document never replaces the newer one
        term(3, "A", 8, 12, "12.00"), term(4, "A", 8, 12, "13.00"),  # a tie, which the greater number wins
        term(5, "A", 9, 13, "99.00", "demo"), term(6, "B", 1, 20, "5.00")], ddl_of("purchase_terms"))
    days = [("A", dt.date(2025, 1, d), d) for d in (4, 5, 9, 11, 12, 30)] + [("B", dt.date(2025, 1, 19), 0), ("C", dt.date(2025, 1, 1), 1)]
    got = with_purchase_price(spark.createDataFrame(days, "sku string, day date, quantity int"), terms)
    assert {(r.sku, r.day.day): r.net_price and int(r.net_price) for r in got.collect()} == {
        ("A", 4): None, ("A", 5): 10, ("A", 9): 10, ("A", 11): 10, ("A", 12): 13, ("A", 30): 13, ("B", 19): None, ("C", 1): None}


def test_margin_matches_a_loop_over_all_sales(spark, sf0001):
    t = Tables(spark, sf0001)
    versions = defaultdict(list)
    for r in eligible_purchase_terms(t.purchase_terms).withColumn("net", net_price()).collect():
        versions[r.sku].append(((r.doc_date, r.valid_from, r.created_at, r.term_id), r.valid_from, r.net))
    category = {r.sku: r.category for r in jobs.product_category(spark, sf0001).collect()}
    sums = defaultdict(lambda: [Dec(0)] * 3)
    for r in sales_and_returns(t.ledger).where(F.col("out_location").between(101, 105)).collect():
        valid = [(key, net) for key, start, net in versions[r.sku] if start <= r.day]
        revenue = r.sign * (r.amount - (r.discount or 0))
        total = sums[r.day.replace(day=1), r.out_location, category.get(r.sku, "DİĞER REYONLAR")]
        total[:] = [total[0] + revenue, total[1] + (0 if valid else revenue),
                    total[2] + (r.sign * r.quantity * max(valid)[1] if valid else 0)]
    expected = set()
    for key, (revenue, uncosted, cost) in sums.items():
        costed, cost = revenue - uncosted, half_up(cost)
        pct = half_up((costed - cost) * 100 / costed) if costed else Dec("0.00")
        expected.add((*key, revenue, uncosted, cost, costed - cost, pct))
    assert {tuple(r) for r in jobs.monthly_gross_margin(spark, sf0001).collect()} == expected
