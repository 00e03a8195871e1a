"""Sketch-based queries against brute-force exact answers on the sf0.01 extract."""

from pyspark.sql import functions as F

from daybook import jobs
from daybook.operators.ledger import SALE, with_class
from daybook.sources.tables import Tables


def test_distinct_products_within_two_percent(spark, sf001):
    got = {(r["month"], r["store"]): r["products"] for r in jobs.approx_distinct_products_sold(spark, sf001).collect()}
    sales = with_class(Tables(spark, sf001).ledger).filter(F.col("movement_class") == SALE)
    exact = {(r["month"], r["store"]): r["n"] for r in sales.groupBy(
        F.trunc("day", "month").alias("month"), F.col("out_location").alias("store")
    ).agg(F.countDistinct("sku").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_basket_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["store"]: r for r in jobs.basket_value_quantiles(spark, sf001).collect()}
    receipts = Tables(spark, sf001).receipts.filter(F.col("day").isNotNull()).dropDuplicates(["receipt_id"])
    valid = receipts.filter((F.col("status") == "0") & F.col("gross").isNotNull() & F.col("vat").isNotNull()
                            & F.coalesce(F.col("doc_type") != "2", F.lit(True)))
    baskets = {}
    for r in valid.select("store", (F.col("gross") - F.col("vat")).cast("double").alias("b")).collect():
        baskets.setdefault(r["store"], []).append(r["b"])
    assert got.keys() == baskets.keys()
    for store, values in baskets.items():
        values.sort()
        n = len(values)
        assert got[store]["receipts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[store][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1
