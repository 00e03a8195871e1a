"""Receipt-line reports, restated revenue and supplier trends against plain SQL and each other."""

import datetime as dt
import decimal

import pytest
from compare import assert_same, duck, rows_of_df, rows_of_sql
from pyspark.sql import functions as F

from daybook import jobs, plans
from daybook.plans.baskets import products_bought_together
from daybook.schemas import ddl_of
from daybook.sources.tables import Tables


@pytest.mark.parametrize("name", ["cancelled_receipt_lines", "restated_store_revenue", "products_bought_together"])
def test_equals_statement(spark, sf0001, name):
    assert_same(rows_of_df(getattr(jobs, name)(spark, sf0001)), rows_of_sql(duck(sf0001), plans.statement(name)), name)


def test_categories_add_up_to_the_reconciliation(spark, sf0001):
    by_category = jobs.store_category_sales_vs_target(spark, sf0001)
    whole = jobs.reconciliation_backfill(spark, sf0001).agg(F.sum("ledger_revenue")).first()[0]
    assert by_category.agg(F.sum("ledger_revenue")).first()[0] == whole
    assert by_category.count() == by_category.select("day", "store", "category").distinct().count() == 545 * 5 * 6
    assert by_category.agg(F.sum("till_revenue")).first()[0] > 0


def test_supplier_trend_counts(spark, sf0001):
    rows = jobs.supplier_receipts_without_order_trend(spark, sf0001).orderBy("account", "week").collect()
    weeks = {}
    for r in rows:
        seen = weeks.setdefault(r.account, [])
        seen.append(r.unordered_lines > 0)
        assert float(r.habit_pct) == pytest.approx(100 * sum(seen) / len(seen), abs=0.0051)
        assert r.week.weekday() == 0 and r.unordered_lines <= r.receipt_lines
    assert rows


def test_every_line_is_written_once(spark, sf0001):
    written = jobs.ingest_receipt_lines(spark, sf0001)
    folder = written.inputFiles()[0].rsplit("/", 2)[0]
    rejected = spark.read.parquet(f"{folder}/quarantine")
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"no_receipt", "bad_day"}
    sent = spark.read.parquet(f"{sf0001}/receipt_lines.parquet")
    assert written.count() + rejected.count() == sent.distinct().count()


def test_products_bought_together_by_hand(spark, tmp_path):
    """Made-up receipts: A and B thrice together, a product twice on a receipt, resent lines, and some that don't count."""
    created, one = dt.datetime(2025, 3, 1, 10), decimal.Decimal(1)
    receipts = [(n, 101, day, status, kind, "7", one, one, created) for n, day, status, kind in (
        (1, "01.03.2025", "0", None), (2, "2025-03-01", " 0 ", "EA"), (3, "01.03.2025", "0", "1"), (4, "01.03.2025", "0", "EA"),
        (5, "01.03.2025", "1", "EA"), (6, "01.03.2025", "0", " 2 "), (7, "30.02.2025", "0", "EA"), (8, "01.03.2025", None, "EA"))]
    skus = {1: "ABA", 2: "BAC", 3: "AB", 4: "a", 5: "AC", 6: "AC", 7: "AC", 8: "AC", 9: "AC"}  # receipt 9 was never sent
    lines = [{"receipt_id": n, "line_no": i, "sku": sku, "status": "0" if n % 2 else None, "quantity": one, "amount": one, "vat": one}
             for n, codes in skus.items() for i, sku in enumerate(codes)]
    lines += [lines[0], {**lines[0], "line_no": 9, "sku": "D", "status": " 1 "}, {**lines[0], "line_no": 10, "sku": None}]
    spark.createDataFrame(receipts + receipts[:2], ddl_of("pos_receipts")).write.parquet(f"{tmp_path}/pos_receipts.parquet")
    spark.createDataFrame(lines, ddl_of("receipt_lines")).write.parquet(f"{tmp_path}/receipt_lines.parquet")
    found = products_bought_together(Tables(spark, str(tmp_path)))
    assert sorted(map(tuple, found.collect())) == [
        ("A", 1, "B", 3, 3, 4 * 3 / 9), ("A", 2, "C", 1, 3, 4 / 3), ("B", 1, "A", 3, 3, 4 * 3 / 9), ("B", 2, "C", 1, 3, 4 / 3),
        ("C", 1, "A", 1, 1, 4 / 3), ("C", 2, "B", 1, 1, 4 / 3)]
    # The receipts are read and dealt out once, not again for each count.
    assert not [f for f in found.inputFiles() if "receipt_lines" in f]
