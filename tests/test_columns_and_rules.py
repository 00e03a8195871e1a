"""Hand-worked cases for the column helpers and the business rules of the reports."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from daybook.functions.columns import (
    business_rank, cascade_discount, document_number, money, not_starting_with, safe_ratio,
)
from daybook.operators.ledger import movement_class, stock_movements
from daybook.plans.orders import remaining_quantity
from daybook.plans.sales import reconciliation_status
from daybook.sources.receipts import parse_day

Dec = decimal.Decimal


def one_column(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_money_rounds_half_up(spark):
    got = one_column(spark, [(Dec("1.005"),), (Dec("2.675"),), (Dec("-1.005"),)], "v decimal(18,3)", money("v"))
    assert got == [Dec("1.01"), Dec("2.68"), Dec("-1.01")]


def test_safe_ratio_is_zero_on_zero_or_missing_denominator(spark):
    got = one_column(spark, [(5.0, 2.0), (5.0, 0.0), (5.0, None)], "n double, d double",
                     safe_ratio("n", "d", 100))
    assert [float(x) for x in got] == [250.0, 0.0, 0.0]


def test_percentages_are_rounded_once(spark):
    pairs = [("1159.54", "16435.72"), ("1.00", "3.00"), ("-2.00", "3.00"), ("0.01", "99999999999.99")]
    got = one_column(spark, [(Dec(n), Dec(d)) for n, d in pairs], "n decimal(28,2), d decimal(28,2)",
                     money(safe_ratio("n", "d", 100)))
    half_up = lambda x: x.quantize(Dec("0.01"), decimal.ROUND_HALF_UP)
    assert got == [half_up(Dec(n) * 100 / Dec(d)) for n, d in pairs]
    assert got[0] == Dec("7.05")  # 7.0549997, which six decimals would take for 7.055


def test_cascade_discount(spark):
    rows = [(Dec("100.00"), Dec("10"), Dec("10"), None, None, None),
            (Dec("0.05"), Dec("10"), None, None, None, None),
            (Dec("200.00"), Dec("100"), None, None, None, None),
            (None, Dec("5"), None, None, None, None)]
    ddl = "g decimal(18,2), r1 decimal(18,4), r2 decimal(18,4), r3 decimal(18,4), r4 decimal(18,4), r5 decimal(18,4)"
    got = one_column(spark, rows, ddl, cascade_discount("g", ["r1", "r2", "r3", "r4", "r5"]))
    # 100 x 0.9 x 0.9 = 81; 0.05 x 0.9 = 0.045 rounds half up to 0.05; a 100 % rate gives 0.
    assert got == [Dec("81.00"), Dec("0.05"), Dec("0.00"), Dec("0.00")]


def test_document_number_keeps_the_dash(spark):
    got = one_column(spark, [("A", 12), (None, 7), ("IRS", None)], "s string, n bigint", document_number("s", "n"))
    assert got == ["A-12", "-7", "IRS-"]


def test_prefix_exclusion_ignores_case_and_drops_null(spark):
    names = [("SRF. kalem",), ("srf kalem",), ("Srfx",), ("Kalem",), (None,), ("İptal ürün",)]
    got = one_column(spark, names, "n string", not_starting_with("n", ("srf", "IPTAL"), ignore_case=True))
    assert got == [False, False, False, True, False, True]


def test_business_rank_puts_unlisted_last(spark):
    got = one_column(spark, [("b",), ("z",), ("a",)], "c string", business_rank("c", ("a", "b")))
    assert got == [1, 2, 0]


def test_reconciliation_bands(spark):
    diffs = [(Dec("99.99"),), (Dec("-100.00"),), (Dec("5000.00"),), (Dec("-5000.01"),), (Dec("0"),)]
    got = one_column(spark, diffs, "d decimal(18,2)", reconciliation_status(F.col("d")))
    assert got == ["UYUMLU", "KÜÇÜK FARK", "KÜÇÜK FARK", "DİKKAT - FARK VAR", "UYUMLU"]


def test_remaining_quantity(spark):
    rows = [(Dec("10"), Dec("4"), False), (Dec("10"), Dec("12"), None), (Dec("10"), None, None),
            (Dec("10"), Dec("1"), True)]
    got = one_column(spark, rows, "o decimal(18,2), d decimal(18,2), c boolean",
                     remaining_quantity(F.col("o"), F.col("d"), F.col("c")))
    assert [Dec(str(x)) for x in got] == [Dec("6"), Dec("0"), Dec("10"), Dec("0")]


def test_receipt_day_parsing(spark):
    texts = [("05.03.2026",), (" 2026-03-05 ",), ("30.02.2026",), ("00.00.0000",), ("31/12/2025",), ("",), (None,)]
    got = one_column(spark, texts, "t string", parse_day(F.col("t")))
    assert got == [dt.date(2026, 3, 5), dt.date(2026, 3, 5), None, None, None, None, None]


def test_movement_classes(spark):
    rows = [(1, 1, 0, 1), (1, 1, 0, 4), (0, 1, 1, 3), (0, 1, 1, 13), (0, 0, 0, 3), (0, 0, 0, 13),
            (1, 1, 1, 1), (2, 6, 0, 17), (1, 8, 0, 12)]
    got = one_column(spark, rows, "direction int, kind int, return_flag int, doc_type int", movement_class())
    assert got == ["sale", "sale", "return", "return", "receipt", "receipt", "other", "other", "other"]


def test_stock_movements_split_transfers(spark):
    rows = [("S", dt.date(2026, 1, 1), 2, Dec("5"), 101, 5), ("S", dt.date(2026, 1, 1), 0, Dec("3"), 5, 0),
            ("S", dt.date(2026, 1, 1), 1, Dec("1"), None, 101)]
    df = spark.createDataFrame(rows, "sku string, day date, direction int, quantity decimal(18,2), "
                                     "in_location int, out_location int")
    got = sorted((r["location"], r["qty"]) for r in stock_movements(df).collect())
    assert got == [(5, Dec("-5.00")), (5, Dec("3.00")), (101, Dec("-1.00")), (101, Dec("5.00"))]
