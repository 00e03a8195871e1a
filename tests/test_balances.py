"""Stored month-end balances against full sums over the ledger, through corrections and stops."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from daybook.briefing import run_reports
from daybook.config import Profile
from daybook.operators.balances import _LINE_DDL, StockBalances, _changes, write_opening_stock
from daybook.operators.ledger import current_ledger, stock_on_hand
from daybook.plans import stock
from daybook.schemas import ddl_of
from daybook.sources.tables import Tables

FIRST, LAST = dt.date(2025, 1, 1), dt.date(2025, 6, 1)


def versions(rng, lines):
    """Made-up ledger versions: late postings, changed products, quantities and days, and withdrawn lines."""
    rows = []
    for line in range(lines):
        day = dt.date(2024, 12, 20) + dt.timedelta(days=rng.randrange(150))
        posted = dt.datetime.combine(day, dt.time(9)) + dt.timedelta(hours=rng.choice([0, 1, 30, 900]))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            stored = rng.choice([day, day, day, day - dt.timedelta(days=40), None, dt.date(2051, 1, 1)])
            rows.append((line, stored, f"S{rng.randrange(6)}", rng.choice([0, 1, 2, 3]), 0, 0, 0,
                         decimal.Decimal(rng.randrange(-3, 9)), decimal.Decimal(1), None, rng.choice([5, 0, None]),
                         rng.choice([101, 102, 0]), "A", line, "", "0", posted))
            posted += dt.timedelta(hours=rng.choice([1, 700, 2000]))
    return rows + rows[::9]


@pytest.fixture(scope="module")
def movements(spark):
    return spark.createDataFrame(versions(random.Random(2), 160), ddl_of("movements"))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def month_ends_by_hand(movements):
    rows = set()
    month = FIRST
    while month <= LAST:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        held = stock_on_hand(current_ledger(movements), following - dt.timedelta(days=1))
        rows |= {(r.sku, r.location, month, r.quantity) for r in held.collect()}
        month = following
    return rows


def test_balances_equal_full_sums_whatever_the_batches(spark, tmp_path, movements):
    expected = month_ends_by_hand(movements)
    for days, stops in ((400, []), (45, [1, 2])):
        balances = StockBalances(spark, str(tmp_path / f"b{days}"))
        for stop in stops:
            balances.update(movements, days, max_batches=stop)
        balances.update(movements, days)
        assert as_set(balances.month_ends(FIRST, LAST)) == expected
    balances.update(movements, 45)  # once more, with nothing new
    assert as_set(balances.month_ends(FIRST, LAST)) == expected
    for as_of in (dt.date(2025, 1, 1), dt.date(2025, 3, 17), dt.date(2025, 4, 30)):
        ledger = current_ledger(movements)
        recent = ledger.where(F.col("day") >= F.lit(as_of.replace(day=1)))
        assert as_set(balances.stock_on_hand(recent, as_of)) == as_set(stock_on_hand(ledger, as_of))


def test_a_batch_stopped_halfway_counts_once(spark, tmp_path, movements, monkeypatch):
    balances = StockBalances(spark, str(tmp_path / "b"))
    balances.update(movements, 60, max_batches=2)
    before = as_set(balances.month_ends(FIRST, LAST))

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("monthly_movements", "_runs"):  # after the batch's lines, and before anything is written
        with monkeypatch.context() as m:
            m.setattr(StockBalances, step, stop)
            with pytest.raises(RuntimeError):
                balances.update(movements, 60)
        assert as_set(balances.month_ends(FIRST, LAST)) == before
    balances.update(movements, 60)
    assert as_set(balances.month_ends(FIRST, LAST)) == month_ends_by_hand(movements)


def test_a_batch_reads_its_lines_once(spark, tmp_path):
    """Made-up lines: a new one, a corrected one, a withdrawn one, a transfer and one without a place."""
    posted, d = dt.datetime(2025, 3, 9, 9), decimal.Decimal

    def version(line, day, quantity, direction=1, place=None, to=101):
        return (line, posted, day, "S1", direction, quantity and d(quantity), place, to)

    may, march = dt.date(2025, 5, 1), dt.date(2025, 3, 4)  # posted in March, so a day in May is no valid one
    february = dt.date(2025, 2, 27)
    rows = [(*version(1, march, 5), None), (*version(2, march, 7), version(2, february, 6)),
            (*version(3, None, 1), version(3, march, 1)), (*version(4, march, 2, 2, 5), version(4, may, 9)),
            (*version(5, march, 3, 1, 5, 0), None), (*version(6, march, None), None)]
    path = str(tmp_path / "lines")
    spark.createDataFrame(rows, f"{_LINE_DDL}, before struct<{_LINE_DDL}>").write.parquet(path)
    changes = _changes(spark.read.parquet(path))
    first, before = dt.date(2025, 3, 1), dt.date(2025, 2, 1)
    assert sorted(map(tuple, changes.where("quantity IS NOT NULL").collect())) == sorted([
        ("S1", 101, first, d(-5), 1), ("S1", 101, first, d(-7), 1), ("S1", 101, before, d(6), -1),
        ("S1", 101, first, d(1), -1), ("S1", 5, first, d(2), 1), ("S1", 101, first, d(-2), 1)])
    assert changes.where("quantity IS NULL").count() == 1
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_replaced_month_sums_are_not_read(spark, tmp_path, movements):
    balances = StockBalances(spark, str(tmp_path / "b"))
    balances.update(movements, 60)
    folders = balances._read("months", "run_id string, month date").distinct().collect()
    months = balances.monthly_movements()
    months._jdf.collectToPython()
    scan = months._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == len({r.month for r in folders}) < len(folders)


def test_stock_reports_start_from_stored_balances(spark, tmp_path, sf0001):
    whole, stored = Tables(spark, sf0001), Tables(spark, sf0001)
    balances = StockBalances(spark, str(tmp_path / "b"))
    balances.update(whole.movements)
    stored.use_balances(balances)
    as_of = dt.date(2026, 6, 12)
    for report in (stock.inventory_valuation, stock.days_of_cover):
        assert report(stored, as_of).collect() == report(whole, as_of).collect()
    plan = stock.inventory_valuation(stored, as_of)._jdf.queryExecution().toString()
    assert "updated_at,GreaterThanOrEqual" in plan.replace(" ", "") or "GreaterThanOrEqual(updated_at" in plan


def test_opening_stock_is_the_balance_of_the_day_before(spark, tmp_path, movements):
    for month in (FIRST, dt.date(2025, 4, 1)):
        opening = write_opening_stock(movements, month, str(tmp_path / str(month)))
        expected = stock_on_hand(current_ledger(movements), month - dt.timedelta(days=1))
        assert as_set(opening.before(month).select("sku", "location", F.col("quantity").cast("decimal(18,2)"))) == as_set(expected)
    with pytest.raises(ValueError):
        opening.before(FIRST)


def test_reports_without_stored_balances_share_recent_lines_only(spark, tmp_path, sf0001):
    as_of = dt.date(2026, 6, 12)
    names = ("inventory_valuation", "days_of_cover")
    run = run_reports(spark, Tables(spark, sf0001), as_of, str(tmp_path / "s"), profile=Profile("p", "P", names))
    for name in names:
        assert as_set(spark.read.parquet(run.paths[name])) == as_set(getattr(stock, name)(Tables(spark, sf0001), as_of))
    shared = spark.read.parquet(str(tmp_path / "s" / "_current_ledger"))
    assert shared.agg(F.min("day")).first()[0] >= stock.first_ledger_day(as_of - dt.timedelta(days=1))
