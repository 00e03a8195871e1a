"""Multi-report runs, section export, run log, saved SQL and the morning briefing."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from daybook import briefing as B
from daybook import jobs
from daybook.config import MANIFEST, Profile, ReportSpec
from daybook.insights import history as H
from daybook.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)


def test_failing_report_becomes_status_row(spark, sf0001, tmp_path):
    manifest = (MANIFEST[0], ReportSpec("no_such_report", "Broken", 2), MANIFEST[4])
    run = B.run_reports(spark, Tables(spark, sf0001), AS_OF, str(tmp_path / "s"), manifest)
    rows = [tuple(r) for r in run.statuses.orderBy("position").collect()]
    assert [(r[0], r[1], r[2]) for r in rows] == [
        (1, "sales_vs_target", True), (2, "no_such_report", False), (3, "order_fulfilment", True)]
    assert rows[0][3] == 5 and rows[1][3] == 0 and "no_such_report" in rows[1][4]
    assert set(run.paths) == {"sales_vs_target", "order_fulfilment"}


def test_selecting_no_report_is_an_error(spark, sf0001, tmp_path):
    with pytest.raises(ValueError):
        B.run_reports(spark, Tables(spark, sf0001), AS_OF, str(tmp_path / "s"), MANIFEST,
                      Profile("p", "P", ("nothing_enabled",)))


def test_section_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", decimal.Decimal("1234.5"), 2.675, True, 3), (None, None, None, None, None)],
        "name string, amount decimal(18,2), rate double, flag boolean, n int")
    out = B.section_export(spark, {"s": df}, str(tmp_path / "x"))
    assert [tuple(r) for r in out.collect()] == [("s", 2)]
    lines = sorted(
        line for p in (tmp_path / "x" / "s").glob("*.csv") for line in p.read_text().splitlines())
    assert "a,1234.50,2.68,true,3" in lines and ",,,," in lines and "name,amount,rate,flag,n" in lines


def test_run_log_keeps_newest_entries(spark, tmp_path):
    path = str(tmp_path / "log")
    t0 = dt.datetime(2026, 1, 1)
    records = [(f"r{i:04d}", t0 + dt.timedelta(hours=i), "genel", AS_OF, 8, 8 - i % 2, i % 2, i % 2 == 0,
                None if i % 2 == 0 else "x: failed") for i in range(505)]
    B.append_run_log(spark, path, records[:300])
    B.append_run_log(spark, path, records[300:])
    log = B.read_run_log(spark, path, keep=500)
    ids = [r["run_id"] for r in log.collect()]
    assert len(ids) == 500 and ids[0] == "r0504" and ids[-1] == "r0005"
    stats = B.run_log_stats(log).first()
    assert (stats["total_runs"], stats["succeeded_runs"], stats["failed_runs"]) == (500, 250, 250)


def test_saved_sql_report_uses_run_date(spark, sf0001):
    text = "SELECT count(*) AS n, :as_of AS run_date FROM pos_receipts"
    row = B.sql_report(spark, Tables(spark, sf0001), text, AS_OF).first()
    assert row["run_date"] == AS_OF and row["n"] > 0


def test_daily_briefing_stores_reported_day_once(spark, sf0001, tmp_path):
    paths = B.BriefingPaths(str(tmp_path / "b"))
    t = Tables(spark, sf0001)
    B.metric_history_backfill(spark, t, AS_OF - dt.timedelta(days=8), AS_OF - dt.timedelta(days=2), paths.history)
    first = B.daily_briefing(spark, t, AS_OF, paths)
    kinds = {r["kind"] for r in first.collect()}
    assert {"status", "metric", "summary", "digest", "card"} <= kinds
    B.daily_briefing(spark, Tables(spark, sf0001), AS_OF, paths)
    hist = H.read_history(spark, paths.history, "genel")
    day = AS_OF - dt.timedelta(days=1)
    per_day = hist.filter(F.col("day") == day).groupBy("section", "label").count()
    assert per_day.count() > 0 and per_day.filter(F.col("count") > 1).count() == 0
    assert hist.select("day").distinct().count() == 8
    assert B.read_run_log(spark, paths.run_log).count() == 2


def test_profiles_share_reports_and_survive_failures(spark, sf0001):
    rows = [tuple(r) for r in jobs.run_all_profiles(spark, sf0001).orderBy("profile", "position").collect()]
    enabled = [s.name for s in MANIFEST if s.name != "top_products_by_quantity"] + ["broken"]
    assert [r[1:4] for r in rows if r[0] == "genel"] == [(i, n, n != "broken") for i, n in enumerate(enabled, start=1)]
    assert [r[1:4] for r in rows if r[0] == "depo"] == [(1, "inventory_valuation", True), (2, "order_fulfilment", True)]
    assert [r[1:4] for r in rows if r[0] == "satis"] == [(1, "sales_vs_target", True), (2, "broken", False)]
    assert [r[1:5] for r in rows if r[0] == "eski"] == [(0, None, False, 0)]
    assert all((r[5] is None) == r[3] and (r[4] == 0 or r[3]) for r in rows)
    assert {r[4] for r in rows if r[2] == "sales_vs_target"} == {5}
