"""Metrics, history and anomaly rules on small hand-built sections and histories."""

import datetime as dt
import decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybook.config import KpiSpec, SummarySpec
from daybook.functions.display import clean_numeric_text, display_table
from daybook.insights import history as H
from daybook.insights import metrics as M

D = dt.date(2026, 6, 20)


def day(n: int) -> dt.date:
    return D + dt.timedelta(days=n)


@pytest.fixture()
def section(spark):
    rows = [
        ("A", False, 10, decimal.Decimal("100.00")),
        ("B", False, None, decimal.Decimal("50.50")),
        (None, False, 5, decimal.Decimal("-0.50")),
        ("GENEL TOPLAM", True, 15, None),
    ]
    return spark.createDataFrame(rows, "name string, is_total boolean, n bigint, v decimal(18,2)")


def test_column_totals_prefer_total_row_and_fall_back_to_detail_sum(section):
    got = {r["column_name"]: r["total"] for r in M.column_totals(section, ["n", "v"]).collect()}
    assert got == {"n": 15.0, "v": 150.0}


def test_column_totals_without_total_row_sum_details(section):
    got = {r["column_name"]: r["total"] for r in M.column_totals(section.filter(~F.col("is_total"))).collect()}
    assert got == {"n": 15.0, "v": 150.0}


def test_configured_metrics_leave_out_ratio_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 10.0, 0.0), (2, 5.0, 0.0)], "store int, revenue double, target double")
    spec = SummarySpec(("revenue", "target"), "revenue", "target", "Oran")
    got = {(r["label"], r["value"]) for r in M.configured_metrics(df, "s", spec).collect()}
    assert got == {("revenue (Toplam)", 15.0), ("target (Toplam)", 0.0)}


def test_configured_metrics_ratio_and_rounding(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0)], "store int, revenue double, target double")
    spec = SummarySpec((), "revenue", "target", None)
    got = M.configured_metrics(df, "s", spec).collect()
    assert [(r["label"], r["value"]) for r in got] == [("revenue/target", 33.33)]


def test_configured_metrics_by_group(spark):
    df = spark.createDataFrame(
        [(day(0), "x", False, 1.0), (day(0), "GENEL TOPLAM", True, 7.0), (day(1), "x", False, 2.0)],
        "day date, k string, is_total boolean, v double")
    got = M.configured_metrics(df, "s", SummarySpec(("v",)), [F.col("k")], by=("day",)).collect()
    assert {(r["day"], r["value"]) for r in got} == {(day(0), 7.0), (day(1), 2.0)}


def test_split_total_rows_by_text(spark):
    df = spark.createDataFrame(
        [("Toplam ", "x"), ("Mağaza", None), (None, "genel toplam"), ("TOTALS", "x")], "a string, b string")
    got = [r["is_total_detected"] for r in M.split_total_rows(df).collect()]
    assert got == [True, False, True, False]


def test_kpi_values_by_position_and_unknown_specs(spark):
    df = spark.createDataFrame([(3, 30.0), (1, 10.0), (2, 20.0)], "store int, revenue double")
    kpis = [KpiSpec("first", " REVENUE ", 0), KpiSpec("third", "revenue", 2), KpiSpec("none", "revenue", 3),
            KpiSpec("bad", "nope", 0)]
    got = {r["label"]: r["value"] for r in M.kpi_values(df, kpis, [F.col("store")]).collect()}
    assert got == {"first": 10.0, "third": 30.0}


def test_additive_columns_use_type_and_whole_tokens(spark):
    df = spark.createDataFrame([], "day date, sales_30d decimal(18,2), total_cover double, export_qty int, "
                                   "fill_pct double, name string, gunluk_ciro double")
    assert M.additive_columns(df) == ["sales_30d", "export_qty", "gunluk_ciro"]


def test_auto_metrics_tiers(spark):
    one = spark.createDataFrame([(1, 2.5, "x")], "rank int, v double, name string")
    got = {r["label"]: r["value"] for r in M.auto_metrics(one, "s").collect()}
    assert got == {"rank": 1.0, "v": 2.5}
    many = spark.createDataFrame([(1, 2.0, "x"), (2, 3.0, "y")], "rank int, v double, name string")
    got = {r["label"]: r["value"] for r in M.auto_metrics(many, "s", exclude=("rank",)).collect()}
    assert got == {"v (Toplam)": 5.0}
    kpis = [KpiSpec("top", "v", 1)]
    got = {r["label"]: r["value"] for r in M.auto_metrics(many, "s", kpis, [F.col("rank")]).collect()}
    assert got == {"top": 3.0}


def test_top_contributor_skips_numeric_and_blank_names(spark):
    df = spark.createDataFrame(
        [("  ", "123", "Kasap", 9.0, False), ("x", "y", "z", 9.0, False), ("T", "T", "T", 99.0, True)],
        "a string, b string, c string, v double, is_total boolean")
    got = M.top_contributor(df, "v", [F.col("a").asc()]).collect()
    assert [(r["name"], r["v"]) for r in got] == [("Kasap", 9.0)]


def test_clean_numeric_text(spark):
    texts = ["18.235,79", "05.03.2026", " 1 234,5 ", "nan", "inf", "12d", "", None, "1,2,3", "-7", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_numeric_text("t")).collect()]
    assert got == [18235.79, 5032026.0, 1234.5, None, None, None, None, None, None, -7.0, None]


def test_display_format(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("18235.79"), 1234567, True, "a b", decimal.Decimal("2.675")),
         (None, None, None, None, decimal.Decimal("-1000.005"))],
        "v decimal(18,2), n bigint, b boolean, s string, w decimal(18,3)")
    got = [tuple(r) for r in display_table(df).collect()]
    assert got == [("18.235,79", "1.234.567", "true", "a b", "2,68"), ("-", "-", "-", "-", "-1.000,01")]


def _history(spark, rows):
    return spark.createDataFrame(rows, "day date, section string, label string, value double")


def test_history_rewrite_replaces_only_that_day(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = [(day(i), "s", "a", float(i)) for i in range(3)] + [(day(i), "s", "b", 10.0 + i) for i in range(3)]
    H.write_history(spark, path, _history(spark, rows), "p1")
    H.write_history(spark, path, _history(spark, rows[:2]), "p2")
    H.write_history(spark, path, _history(spark, [(day(1), "s", "a", 99.0)]), "p1", [day(1)])
    H.write_history(spark, path, _history(spark, []), "p1", [day(2)])
    got = sorted(tuple(r) for r in H.read_history(spark, path).collect())
    expected = sorted(
        [("p1", day(0), "s", "a", 0.0), ("p1", day(0), "s", "b", 10.0), ("p1", day(1), "s", "a", 99.0),
         ("p2", day(0), "s", "a", 0.0), ("p2", day(1), "s", "a", 1.0)])
    assert got == expected


def test_the_latest_copy_of_a_day_counts_whatever_its_id(spark, tmp_path, monkeypatch):
    falling = iter("fedcba9876543210")
    monkeypatch.setattr(H, "uuid", SimpleNamespace(uuid4=lambda: SimpleNamespace(hex=next(falling))))
    path = str(tmp_path / "history")
    H.write_history(spark, path, _history(spark, [(day(i), "s", "a", float(i)) for i in range(3)]), "p")
    H.compact_history(spark, path)
    H.write_history(spark, path, _history(spark, [(day(1), "s", "a", 9.0)]), "p")
    H.compact_history(spark, path)
    assert len(list((tmp_path / "history").glob("*/run_id=*"))) == 1
    assert sorted(r.value for r in H.read_history(spark, path).collect()) == [0.0, 2.0, 9.0]


def test_compaction_keeps_every_row_and_removes_replaced_runs(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "history")
    rows = [(day(i), "s", "a", float(i)) for i in range(4)]
    write = lambda changed, profile, days=None: H.write_history(spark, path, _history(spark, changed), profile, days)
    read = lambda: sorted(tuple(r) for r in H.read_history(spark, path).collect())
    folders = lambda: {p.name for kind in ("metrics", "merged") for p in (tmp_path / "history" / kind).glob("run_id=*")}
    write(rows, "007")
    write(rows, "p2")
    write([(day(1), "s", "a", 99.0)], "007", [day(1), day(2)])
    before = read()
    assert len(before) == 7 and before[0][0] == "007"

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("_record", "remove_made_folder"):  # after the copy, and after it counts
        with monkeypatch.context() as m:
            m.setattr(H, step, stop)
            with pytest.raises(RuntimeError):
                H.compact_history(spark, path)
        assert read() == before
    assert H.compact_history(spark, path) == [] and read() == before
    kept = folders()
    assert len(list((tmp_path / "history" / "metrics").glob("run_id=*"))) == 0
    assert H.compact_history(spark, path) == [] and folders() == kept  # nothing left to do
    write([(day(3), "s", "a", 5.0)], "p2", [day(3)])  # a later write still replaces its day
    after = read()
    assert ("p2", day(3), "s", "a", 5.0) in after and len(after) == 7
    monkeypatch.setattr("daybook.session._made", set())  # as a later process would
    assert len(H.compact_history(spark, path)) == 2 and read() == after


def _brute_baseline(rows, days_back=7):
    out = {}
    for d, s, lab, v in rows:
        vals = [v2 for d2, s2, l2, v2 in rows
                if (s2, l2) == (s, lab) and 1 <= (d - d2).days <= days_back and v2 is not None]
        out[(s, lab, d)] = (sum(vals) / len(vals) if vals else None, len(vals))
    return out


def test_recent_history_counts_stored_days(spark):
    hist = _history(spark, [(day(i), "s", str(j), 1.0) for i in range(0, 40, 2) for j in range(i % 3 + 1)])
    got = [(r["day"], r["metric_count"]) for r in H.recent_history(hist, 5).collect()]
    assert got == [(day(i), i % 3 + 1) for i in (38, 36, 34, 32, 30)]
