"""Reports with missing tables, exports of awkward text, and day filters below the version merge."""

import datetime as dt
import os

import pytest

from daybook import briefing
from daybook.config import DEFAULT_AS_OF, SummarySpec, ReportSpec
from daybook.insights.summaries import Section, section_summaries
from daybook.operators.ledger import current_ledger
from daybook.plans import products, sales
from daybook.sources.tables import Tables


@pytest.fixture
def without_ledger(sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name.endswith(".parquet") and name != "movements.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    return str(tmp_path)


def test_reports_without_the_ledger_still_run(spark, without_ledger, tmp_path):
    run = briefing.run_reports(spark, Tables(spark, without_ledger), DEFAULT_AS_OF, str(tmp_path / "out"))
    rows = {r.report: r for r in run.statuses.collect()}
    assert len(rows) == 8
    assert rows["sales_vs_target"].success and rows["order_fulfilment"].success
    assert not rows["inventory_valuation"].success and "movements" in rows["inventory_valuation"].error


def test_whole_error_message_is_kept(spark, sf0001, tmp_path, monkeypatch):
    def broken(*_):
        raise ValueError("x" * 2000)

    monkeypatch.setattr(briefing, "build_section", broken)
    run = briefing.run_reports(spark, Tables(spark, sf0001), DEFAULT_AS_OF, str(tmp_path / "out"))
    assert all(r.error.endswith("x" * 2000) for r in run.statuses.collect())


def test_export_keeps_text_and_counts_rows(spark, tmp_path):
    # Made-up texts that are hard to write to a delimited file.
    rows = [("EGG ", 1), (" x", 2), ('a "b", c', 3), ("two\nlines", 4), ("back\\slash", 5), (None, 6)]
    wide = spark.createDataFrame(rows, "t string, n int")
    single = wide.select("t")
    counts = briefing.section_export(spark, {"wide": wide, "single": single}, str(tmp_path))
    assert {r.report: r.row_count for r in counts.collect()} == {"wide": 6, "single": 6}
    back = briefing.read_export(spark, str(tmp_path / "wide")).collect()
    assert sorted((int(r.n), r.t) for r in back) == [(n, t) for t, n in rows]


def test_recent_postings_give_the_same_day(spark):
    # Made-up ledger lines: corrected later, posted late, and older than the day.
    day = dt.date(2026, 6, 29)
    at = lambda d, h=9: dt.datetime(2026, 6, d, h)
    rows = [(1, day, 5, at(29)), (1, day, 7, at(30)), (2, day, 4, at(30)), (3, dt.date(2026, 6, 20), 9, at(20)),
            (4, day, 3, at(29)), (4, None, 3, at(30)), (5, dt.date(2026, 6, 28), 1, at(30))]
    from daybook.schemas import ddl_of

    names = spark.createDataFrame([], ddl_of("movements")).schema
    full = spark.createDataFrame(
        [tuple({"line_id": i, "day": d, "updated_at": u, "doc_number": q}.get(f.name) for f in names) for i, d, q, u in rows], names)
    t = Tables(spark, "")
    t._cache["movements"] = full
    of_day = lambda df: sorted((r.line_id, r.doc_number) for r in df.where(f"day = DATE'{day}'").collect())
    assert of_day(t.ledger_since(day)) == of_day(current_ledger(full)) == [(1, 7), (2, 4)]


@pytest.mark.parametrize("report", [products.top_products_by_revenue, products.top_products_by_quantity,
                                    products.receipts_without_order, sales.revenue_reconciliation])
def test_day_filter_reaches_the_ledger_scan(spark, sf0001, report, capsys):
    report(Tables(spark, sf0001), DEFAULT_AS_OF).explain("formatted")
    assert "GreaterThanOrEqual(updated_at" in capsys.readouterr().out


def test_summary_prefers_the_total_row(spark):
    df = spark.createDataFrame([("a", 1.0, False), ("b", 2.0, False), ("GENEL TOPLAM", 10.0, True)],
                               "name string, amount double, is_total boolean")
    spec = ReportSpec("s", "Bölüm", 1, summary=SummarySpec())
    prev = spark.createDataFrame([], "section string, label string, prev_value double")
    text = section_summaries(spark, [Section(spec, 1, df, (), ())], prev).first().sentence
    assert "10,00" in text and "3,00" not in text
