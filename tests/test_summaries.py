"""Section sentences, the digest and headline cards on hand-built sections."""

from pyspark.sql import functions as F

from daybook.config import KpiSpec, ReportSpec, SummarySpec
from daybook.insights.summaries import Section, daily_digest, kpi_cards, section_summaries

PREV = "section string, label string, prev_value double"


def section(spark, spec, rows, ddl, order="k", position=1, keys=()):
    return Section(spec, position, spark.createDataFrame(rows, ddl), (F.col(order).asc(),), keys)


def test_sentences_follow_specs_and_skip_empty_sections(spark):
    with_spec = section(spark, ReportSpec("a", "Ciro", 1, summary=SummarySpec(("v",), "v", "w", "Oran", True)),
                        [("x", 100.0, 200.0), ("y", 20.0, 40.0)], "k string, v double, w double")
    one_row = section(spark, ReportSpec("b", "Tek", 2), [("x", 7, 0.0)], "k string, n int, z double", position=2)
    summed = section(spark, ReportSpec("c", "Liste", 3), [("Kasap", 5.0), ("Manav", 9.0), ("GENEL TOPLAM", 14.0)],
                     "k string, v double", position=3)
    empty = section(spark, ReportSpec("d", "Bos", 4), [], "k string, v double", position=4)
    previous = spark.createDataFrame([("a", "v (Toplam)", 100.0), ("a", "Oran", 60.0)], PREV)
    got = {r["position"]: r["sentence"] for r in
           section_summaries(spark, [with_spec, one_row, summed, empty], previous).collect()}
    assert got[1] == "Ciro: v: 120,00 (↑ %20,0); Oran: %50,00 (↓ %16,7)."
    assert got[2] == "Tek: n: 7,00; z: 0,00."
    assert got[3] == "Liste: v (Toplam): 14,00; en yüksek: Manav."
    assert 4 not in got
    digest = daily_digest(spark.createDataFrame(
        [(p, "", s) for p, s in got.items()], "position int, section string, sentence string")).first()
    assert digest["digest"].split("\n") == [got[1], got[2], got[3]] and digest["sections"] == 3


def test_cards_use_kpis_else_one_row_cells(spark):
    kpi = section(spark, ReportSpec("a", "Ciro", 1, kpis=(KpiSpec("Ilk", "v", 0), KpiSpec("Ad", "k", 1),
                                                         KpiSpec("Yok", "v", 5))),
                  [("b", 2.5), ("a", 1.25)], "k string, v double")
    one = section(spark, ReportSpec("b", "Tek", 2), [("x", 3, 0.0, 1)], "k string, n bigint, z double, rank int",
                  position=2, keys=("rank",))
    many = section(spark, ReportSpec("c", "Cok", 3), [("x", 1), ("y", 2)], "k string, n int", position=3)
    got = [tuple(r) for r in kpi_cards(spark, [kpi, one, many]).collect()]
    assert got == [(1, "Ciro", "Ilk", "1,25"), (2, "Ciro", "Ad", "b"), (3, "Tek", "n", "3")]
    assert len(kpi_cards(spark, [kpi, one], limit=1).collect()) == 1
