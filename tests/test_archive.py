"""History read back from formatted sections and from daily JSON files, damaged ones included."""

import datetime as dt
import json

from daybook.insights.archive import read_history_files, section_text_metrics

DAY = dt.date(2026, 3, 5)


def test_sections_as_text(spark):
    rows = [(DAY, "Merkez", "1.234,50", "12", "99,5", "-"), (DAY, "12", "-0,50", "-", "1", "-"), (DAY, "Genel Toplam", "9", "9", "9", "9"),
            (dt.date(2026, 3, 6), "Merkez", "-", "abc", "7", None), (dt.date(2026, 3, 7), " toplam ", "5", "5", "5", "5")]
    archived = spark.createDataFrame(rows, "day date, store string, `net.amount` string, pieces string, fill_pct string, note string")
    got = {(r.day.day, r.section, r.label): r.value for r in section_text_metrics(archived, "old").collect()}
    assert got == {(5, "old", "store (Toplam)"): 12.0, (5, "old", "net.amount (Toplam)"): 1234.0, (5, "old", "pieces (Toplam)"): 12.0}


def test_day_files(spark, tmp_path):
    whole = {"extra": {"a": [1]}, "metrics": [{"value": 2.345, "label": 'İl "A" ', "query": "s", "unit": "TL"},
                                              {"query": "s", "label": "b", "value": 7}], "date": "2026-03-05"}
    text = json.dumps(whole, indent=2, ensure_ascii=False)
    files = {"2026-03-05": text, "2026-03-06": text[:-20], "2026-03-07": '{"date": "2026-03-07", "metrics": []}',
             "2026-03-08": "", "2026-03-09": "[1, 2]"}  # made-up files: whole, cut off, empty day, empty, another kind
    for name, content in files.items():
        (tmp_path / f"{name}.json").write_text(content, encoding="utf-8")
    read = read_history_files(spark, str(tmp_path))
    assert sorted(map(tuple, read.metrics.collect())) == [(DAY, "s", "b", 7.0), (DAY, "s", 'İl "A" ', 2.35)]
    assert read.days == [DAY, dt.date(2026, 3, 7)]
    assert read.damaged == ["2026-03-06.json", "2026-03-09.json"]
