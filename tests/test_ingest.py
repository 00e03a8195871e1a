"""Batch ingestion: accepted rows once, rejected rows with their reason."""

import datetime as dt
import decimal

from daybook.schemas import ddl_of
from daybook.sources.ingest import ingest_movements, split_movements

T = dt.datetime(2026, 3, 1, 21, 0, 0)


def line(line_id, day, posted=T, qty="1.00"):
    return (line_id, day, "S", 1, 1, 0, 1, decimal.Decimal(qty), decimal.Decimal("2.00"), None, 0, 101,
            "MGZ1", line_id, "", "0", posted)


def test_split_movements(spark, tmp_path):
    # Made-up ledger rows: an exact repeat, an older version, a missing day and a day
    # after its posting date.
    rows = [line(1, T.date()), line(1, T.date()), line(1, T.date() - dt.timedelta(days=1), T - dt.timedelta(days=1), "3.00"),
            line(2, None), line(3, T.date() + dt.timedelta(days=1)), line(4, T.date() - dt.timedelta(days=3))]
    raw = spark.createDataFrame(rows, ddl_of("movements"))
    accepted, rejected = split_movements(raw)
    assert sorted((r["line_id"], str(r["quantity"])) for r in accepted.collect()) == [
        (1, "1.00"), (1, "3.00"), (4, "1.00")]
    assert sorted((r["line_id"], r["reason"]) for r in rejected.collect()) == [
        (2, "null_day"), (3, "day_after_posting")]
    stored = ingest_movements(spark, raw, str(tmp_path / "out"))
    assert stored.count() == 3
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 2
