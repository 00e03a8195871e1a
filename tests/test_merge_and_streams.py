"""Current-state upserts, incremental merge with resume, and streaming jobs with restarts."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from daybook.operators.ledger import current_ledger
from daybook.operators.merge import CurrentStateTable, incremental_merge, posting_batches
from daybook.schemas import ddl_of
from daybook.sources.ingest import split_receipts
from daybook.streaming import streams as S

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def version(line, day_offset, hours, qty, sku="S1"):
    """One ledger version; day_offset None gives a missing business day."""
    d = None if day_offset is None else (T0 + dt.timedelta(days=day_offset)).date()
    return (line, d, sku, 1, 1, 0, 1, decimal.Decimal(qty), decimal.Decimal("1.00"), None, 0, 101,
            "MGZ1", line, "", "0", T0 + dt.timedelta(hours=hours))


def ledger_rows(spark, rows):
    return spark.createDataFrame(rows, ddl_of("movements"))


def as_set(df):
    return {tuple(r) for r in df.collect()}


# Versions of five lines: a correction, an exact repeat, a newest version with a future
# day (removes the line), a newest version without a day, and a plain line.
VERSIONS = [
    version(1, 0, 0, "2.00"), version(1, 0, 30, "3.00"),
    version(2, 0, 1, "1.00"), version(2, 0, 1, "1.00"),
    version(3, 0, 2, "5.00"), version(3, 900, 50, "5.00"),
    version(4, 1, 3, "4.00"), version(4, None, 60, "4.00"),
    version(5, 2, 70, "0.00"),
]


def test_upserts_in_any_order_equal_current_ledger(spark, tmp_path):
    table = CurrentStateTable(spark, str(tmp_path / "t"))
    newest_first = sorted(VERSIONS, key=lambda r: r[-1], reverse=True)
    for i in range(0, len(newest_first), 2):
        table.upsert(ledger_rows(spark, newest_first[i:i + 2]))
    table.upsert(ledger_rows(spark, VERSIONS))
    expected = as_set(current_ledger(ledger_rows(spark, VERSIONS)))
    assert as_set(table.read()) == expected
    assert {r["line_id"] for r in table.read().collect()} == {1, 2, 5}


def test_repeated_upserts_change_nothing(spark, tmp_path):
    table = CurrentStateTable(spark, str(tmp_path / "t"))
    assert table.read().count() == 0
    table.upsert(ledger_rows(spark, VERSIONS[:4]))
    table.upsert(ledger_rows(spark, []))
    table.upsert(ledger_rows(spark, VERSIONS[4:]))
    before = as_set(table.read())
    table.upsert(ledger_rows(spark, VERSIONS[2:]))
    assert as_set(table.read()) == before == as_set(current_ledger(ledger_rows(spark, VERSIONS)))


def test_incremental_merge_stops_and_resumes(spark, tmp_path):
    movements = ledger_rows(spark, VERSIONS)
    target = str(tmp_path / "m")
    incremental_merge(spark, movements, target, batch_days=1, max_batches=1)
    partial = incremental_merge(spark, movements, target, batch_days=1, max_batches=1)
    # Two of three daily batches applied: line 3 is not yet removed and line 5 not yet seen.
    assert {r["line_id"] for r in partial.read().collect()} == {1, 2, 3}
    done = incremental_merge(spark, movements, target, batch_days=1)
    assert as_set(done.read()) == as_set(current_ledger(movements))
    again = incremental_merge(spark, movements, target, batch_days=1)
    assert as_set(again.read()) == as_set(current_ledger(movements))


def test_incremental_merge_finds_later_postings(spark, tmp_path):
    target = str(tmp_path / "m")
    incremental_merge(spark, ledger_rows(spark, VERSIONS), target)
    # One posting at the very moment of the newest one before, and two soon after it.
    grown = ledger_rows(spark, [*VERSIONS, version(6, 2, 70, "1.00"), version(7, 2, 71, "1.00"), version(1, 0, 90, "9.00")])
    done = incremental_merge(spark, grown, target)
    assert as_set(done.read()) == as_set(current_ledger(grown))
    assert {r["line_id"] for r in done.read().collect()} == {1, 2, 5, 6, 7}


def test_batches_read_only_files_of_their_window(spark, tmp_path):
    by_posting = sorted(VERSIONS, key=lambda r: r[-1])
    for rows in (by_posting[:5], by_posting[5:8], by_posting[8:]):  # posted in hours 0 to 3, 30 to 60, and 70
        ledger_rows(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "movements"))
    stored = spark.read.parquet(str(tmp_path / "movements"))
    files, found = [], []
    for versions, _ in posting_batches(stored, None, 1):
        found += versions.collect()
        scan = versions._jdf.queryExecution().executedPlan().collectLeaves().head()
        files.append(scan.metrics().apply("numFiles").value())
    assert files == [1, 1, 2]
    assert sorted(map(str, found)) == sorted(map(str, stored.collect()))
    done = incremental_merge(spark, stored, str(tmp_path / "m"), batch_days=1)
    assert as_set(done.read()) == as_set(current_ledger(ledger_rows(spark, VERSIONS)))


def receipt(rid, day_text, status="0", doc_type="EA", gross="10.00", vat="1.00", store=101, no="7"):
    return (rid, store, day_text, status, doc_type, no, None if gross is None else decimal.Decimal(gross),
            decimal.Decimal(vat), T0)


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, ddl_of("pos_receipts")).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}")


def receipts_stream(spark, folder):
    return spark.readStream.schema(ddl_of("pos_receipts")).option("recursiveFileLookup", True).parquet(folder)


# Made-up till receipts, including a repeated batch, unreadable days and odd codes.
BATCH_1 = [receipt(1, "01.03.2025"), receipt(2, " 2025-03-01 ", doc_type=" ef "), receipt(3, "30.02.2026"),
           receipt(4, "01.03.2025", status="1"), receipt(5, "01.03.2025", doc_type="2", no=None)]
BATCH_2 = [receipt(1, "01.03.2025"), receipt(6, "02.03.2025", gross=None), receipt(7, ""),
           receipt(8, "01.03.2025", doc_type=None, store=999)]


def test_receipt_stream_restart_equals_batch_ingest(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batch(spark, src, "b1", BATCH_1)
    for q in S.start_receipt_ingest(receipts_stream(spark, src), out, ck):
        q.awaitTermination()
    write_batch(spark, src, "b2", BATCH_2)
    for q in S.start_receipt_ingest(receipts_stream(spark, src), out, ck):
        q.awaitTermination()
    valid, bad = split_receipts(spark.createDataFrame(BATCH_1 + BATCH_2, ddl_of("pos_receipts")))
    got = spark.read.parquet(f"{out}/curated")
    assert got.count() == valid.count() == 6
    assert as_set(got) == as_set(valid)
    assert {r["receipt_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {3, 7}
    assert {r["reason"] for r in bad.collect()} == {"bad_day"}


def test_live_store_revenue_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batch(spark, src, "b1", BATCH_1)
    S.start_live_store_revenue(receipts_stream(spark, src), out, ck).awaitTermination()
    write_batch(spark, src, "b2", BATCH_2)
    S.start_live_store_revenue(receipts_stream(spark, src), out, ck).awaitTermination()
    got = {(r["day"], r["store"]): (r["revenue"], r["customers"])
           for r in S.read_live_store_revenue(spark, out).collect()}
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    assert got == {
        (d1, 101): (decimal.Decimal("18.00"), 2),
        (d1, 999): (decimal.Decimal("9.00"), 0),
        (d2, 101): (None, 1),
    }
