"""Batch ingestion of the raw extracts: validate, drop exact repeats, write curated tables.

Each job writes two Parquet tables under one output folder: the curated rows and a
quarantine of rejected rows with the reason they were rejected. The returned DataFrame
is the curated table read back, so what callers see is what was stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.ledger import LEDGER_COLUMNS, rejection_reason
from daybook.sources.receipts import attach_receipts, parse_receipts

RECEIPT_COLUMNS = ("receipt_id", "store", "day", "status", "doc_type", "receipt_no", "gross", "vat", "created_at")
BAD_DAY = "bad_day"


@dataclass(frozen=True)
class IngestResult:
    """Where an ingestion wrote its tables."""

    curated: str
    quarantine: str


def split_movements(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) ledger rows.

    Accepted rows have a business day no later than their posting date; rows equal in
    (line_id, updated_at) are copies and appear once. Older versions of a line stay.
    Rejected rows keep every column and gain `reason` ('null_day' or
    'day_after_posting').
    """
    tagged = movements.withColumn("reason", rejection_reason())
    accepted = (
        tagged.filter(F.col("reason").isNull())
        .select(*LEDGER_COLUMNS)
        .dropDuplicates(["line_id", "updated_at"])
    )
    rejected = tagged.filter(F.col("reason").isNotNull())
    return accepted, rejected


def split_receipts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) till receipts.

    Valid receipts have a day that reads as a real calendar date; they appear once per
    receipt_id, with trimmed status and upper-cased type. Rejected rows are kept as
    sent, with reason 'bad_day'.
    """
    parsed = parse_receipts(raw)
    valid = parsed.filter(F.col("day").isNotNull()).select(*RECEIPT_COLUMNS).dropDuplicates(["receipt_id"])
    rejected = parsed.filter(F.col("day").isNull()).select(
        "receipt_id", "store", F.col("day_text").alias("day"), *[
            F.col(c) for c in RECEIPT_COLUMNS if c not in ("receipt_id", "store", "day")
        ], F.lit(BAD_DAY).alias("reason"),
    )
    return valid, rejected


def _write(accepted: DataFrame, rejected: DataFrame, out_dir: str) -> IngestResult:
    res = IngestResult(f"{out_dir}/curated", f"{out_dir}/quarantine")
    accepted.write.mode("overwrite").parquet(res.curated)
    rejected.write.mode("overwrite").parquet(res.quarantine)
    return res


def ingest_movements(spark: SparkSession, movements: DataFrame, out_dir: str) -> DataFrame:
    """Write the curated ledger and its quarantine under `out_dir`; return the curated rows."""
    res = _write(*split_movements(movements), out_dir)
    return spark.read.parquet(res.curated)


def ingest_pos_receipts(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write typed receipts and their quarantine under `out_dir`; return the typed receipts.

    Receipts are written in order of their day, so that a report on one day skips the others.
    """
    valid, rejected = split_receipts(raw)
    res = _write(valid.repartitionByRange("day", "store").sortWithinPartitions("day"), rejected, out_dir)
    return spark.read.parquet(res.curated)


def ingest_receipt_lines(spark: SparkSession, lines: DataFrame, raw_receipts: DataFrame, out_dir: str) -> DataFrame:
    """Write lines with their receipt's day and store; return them.

    Lines without a receipt, or whose receipt has no readable day, go to the quarantine as
    sent, with the reason. Lines sent twice are written once.
    """
    joined = f"{out_dir}/joined"  # both outputs come from it, so the join runs once
    attach_receipts(lines, raw_receipts).write.parquet(joined)
    attached = spark.read.parquet(joined)
    accepted = attached.filter(F.col("day").isNotNull()).select(
        "receipt_id", "line_no", "day", "store", "sku", "status", "quantity", "amount", "vat")
    reason = F.when(F.col("has_receipt"), F.lit(BAD_DAY)).otherwise(F.lit("no_receipt"))
    rejected = attached.filter(F.col("day").isNull()).withColumn("status", F.col("status_text")).select(
        *lines.columns, reason.alias("reason"))
    return spark.read.parquet(_write(accepted, rejected, out_dir).curated)
