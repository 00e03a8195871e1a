"""Till receipts: parsing the text day and normalising codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted spellings of a receipt's business day.
DAY_FORMATS = ("dd.MM.yyyy", "yyyy-MM-dd")

RECEIPT_COLUMNS = (
    "receipt_id", "store", "day", "status", "doc_type", "receipt_no", "gross", "vat", "created_at",
)


def parse_day(c: Column) -> Column:
    """Trimmed text read as one of DAY_FORMATS; NULL when it is no calendar date."""
    t = F.trim(c)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in DAY_FORMATS])


def parse_receipts(raw: DataFrame) -> DataFrame:
    """Typed receipts: `day` as DATE (NULL if unreadable), `day_text` as sent, codes trimmed.

    Repeated batches are not removed here, so callers can filter first and deduplicate
    only what they keep.
    """
    return raw.select(
        "receipt_id",
        "store",
        parse_day(F.col("day")).alias("day"),
        F.trim("status").alias("status"),
        F.upper(F.trim("doc_type")).alias("doc_type"),
        "receipt_no",
        "gross",
        "vat",
        "created_at",
        F.col("day").alias("day_text"),
    )


def distinct_receipts(parsed: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per receipt: rows sharing a receipt_id are copies of one receipt.

    Because copies agree on every column, a distinct over the needed columns is exact;
    it runs as a hash aggregate that already removes copies on the map side.
    """
    if columns is not None:
        parsed = parsed.select(*columns)
    return parsed.distinct()


def attach_receipts(lines: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Distinct receipt lines with their receipt's `day`, `store`, `receipt_status` and `doc_type`.

    `has_receipt` tells a line without any receipt from one whose receipt has no readable
    day. A line's own status is trimmed; its product code stays as stored. `lines` may leave out
    columns that the caller doesn't need, but for `receipt_id` and `status`.
    """
    receipts = parse_receipts(raw_receipts).groupBy("receipt_id").agg(
        F.max(F.struct("day", "store", F.col("status").alias("receipt_status"), "doc_type")).alias("receipt"))
    return lines.distinct().join(receipts, "receipt_id", "left").select(
        *(c for c in lines.columns if c != "status"), F.trim("status").alias("status"), "receipt.day", "receipt.store",
        "receipt.receipt_status", "receipt.doc_type", F.col("receipt").isNotNull().alias("has_receipt"),
        F.col("status").alias("status_text"))
