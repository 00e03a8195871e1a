"""Till-receipt analytics: arrival delays at head office and basket-value distribution.

Both start from the typed receipts (readable day, trimmed codes) and remove repeated
batches on the receipt key before aggregating, so a batch sent twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.config import RETURN_RECEIPT_TYPE
from daybook.functions.columns import conform

LATE_RECEIPT_COLUMNS = "day date, store int, receipts bigint, late bigint, max_delay_days int"
BASKET_QUANTILE_COLUMNS = "store int, receipts bigint, p50 double, p90 double, p99 double"

# Relative rank accuracy of the quantile sketch: 1 / 10000 of a store's receipt count.
QUANTILE_ACCURACY = 10000


def readable_receipts(parsed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Receipts with a readable day, one row per receipt_id, restricted to `columns`.

    Copies of a receipt agree on every column, so dropping repeats on the key alone is
    exact; the shuffle is keyed by receipt_id and carries only the listed columns.
    """
    return parsed.filter(F.col("day").isNotNull()).select(*columns).dropDuplicates(["receipt_id"])


def late_receipt_counts(parsed: DataFrame) -> DataFrame:
    """Per (day, store): receipts, receipts that arrived a day or more late, worst delay.

    A receipt is late when the calendar date of `created_at` is after its business
    day; the delay is the difference in calendar days, floored at 0.
    """
    r = readable_receipts(parsed, ("receipt_id", "store", "day", "created_at"))
    delay = F.datediff(F.to_date("created_at"), F.col("day"))
    out = r.groupBy("day", "store").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(delay > 0).alias("late"),
        F.max(F.greatest(delay, F.lit(0))).alias("max_delay_days"),
    )
    return conform(out, LATE_RECEIPT_COLUMNS)


def basket_value_quantiles(parsed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per store: exact count of valid receipts and sketched p50, p90 and p99 basket value.

    Valid receipts have status '0', both amounts and a type other than the till return
    type (a receipt without a type counts, as in the revenue reports). The basket value
    is gross minus VAT. `percentile_approx` keeps one mergeable sketch per store, so the
    aggregate is partial before the shuffle and bounded in memory however large a
    store is.
    """
    r = readable_receipts(parsed, ("receipt_id", "store", "status", "doc_type", "gross", "vat"))
    valid = r.filter(
        (F.col("status") == "0")
        & F.col("gross").isNotNull()
        & F.col("vat").isNotNull()
        & F.coalesce(F.col("doc_type") != F.lit(RETURN_RECEIPT_TYPE), F.lit(True))
    )
    basket = (F.col("gross") - F.col("vat")).cast("double")
    q = F.percentile_approx(basket, [0.5, 0.9, 0.99], accuracy)
    out = valid.groupBy("store").agg(F.count(F.lit(1)).alias("receipts"), q.alias("q"))
    out = out.select("store", "receipts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                     F.col("q")[2].alias("p99"))
    return conform(out, BASKET_QUANTILE_COLUMNS)
