"""Store revenue reports: sales against target and till-versus-ledger reconciliation.

Both are written once for a range of reporting days; the daily report is the range of
one day. Each source is aggregated to (day, store) before it meets the store spine, so
the joins only ever see days x stores rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import (
    CUSTOMER_RECEIPT_TYPES, MINOR_AT_MOST, RECONCILED_BELOW, RECONCILIATION_EXCLUDED_SKU_PREFIXES,
    RETURN_RECEIPT_TYPE, STATUS_ALERT, STATUS_MINOR, STATUS_OK, STORES,
)
from daybook.functions.columns import conform, money, not_starting_with, safe_ratio
from daybook.operators.calendar import day_entity_spine
from daybook.operators.ledger import is_valid_version, sales_and_returns
from daybook.sources.receipts import distinct_receipts
from daybook.sources.tables import Tables

SALES_VS_TARGET_COLUMNS = (
    "day date, store int, revenue decimal(18,2), target bigint, attainment_pct decimal(18,2), "
    "customers bigint, avg_basket decimal(18,2)"
)
RECONCILIATION_COLUMNS = (
    "store int, pos_revenue decimal(18,2), ledger_revenue decimal(18,2), difference decimal(18,2), "
    "difference_pct decimal(10,2), status string"
)


def till_revenue_by_day(receipts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, store, revenue, customers) over valid receipts of the range.

    Valid means status '0' and a readable day. Filtering comes before removing repeated
    batches: copies agree on every column, so only the kept rows are shuffled.
    Type '2' receipts add and subtract the same amount, so they add no revenue, yet
    they count as customers; a NULL type adds revenue but no customer.
    """
    valid = receipts.filter(
        F.col("day").between(F.lit(start), F.lit(end)) & (F.col("status") == "0")
    )
    valid = distinct_receipts(valid, ("receipt_id", "store", "day", "doc_type", "receipt_no", "gross", "vat"))
    not_return = F.coalesce(F.col("doc_type") != F.lit(RETURN_RECEIPT_TYPE), F.lit(True))
    return valid.groupBy("day", "store").agg(
        F.sum(F.when(not_return, F.col("gross") - F.col("vat"))).alias("revenue"),
        F.count_if(F.col("receipt_no").isNotNull() & F.col("doc_type").isin(*CUSTOMER_RECEIPT_TYPES)).alias(
            "customers"),
    )


def targets_by_day(targets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, store, target): all category targets of a store and day, re-entered ones too."""
    return (
        targets.filter(F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy("day", "store")
        .agg(F.sum("amount").alias("target_amount"))
    )


def sales_vs_target_range(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue, target, attainment, customers and basket per store for every day."""
    spine = day_entity_spine(t.spark, start, end, STORES)
    till = till_revenue_by_day(t.receipts, start, end)
    tgt = targets_by_day(t.sales_targets, start, end)
    joined = spine.join(till, ["day", "store"], "left").join(tgt, ["day", "store"], "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    target = F.coalesce(F.round(F.col("target_amount"), 0), F.lit(0)).cast("bigint")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    out = joined.select(
        "day", "store",
        revenue.alias("revenue"),
        target.alias("target"),
        money(safe_ratio(revenue, target, 100)).alias("attainment_pct"),
        customers.alias("customers"),
        money(safe_ratio(revenue, customers)).alias("avg_basket"),
    )
    return conform(out, SALES_VS_TARGET_COLUMNS)


def sales_vs_target(t: Tables, as_of: dt.date) -> DataFrame:
    """Yesterday's revenue, target, attainment, customers and basket, one row per store."""
    d = as_of - dt.timedelta(days=1)
    return sales_vs_target_range(t, d, d).orderBy("store")


def ledger_revenue_by_product(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """(day, store, sku, net): sales minus returns of amount - discount.

    Lines count on their issuing store. Product codes must match a product and not start
    with an excluded prefix. Lines are first summed per (day, store, sku), so the
    product check joins one row per code and day, not one per line.
    """
    lines = sales_and_returns(t.ledger_since(start)).filter(
        F.col("day").between(F.lit(start), F.lit(end))
        & F.col("out_location").isin(*STORES)
        & not_starting_with("sku", RECONCILIATION_EXCLUDED_SKU_PREFIXES)
    )
    per_sku = lines.groupBy("day", F.col("out_location").alias("store"), "sku").agg(
        F.sum(F.col("sign") * (F.col("amount") - F.coalesce(F.col("discount"), F.lit(0)))).alias("net")
    )
    return per_sku.join(t.products.select("sku"), "sku", "left_semi")


def ledger_revenue_by_day(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """(day, store, ledger_revenue) over all products that count."""
    return ledger_revenue_by_product(t, start, end).groupBy("day", "store").agg(F.sum("net").alias("ledger_revenue"))


def reconciliation_status(diff: "F.Column") -> "F.Column":
    a = F.abs(diff)
    return (
        F.when(a < RECONCILED_BELOW, F.lit(STATUS_OK))
        .when(a <= MINOR_AT_MOST, F.lit(STATUS_MINOR))
        .otherwise(F.lit(STATUS_ALERT))
    )


def revenue_reconciliation_range(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Till revenue against ledger revenue per store for every day, with a status."""
    spine = day_entity_spine(t.spark, start, end, STORES)
    till = till_revenue_by_day(t.receipts, start, end).select("day", "store", "revenue")
    led = ledger_revenue_by_day(t, start, end)
    j = spine.join(till, ["day", "store"], "left").join(led, ["day", "store"], "left")
    pos = money(F.coalesce(F.col("revenue"), F.lit(0)))
    ledger = money(F.coalesce(F.col("ledger_revenue"), F.lit(0)))
    j = j.select("day", "store", pos.alias("pos_revenue"), ledger.alias("ledger_revenue"))
    diff = F.col("ledger_revenue") - F.col("pos_revenue")
    out = j.select(
        "day", "store", "pos_revenue", "ledger_revenue",
        diff.alias("difference"),
        money(safe_ratio(diff, F.col("pos_revenue"), 100), precision=38).try_cast("decimal(10,2)").alias(
            "difference_pct"),
        reconciliation_status(diff).alias("status"),
    )
    return conform(out, "day date, " + RECONCILIATION_COLUMNS)


def revenue_reconciliation(t: Tables, as_of: dt.date) -> DataFrame:
    """Yesterday's till revenue against ledger revenue per store, graded."""
    d = as_of - dt.timedelta(days=1)
    return conform(revenue_reconciliation_range(t, d, d), RECONCILIATION_COLUMNS).orderBy("store")


def restated_store_revenue(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Each day's ledger revenue as first reported, at 08:00 on the next day, and as it stands now.

    One pass over all ledger versions gives both: a version is current if no newer one
    follows, and was current at a moment if it was posted before it and its successor wasn't.
    """
    recent = t.movements.filter(F.col("updated_at") >= F.lit(start).cast("timestamp_ntz"))
    following = F.lead("updated_at").over(Window.partitionBy("line_id").orderBy("updated_at"))
    versions = recent.dropDuplicates(["line_id", "updated_at"]).withColumn("following", following)
    reported_at = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL '32' HOUR")
    current = F.col("following").isNull()
    reported = (F.col("updated_at") < reported_at) & (current | (F.col("following") >= reported_at))
    lines = sales_and_returns(versions.filter(is_valid_version())).filter(
        F.col("day").between(F.lit(start), F.lit(end)) & F.col("out_location").isin(*STORES))
    net = F.col("sign") * (F.col("amount") - F.coalesce(F.col("discount"), F.lit(0)))
    sums = lines.groupBy("day", F.col("out_location").alias("store")).agg(
        F.sum(F.when(reported, net)).alias("reported_revenue"), F.sum(F.when(current, net)).alias("current_revenue"))
    out = day_entity_spine(t.spark, start, end, STORES).join(sums, ["day", "store"], "left").fillna(0)
    out = out.withColumn("change", F.col("current_revenue") - F.col("reported_revenue"))
    out = out.withColumn("change_pct", money(safe_ratio("change", "reported_revenue", 100)))
    return conform(out, "day date, store int, reported_revenue decimal(18,2), current_revenue decimal(18,2), "
                        "change decimal(18,2), change_pct decimal(18,2)")
