"""The stock ledger: version merge, movement classes and stock balances.

The ledger is a change-data extract: a line can be posted several times, each version
with a later `updated_at`. Everything downstream reads the *current ledger*: the newest
version of each line, dropped when that version has no business day or a business day
after its own posting date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import new_run_dir

LEDGER_COLUMNS = (
    "line_id", "day", "sku", "direction", "kind", "return_flag", "doc_type", "quantity",
    "amount", "discount", "in_location", "out_location", "doc_series", "doc_number",
    "account", "order_uid", "updated_at",
)

SALE, RETURN, RECEIPT, OTHER = "sale", "return", "receipt", "other"


def rejection_reason() -> Column:
    """'null_day', 'day_after_posting' or NULL for an acceptable ledger row."""
    return (
        F.when(F.col("day").isNull(), F.lit("null_day"))
        .when(F.col("day") > F.to_date("updated_at"), F.lit("day_after_posting"))
    )


def is_valid_version(version: str = "") -> Column:
    """Whether a row's version counts, or the one that its struct column `version` holds."""
    day, posted = (F.col(f"{version}.{c}" if version else c) for c in ("day", "updated_at"))
    return day.isNotNull() & (day <= F.to_date(posted))


def newest_versions(movements: DataFrame) -> DataFrame:
    """The newest version of every line_id, valid or not.

    Rows sharing (line_id, updated_at) are copies, so any one of them may win. The
    `row_number() == 1` filter is planned with a per-partition group limit before the
    shuffle, so only one row per line and map task crosses the network.
    """
    w = Window.partitionBy("line_id").orderBy(F.col("updated_at").desc())
    return (
        movements.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_ledger(movements: DataFrame) -> DataFrame:
    """One row per ledger line: its newest version, if that version is valid."""
    return newest_versions(movements).filter(is_valid_version()).select(*LEDGER_COLUMNS)


def movement_class() -> Column:
    """Sale, customer return, goods receipt or other, from the four movement codes."""
    d, k, r, t = F.col("direction"), F.col("kind"), F.col("return_flag"), F.col("doc_type")
    return (
        F.when((d == 1) & (k == 1) & (r == 0) & t.isin(1, 4), F.lit(SALE))
        .when((d == 0) & (k == 1) & (r == 1) & t.isin(3, 13), F.lit(RETURN))
        .when((d == 0) & (k == 0) & (r == 0) & t.isin(3, 13), F.lit(RECEIPT))
        .otherwise(F.lit(OTHER))
    )


def class_sign(cls: Column) -> Column:
    return F.when(cls.isin(SALE, RECEIPT), F.lit(1)).when(cls == RETURN, F.lit(-1)).otherwise(F.lit(0))


def with_class(ledger: DataFrame) -> DataFrame:
    """Adds `movement_class` and `sign` (+1 sale and receipt, -1 return, 0 other)."""
    return ledger.withColumn("movement_class", movement_class()).withColumn(
        "sign", class_sign(F.col("movement_class"))
    )


def classify_movements(ledger: DataFrame) -> DataFrame:
    """Every current ledger line with its class, sign and net amount."""
    return with_class(ledger).select(
        "line_id", "day", "sku", "movement_class", F.col("sign").cast("int").alias("sign"),
        "quantity",
        (F.col("amount") - F.coalesce(F.col("discount"), F.lit(0))).cast("decimal(18,2)").alias("net_amount"),
    )


def sales_and_returns(ledger: DataFrame) -> DataFrame:
    """Sale and return lines only, with their class and sign."""
    return with_class(ledger).filter(F.col("movement_class").isin(SALE, RETURN))


def stock_movements(ledger: DataFrame, *keep: str) -> DataFrame:
    """Signed stock effect of each ledger line per location: (sku, day, *keep, location, qty).

    Inbound (direction 0 or 2) adds the quantity at `in_location`; outbound (direction 1
    or 2) removes it at `out_location`. A transfer gives one row of each. Location 0 and
    NULL mean "unused" and are dropped.
    """
    d = F.col("direction")
    sides = F.array(
        F.struct(
            F.when(d.isin(0, 2), F.col("in_location")).alias("location"),
            F.col("quantity").alias("qty"),
        ),
        F.struct(
            F.when(d.isin(1, 2), F.col("out_location")).alias("location"),
            (-F.col("quantity")).alias("qty"),
        ),
    )
    return (
        ledger.select("sku", "day", *keep, F.inline(sides))
        .filter(F.col("location").isNotNull() & (F.col("location") != 0))
    )


def stock_on_hand(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Balance of every (sku, location) through `as_of` inclusive, zero balances included.

    One aggregate over the ledger; the partial aggregation before the shuffle collapses
    hot products (one bread code carries a large share of lines) on the map side.
    """
    return (
        stock_movements(ledger.filter(F.col("day") <= F.lit(as_of)))
        .groupBy("sku", "location")
        .agg(F.sum("qty").cast("decimal(18,2)").alias("quantity"))
    )


def closing_stock_by_day(ledger: DataFrame) -> DataFrame:
    """Net change and closing balance of each (sku, location) on every day it moved.

    The daily aggregate bounds each window partition by the number of calendar days,
    however many lines a hot product has.
    """
    daily = (
        stock_movements(ledger)
        .groupBy("sku", "location", "day")
        .agg(F.sum("qty").alias("day_change"))
    )
    w = (
        Window.partitionBy("sku", "location").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "sku", "location", "day",
        F.col("day_change").cast("decimal(18,2)").alias("day_change"),
        F.sum("day_change").over(w).cast("decimal(18,2)").alias("closing"),
    )


def daily_product_store_sales(ledger: DataFrame) -> DataFrame:
    """Net quantity, net revenue and line count per (day, out_location, sku)."""
    s = sales_and_returns(ledger)
    sign = F.col("sign")
    return s.groupBy("day", F.col("out_location").alias("store"), "sku").agg(
        F.sum(sign * F.col("quantity")).cast("decimal(18,2)").alias("quantity"),
        F.sum(sign * (F.col("amount") - F.coalesce("discount", F.lit(0)))).cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def orphan_ledger_lines(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger product codes that match no product exactly, with their volume.

    Aggregating per sku before the anti join means the join sees one row per code.
    """
    per_sku = ledger.groupBy("sku").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("decimal(18,2)").alias("quantity"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )
    return per_sku.join(products.select("sku"), "sku", "left_anti")


def ledger_quality_report(movements: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows breaking each ledger data rule; always all six rules, over all rows.

    One scan of the extract feeds one grouping-sets aggregate keyed three ways: by
    version (line_id, updated_at), by product code and by location pair. Each rule is
    then counted from that aggregate, so a product code carrying a large share of the
    rows never lands in one join task: the product check joins one row per code, the
    location check one row per location pair.
    """
    keyed = movements.select(
        "line_id", "updated_at", "sku", "in_location", "out_location",
        F.col("day").isNull().alias("_null_day"),
        F.coalesce(F.col("day") > F.to_date("updated_at"), F.lit(False)).alias("_late_day"),
    )
    keys = ["line_id", "updated_at", "sku", "in_location", "out_location"]
    g = keyed.groupingSets(
        [["line_id", "updated_at"], ["sku"], ["in_location", "out_location"]], *keys
    ).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("_null_day").alias("null_day"),
        F.count_if("_late_day").alias("day_after_posting"),
    )
    # The aggregate feeds three groups of counts; it is written once to a fresh folder under the
    # shared root and read back, so the extract is scanned once, not once per count.
    spark = movements.sparkSession
    path = new_run_dir(spark, "ledger_quality")
    g.write.mode("overwrite").parquet(path)
    g = spark.read.parquet(path)
    # grouping_id bits follow `keys`, most significant first; a set bit means "not grouped".
    by_version, by_sku, by_pair = g.filter(F.col("_set") == 7), g.filter(F.col("_set") == 27), g.filter(
        F.col("_set") == 28)
    per_line = by_version.groupBy("line_id").agg(
        F.sum(F.col("n") - 1).alias("repeats"),
        (F.count(F.lit(1)) - 1).alias("older"),
        F.sum("null_day").alias("null_day"),
        F.sum("day_after_posting").alias("day_after_posting"),
    )
    versions = per_line.groupBy().agg(
        F.sum("repeats").alias("exact_repeat"), F.sum("older").alias("superseded"),
        F.sum("null_day").alias("null_day"), F.sum("day_after_posting").alias("day_after_posting"),
    )
    skus = (
        by_sku.select("sku", "n")
        .join(products.select("sku"), "sku", "left_anti")
        .groupBy().agg(F.sum("n").alias("unknown_sku"))
    )
    known = F.broadcast(locations.select("location").distinct())
    pairs = by_pair.select("in_location", "out_location", "n")
    pairs = pairs.join(known.select(F.col("location").alias("in_location"), F.lit(True).alias("_in")),
                       "in_location", "left")
    pairs = pairs.join(known.select(F.col("location").alias("out_location"), F.lit(True).alias("_out")),
                       "out_location", "left")

    def unknown(c: str, flag: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0) & F.col(flag).isNull()

    locs = pairs.groupBy().agg(
        F.sum(F.when(unknown("in_location", "_in") | unknown("out_location", "_out"), F.col("n"))).alias(
            "unknown_location")
    )
    def by_rule(counts: DataFrame) -> DataFrame:
        return counts.unpivot([], counts.columns, "rule", "n").select(
            "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))

    return by_rule(versions).unionByName(by_rule(skus)).unionByName(by_rule(locs))
