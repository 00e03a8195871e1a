"""Reports on single lines of till receipts: cancellations, category sales, joint purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import OTHER_TARGET_CATEGORY, RETURN_RECEIPT_TYPE, STORES, TARGET_CATEGORIES
from daybook.functions.columns import conform, money, safe_ratio
from daybook.operators.calendar import day_entity_spine
from daybook.operators.catalog import product_category
from daybook.plans.sales import ledger_revenue_by_product
from daybook.session import new_run_dir
from daybook.sources.receipts import attach_receipts
from daybook.sources.tables import Tables


def _lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Lines of valid receipts that have a readable day: of all receipt lines, or of `lines`."""
    lines = attach_receipts(t.receipt_lines if lines is None else lines, t.pos_receipts)
    return lines.filter(F.col("day").isNotNull() & (F.col("receipt_status") == "0"))


def _sold(lines: DataFrame) -> DataFrame:
    """Lines that were neither cancelled nor part of a return."""
    kept = F.coalesce(F.col("status") != "1", F.lit(True))
    return lines.filter(kept & F.coalesce(F.col("doc_type") != RETURN_RECEIPT_TYPE, F.lit(True)))


def cancelled_receipt_lines(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Lines cancelled by the cashier, their value and share, for every day and store."""
    lines = _lines(t).filter(F.col("day").between(F.lit(start), F.lit(end)) & F.col("store").isin(*STORES))
    cancelled = F.col("status") == "1"
    per_receipt = lines.groupBy("day", "store", "receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(cancelled).alias("cancelled"),
        F.sum(F.when(cancelled, F.col("amount"))).alias("amount"))
    per_store = per_receipt.groupBy("day", "store").agg(
        F.sum("lines").alias("lines"), F.sum("cancelled").alias("cancelled_lines"),
        F.count_if(F.col("cancelled") > 0).alias("receipts"), F.sum("amount").alias("cancelled_amount"))
    share = safe_ratio(F.col("cancelled_lines").cast("decimal(18,0)"), F.col("lines").cast("decimal(18,0)"), 100)
    out = (day_entity_spine(t.spark, start, end, STORES).join(per_store, ["day", "store"], "left")
           .withColumn("line_pct", money(share)).fillna(0))
    return conform(out, "day date, store int, cancelled_lines bigint, receipts bigint, "
                        "cancelled_amount decimal(18,2), line_pct decimal(18,2)")


def store_category_sales_vs_target(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Till and ledger revenue against target for every day, store and target category.

    Both revenues are summed per product first, so a hot product is one row a day and store
    when categories are looked up. Unknown codes count in the last category.
    """
    sold = _sold(_lines(t)).filter(F.col("day").between(F.lit(start), F.lit(end)) & F.col("store").isin(*STORES))
    till = sold.groupBy("day", "store", "sku").agg(F.sum(F.col("amount") - F.col("vat")).alias("till"))
    ledger = ledger_revenue_by_product(t, start, end).withColumnRenamed("net", "ledger")
    by_product = till.unionByName(ledger, allowMissingColumns=True)
    category = F.lit(OTHER_TARGET_CATEGORY)
    for reported, target in TARGET_CATEGORIES.items():
        category = F.when(F.col("category") == reported, F.lit(target)).otherwise(category)
    revenue = (by_product.join(product_category(t.products, t.departments).select("sku", "category"), "sku", "left")
               .select("day", "store", category.alias("category"), "till", "ledger"))
    targets = t.sales_targets.filter(F.col("day").between(F.lit(start), F.lit(end))).select(
        "day", "store", "category", F.col("amount").alias("target"))
    sums = revenue.unionByName(targets, allowMissingColumns=True).groupBy("day", "store", "category").agg(
        F.sum("till").alias("till_revenue"), F.sum("ledger").alias("ledger_revenue"), F.sum("target").alias("target"))
    categories = [*TARGET_CATEGORIES.values(), OTHER_TARGET_CATEGORY]
    spine = day_entity_spine(t.spark, start, end, STORES).select(
        "day", "store", F.explode(F.array(*map(F.lit, categories))).alias("category"))
    out = spine.join(sums, ["day", "store", "category"], "left").fillna(0)
    for kind in ("till", "ledger"):
        out = out.withColumn(f"{kind}_pct", money(safe_ratio(f"{kind}_revenue", "target", 100)))
    return conform(out, "day date, store int, category string, till_revenue decimal(18,2), ledger_revenue decimal(18,2), "
                        "target decimal(18,2), till_pct decimal(18,2), ledger_pct decimal(18,2)")


def products_bought_together(t: Tables, k: int = 5) -> DataFrame:
    """For each product, the k others that share most receipts with it.

    Pairs are formed within single receipts, whose length the till bounds, and are counted
    before the shuffle, each once for both its products. Ties go to the smaller code.
    """
    # Dealt out by receipt once: to remove repeats, to find the receipt and to gather its products.
    lines = t.receipt_lines.select("receipt_id", "sku", "status").repartition("receipt_id")
    items = _sold(_lines(t, lines)).filter(F.col("sku").isNotNull())
    # The baskets feed three counts, so they are written once to a fresh folder under the shared root.
    path = new_run_dir(t.spark, "baskets")
    items.groupBy("receipt_id").agg(F.collect_set("sku").alias("skus")).select("skus").write.parquet(path)
    baskets = t.spark.read.parquet(path)
    total = baskets.count()
    # Counted as pairs of a product with itself: the join by partner then deals out both its sides anew, so that
    # Spark can split the rows of a product that is everyone's partner.
    own = (baskets.select(F.explode("skus").alias("sku")).withColumn("partner", F.col("sku"))
           .groupBy("sku", "partner").agg(F.count(F.lit(1)).alias("baskets")))
    shared = (baskets.select("skus", F.explode("skus").alias("sku")).select("sku", F.explode("skus").alias("partner"))
              .filter("sku < partner").groupBy("sku", "partner").agg(F.count(F.lit(1)).alias("together")))
    pairs = shared.select("together", F.inline(F.array(
        F.struct("sku", "partner"), F.struct(F.col("partner").alias("sku"), F.col("sku").alias("partner")))))
    first = Window.partitionBy("sku").orderBy(F.col("together").desc(), "partner")
    top = pairs.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
    out = (top.join(own.select("sku", "baskets"), "sku")
           .join(own.select("partner", F.col("baskets").alias("partner_baskets")), "partner"))
    lift = F.col("together").cast("double") * total / (F.col("baskets").cast("double") * F.col("partner_baskets"))
    return conform(out.withColumn("lift", lift),
                   "sku string, rank int, partner string, together bigint, baskets bigint, lift double")
