"""Gross margin: sales against what the goods cost on the day they were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import OTHER_CATEGORY, STORES
from daybook.functions.columns import conform, money, safe_ratio
from daybook.operators.catalog import product_category
from daybook.operators.ledger import daily_product_store_sales
from daybook.operators.pricing import PURCHASE_ORDER, eligible_purchase_terms, net_price
from daybook.sources.tables import Tables

MARGIN_COLUMNS = (
    "month date, store int, category string, revenue decimal(18,2), uncosted_revenue decimal(18,2), "
    "cost decimal(18,2), margin decimal(18,2), margin_pct decimal(18,2)"
)


def purchase_price_steps(terms: DataFrame) -> DataFrame:
    """(sku, day, net_price): from each day on which versions take effect, the price in force.

    That is the price of the newest version by `PURCHASE_ORDER` among all that are valid by then,
    so a version with an older document doesn't replace a newer one by taking effect later.
    """
    version = F.struct(*PURCHASE_ORDER, net_price().alias("net_price"))
    newest = eligible_purchase_terms(terms).groupBy("sku", F.col("valid_from").alias("day")).agg(F.max(version).alias("version"))
    so_far = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return newest.select("sku", "day", F.max("version").over(so_far)["net_price"].alias("net_price"))


def with_purchase_price(daily: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows by `sku` and `day` with the `net_price` in force on that day, or NULL before the first.

    An as-of join without pairing rows with versions: both are put in one order by product and
    day, and each row takes the last price before it. Rows should be sums by day, so that a
    product has no more of them than the calendar allows.
    """
    steps = purchase_price_steps(terms).withColumn("_row", F.lit(0))
    both = daily.withColumn("_row", F.lit(1)).unionByName(steps, allowMissingColumns=True)
    before = Window.partitionBy("sku").orderBy("day", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("net_price", F.last("net_price", ignorenulls=True).over(before)).where("_row = 1").drop("_row")


def monthly_gross_margin(t: Tables) -> DataFrame:
    """Revenue, cost and margin by month, store and category; returns count negative throughout."""
    daily = daily_product_store_sales(t.ledger).filter(F.col("store").isin(*STORES)).drop("lines")
    categories = product_category(t.products, t.departments).select("sku", "category")
    priced = with_purchase_price(daily, t.purchase_terms).join(categories, "sku", "left")
    sums = priced.groupBy(
        F.trunc("day", "month").alias("month"), "store", F.coalesce("category", F.lit(OTHER_CATEGORY)).alias("category"),
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("net_price").isNull(), F.col("revenue"))), F.lit(0)).alias("uncosted_revenue"),
        money(F.coalesce(F.sum(F.col("quantity") * F.col("net_price")), F.lit(0))).alias("cost"))
    costed = F.col("revenue") - F.col("uncosted_revenue")
    out = sums.withColumn("margin", costed - F.col("cost"))
    return conform(out.withColumn("margin_pct", money(safe_ratio("margin", costed, 100))), MARGIN_COLUMNS)
