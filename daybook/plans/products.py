"""Product-level daily reports: best sellers and goods received without an order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import RECEIPT_LABELLED_LOCATIONS, PRODUCE_MAIN_GROUP, TOP_SELLER_EXCLUDED_NAME_PREFIXES, ZERO_GUID
from daybook.functions.columns import conform, document_number, money, not_starting_with
from daybook.operators.catalog import with_level_names
from daybook.operators.ledger import RECEIPT, sales_and_returns, with_class
from daybook.sources.tables import Tables

TOP_COLUMNS = (
    "rank int, department string, main_group string, sku string, product string, unit string, "
    "quantity decimal(18,2), revenue decimal(18,2)"
)
RECEIPTS_WITHOUT_ORDER_COLUMNS = (
    "department string, main_group string, sub_group string, day date, document_no string, sku string, "
    "product string, receiving_mode string, quantity decimal(18,2), location string, supplier string"
)


def _listed_products(t: Tables) -> DataFrame:
    """Products eligible for best-seller lists: named, and no excluded name prefix."""
    return t.products.filter(
        not_starting_with("name", TOP_SELLER_EXCLUDED_NAME_PREFIXES, ignore_case=True)
    ).select("sku", F.col("name").alias("product"), "unit", "department", "main_group")


def _top(t: Tables, per_sku: DataFrame, measure: str, k: int) -> DataFrame:
    """The k best products by `measure`, ties by sku, with rank 1..k and category names.

    Lines are summed per sku before the product join, so the join sees one row per
    code however many lines a hot product has. The top-k is a single bounded
    take-ordered step; only its k rows reach the final window.
    """
    ranked = (
        per_sku.join(_listed_products(t), "sku")
        .orderBy(F.col(measure).desc_nulls_last(), F.col("sku").asc())
        .limit(k)
    )
    ranked = with_level_names(ranked, t.departments, t.main_groups)
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col("sku").asc())
    out = ranked.select(
        F.row_number().over(w).alias("rank"),
        F.col("department_name").alias("department"), F.col("main_group_name").alias("main_group"),
        "sku", "product", "unit", money("quantity").alias("quantity"), money("revenue").alias("revenue"),
    )
    return conform(out, TOP_COLUMNS).orderBy("rank")


def top_products_by_revenue(t: Tables, as_of: dt.date, k: int = 5) -> DataFrame:
    """Yesterday's k best sellers by revenue net of customer returns.

    Revenue is amount - discount; a line without a discount adds no revenue, as in the
    daily report this follows.
    """
    d = as_of - dt.timedelta(days=1)
    lines = sales_and_returns(t.ledger_since(d)).filter(F.col("day") == F.lit(d))
    sign = F.col("sign")
    per_sku = lines.groupBy("sku").agg(
        F.sum(sign * F.col("quantity")).alias("quantity"),
        F.sum(sign * (F.col("amount") - F.col("discount"))).alias("revenue"),
    )
    return _top(t, per_sku, "revenue", k)


def top_products_by_quantity(t: Tables, as_of: dt.date, k: int = 5) -> DataFrame:
    """Yesterday's k best sellers by quantity sold over the counter, returns ignored.

    Revenue multiplies each line's quantity by its amount - discount, as the daily
    report does.
    """
    d = as_of - dt.timedelta(days=1)
    lines = t.ledger_since(d).filter(
        (F.col("day") == F.lit(d)) & (F.col("direction") == 1) & (F.col("kind") == 1)
        & F.col("doc_type").isin(1, 4)
    )
    per_sku = lines.groupBy("sku").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * (F.col("amount") - F.col("discount"))).alias("revenue"),
    )
    return _top(t, per_sku, "quantity", k)


def receipts_without_order(t: Tables, as_of: dt.date) -> DataFrame:
    """Yesterday's goods receipts posted with the no-order marker, outside produce.

    Identical output rows collapse to one without adding quantities. Receiving mode is
    the greatest place code of the product at the receiving location; the place table
    is reduced per (sku, location) before the join, so repeated pairs cannot multiply
    receipt lines.
    """
    d = as_of - dt.timedelta(days=1)
    lines = with_class(t.ledger_since(d)).filter(
        (F.col("day") == F.lit(d)) & (F.col("movement_class") == RECEIPT) & (F.col("order_uid") == ZERO_GUID)
    )
    groups = F.broadcast(
        t.main_groups.filter(F.col("code") != PRODUCE_MAIN_GROUP).select(F.col("code").alias("main_group"))
    )
    prods = t.products.select("sku", F.col("name").alias("product"), "department", "main_group", "sub_group")
    prods = prods.join(groups, "main_group", "left_semi")
    x = lines.join(prods, "sku")
    modes = t.product_locations.groupBy("sku", F.col("location").alias("in_location")).agg(
        F.max("place_code").alias("mode"))
    x = x.join(modes, ["sku", "in_location"], "left")
    locs = F.broadcast(t.locations.filter(F.col("location").isin(*RECEIPT_LABELLED_LOCATIONS)).select(
        F.col("location").alias("in_location"), F.col("name").alias("loc_name")))
    x = x.join(locs, "in_location", "left")
    accts = t.accounts.select(F.col("code").alias("account"), F.col("name").alias("supplier_name"))
    x = x.join(accts, "account", "left")
    x = with_level_names(x, t.departments, t.main_groups, t.sub_groups)
    out = x.select(
        F.col("department_name").alias("department"), F.col("main_group_name").alias("main_group"),
        F.col("sub_group_name").alias("sub_group"), "day",
        document_number("doc_series", "doc_number").alias("document_no"),
        "sku", "product", F.coalesce(F.col("mode"), F.lit("")).alias("receiving_mode"),
        "quantity", F.coalesce(F.col("loc_name"), F.lit("")).alias("location"),
        F.coalesce(F.col("supplier_name"), F.lit("")).alias("supplier"),
    ).distinct()
    return conform(out, RECEIPTS_WITHOUT_ORDER_COLUMNS).orderBy(
        F.col("day").desc(), "document_no", "sku", "quantity")


def supplier_receipts_without_order_trend(t: Tables) -> DataFrame:
    """Goods received with and without an order, per supplier and week, outside produce.

    Lines are summed per product before products are checked. `habit_pct` is the share of a
    supplier's weeks so far that had an unordered line.
    """
    unordered = F.coalesce(F.col("order_uid") == ZERO_GUID, F.lit(False))
    net = F.col("amount") - F.coalesce(F.col("discount"), F.lit(0))
    per_sku = with_class(t.ledger).filter(F.col("movement_class") == RECEIPT).groupBy(
        F.coalesce("account", F.lit("")).alias("account"), F.trunc("day", "week").alias("week"), "sku").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(unordered).alias("unordered"),
        F.sum(F.when(unordered, net)).alias("value"))
    groups = F.broadcast(t.main_groups.filter(F.col("code") != PRODUCE_MAIN_GROUP).select(F.col("code").alias("main_group")))
    covered = t.products.join(groups, "main_group", "left_semi").select("sku")
    weeks = per_sku.join(covered, "sku").groupBy("account", "week").agg(
        F.sum("lines").alias("receipt_lines"), F.sum("unordered").alias("unordered_lines"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("unordered_value"))
    so_far = Window.partitionBy("account").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    pct = lambda part, whole: money(part.cast("decimal(18,0)") * 100 / whole.cast("decimal(18,0)"))
    out = (weeks.withColumn("unordered_pct", pct(F.col("unordered_lines"), F.col("receipt_lines")))
           .withColumn("habit_pct", pct(F.count_if(F.col("unordered_lines") > 0).over(so_far), F.count(F.lit(1)).over(so_far))))
    names = t.accounts.select(F.col("code").alias("account"), F.col("name").alias("supplier"))
    out = out.join(names, "account", "left").fillna("", ["supplier"])
    return conform(out, "account string, week date, supplier string, receipt_lines bigint, unordered_lines bigint, "
                        "unordered_value decimal(18,2), unordered_pct decimal(18,2), habit_pct decimal(18,2)")
