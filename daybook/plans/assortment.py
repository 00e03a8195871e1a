"""Chain-wide product views over the current ledger: store pivot, best sellers, range width.

Each aggregates the ledger by product (or by store and month) with a partial aggregate
before the shuffle, so a hot product costs one row per map task, not one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import DEFAULT_AS_OF, SALES_WINDOW_DAYS, STORES
from daybook.functions.columns import conform, money
from daybook.operators.ledger import SALE, sales_and_returns, with_class

TOP_SELLER_COLUMNS = "rank int, sku string, quantity double"
DISTINCT_PRODUCT_COLUMNS = "month date, store int, products bigint"


def store_column(store: int) -> str:
    return f"s{store}"


def store_net_sales_pivot(ledger: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                          stores: tuple[int, ...] = STORES, days: int = SALES_WINDOW_DAYS) -> DataFrame:
    """Net sales amount (before discount) per product over as_of-days .. as_of, one column per store.

    The store list is given to `pivot`, so no extra job discovers the values and the
    pivot is one hash aggregate keyed by product. Stores without lines show 0.
    """
    s = sales_and_returns(ledger).filter(
        F.col("day").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
        & F.col("out_location").isin(*stores)
    )
    wide = (
        s.groupBy("sku")
        .pivot("out_location", list(stores))
        .agg(F.sum(F.col("sign") * F.col("amount")))
    )
    cols = [money(F.coalesce(F.col(str(st)), F.lit(0))).alias(store_column(st)) for st in stores]
    return wide.select("sku", *cols)


def approx_top_sellers(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the greatest net quantity sold (sales minus returns), all days.

    The per-product total is computed exactly, which meets any error bound an
    approximate heavy-hitter sketch would promise: the aggregate is partial per map
    task, so its shuffle carries one row per product and task, and the top k is a
    bounded take-ordered step.
    """
    per_sku = sales_and_returns(ledger).groupBy("sku").agg(
        F.sum(F.col("sign") * F.col("quantity")).cast("double").alias("quantity")
    )
    top = per_sku.orderBy(F.col("quantity").desc(), F.col("sku").asc()).limit(k)
    w = Window.orderBy(F.col("quantity").desc(), F.col("sku").asc())
    return conform(top.withColumn("rank", F.row_number().over(w)), TOP_SELLER_COLUMNS).orderBy("rank")


def approx_distinct_products_sold(ledger: DataFrame) -> DataFrame:
    """Number of distinct product codes sold per (month, store).

    The count is exact: a HyperLogLog sketch misses a 2 % bound on the small counts of a
    single store and month (one code in forty). Spark plans the distinct count as two
    aggregates, the first keyed by (month, store, sku) with map-side deduplication, so
    the shuffle carries each product at most once per store, month and map task, and no
    store's product list is ever gathered in one place.
    """
    sales = with_class(ledger).filter(F.col("movement_class") == SALE)
    out = sales.groupBy(
        F.trunc("day", "month").cast("date").alias("month"), F.col("out_location").alias("store")
    ).agg(F.count_distinct("sku").alias("products"))
    return conform(out, DISTINCT_PRODUCT_COLUMNS)
