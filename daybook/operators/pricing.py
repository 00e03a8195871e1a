"""Price versions: the current purchase and selling price of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_PRICE_SERIES_PREFIXES
from daybook.functions.columns import cascade_discount, not_starting_with

RATE_COLUMNS = ("rate1", "rate2", "rate3", "rate4", "rate5")

# Newest-first orderings; term_id last makes the winner unique.
PURCHASE_ORDER = ("doc_date", "valid_from", "created_at", "term_id")
SELLING_ORDER = ("valid_from", "created_at", "term_id")


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The first row of every key group under a descending multi-column order.

    `row_number() == 1` is planned as a per-partition group limit ahead of the shuffle,
    so map tasks already drop all but their best row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def eligible_purchase_terms(terms: DataFrame) -> DataFrame:
    """Price versions that may set a purchase price: series not starting with an
    excluded prefix (without case, untrimmed); a NULL series is not eligible."""
    return terms.filter(not_starting_with("doc_series", EXCLUDED_PRICE_SERIES_PREFIXES, ignore_case=True))


def net_price() -> "F.Column":
    return cascade_discount("gross_price", RATE_COLUMNS)


def latest_purchase_price(terms: DataFrame) -> DataFrame:
    """(sku, term_id, gross_price, net_price) from each product's newest eligible version."""
    newest = latest_per_key(eligible_purchase_terms(terms), ["sku"], PURCHASE_ORDER)
    return newest.select("sku", "term_id", "gross_price", net_price().alias("net_price"))


def latest_selling_price(terms: DataFrame) -> DataFrame:
    """(sku, term_id, sale_price) from each product's newest version with a positive price."""
    qualifying = terms.filter(F.col("sale_price") > 0)
    newest = latest_per_key(qualifying, ["sku"], SELLING_ORDER)
    return newest.select("sku", "term_id", "sale_price")


def price_version_ties(terms: DataFrame) -> DataFrame:
    """Products whose newest eligible versions tie on (doc_date, valid_from, created_at).

    `rank() == 1` keeps every row sharing the greatest key; a group aggregate then counts
    them and their different net prices.
    """
    w = Window.partitionBy("sku").orderBy(*[F.col(c).desc() for c in PURCHASE_ORDER[:3]])
    top = (
        eligible_purchase_terms(terms)
        .withColumn("_rk", F.rank().over(w))
        .filter(F.col("_rk") == 1)
        .withColumn("net_price", net_price())
    )
    return (
        top.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("tied_rows"), F.countDistinct("net_price").alias("distinct_net_prices"))
        .filter(F.col("tied_rows") >= 2)
    )
