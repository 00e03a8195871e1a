"""Warehouse-to-store order fulfilment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import FULFILMENT_EXCLUDED_NAME_PREFIXES, GRAND_TOTAL, ORDER_WINDOW_DAYS
from daybook.functions.columns import conform, money, not_starting_with, safe_ratio
from daybook.operators.calendar import day_spine, fill_forward_days
from daybook.sources.tables import Tables

FULFILMENT_COLUMNS = (
    "store string, is_total boolean, ordered decimal(18,2), delivered decimal(18,2), "
    "remaining decimal(18,2), fill_pct decimal(18,2)"
)


def remaining_quantity(ordered: Column, delivered: Column, closed: Column) -> Column:
    """Open quantity of an order line: 0 when closed, else the shortfall floored at 0."""
    short = F.greatest(ordered - F.coalesce(delivered, F.lit(0)), F.lit(0))
    return F.when(closed == F.lit(True), F.lit(0)).otherwise(short)


def order_line_remaining(orders: DataFrame) -> DataFrame:
    """Open quantity and over-delivery flag of every order line."""
    return orders.select(
        "order_line_id",
        remaining_quantity(F.col("ordered"), F.col("delivered"), F.col("closed")).cast("decimal(18,2)").alias(
            "remaining"),
        F.coalesce(F.col("delivered") > F.col("ordered"), F.lit(False)).alias("over_delivered"),
    )


def _fulfilment_lines(t: Tables) -> DataFrame:
    """Order lines of listed products with the receiving location's name.

    Lines whose product is missing, unnamed or excluded by name are dropped. Locations
    is a fixed, small table and is broadcast.
    """
    products = t.products.filter(
        not_starting_with("name", FULFILMENT_EXCLUDED_NAME_PREFIXES, ignore_case=True)
    ).select("sku")
    names = F.broadcast(t.locations.select(F.col("location").alias("to_location"), F.col("name").alias("store")))
    lines = t.transfer_orders.join(products, "sku", "left_semi").join(names, "to_location", "left")
    return lines.select(
        "day", "store", "ordered", "delivered",
        remaining_quantity(F.col("ordered"), F.col("delivered"), F.col("closed")).alias("remaining"),
    )


def _measures(ordered: Column, delivered: Column, remaining: Column) -> list[Column]:
    return [
        money(ordered).alias("ordered"),
        money(delivered).alias("delivered"),
        money(remaining).alias("remaining"),
        money(safe_ratio(delivered, ordered, 100)).alias("fill_pct"),
    ]


def order_fulfilment_range(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Thirty-day fulfilment by store for every reporting day r (as_of = r + 1).

    The window of r is order days r-29 .. r, so a line of day m is added on m and taken
    out on m+30. Counts of lines and of known deliveries travel with the sums, so a
    store shows only while it has lines, and a sum over only unknown deliveries stays
    NULL as in the daily report.
    """
    lines = _fulfilment_lines(t).filter(
        (F.col("day") <= F.lit(end)) & (F.col("day") > F.lit(start - dt.timedelta(days=ORDER_WINDOW_DAYS))))

    def event(sign: int, shift: int) -> Column:
        s = F.lit(sign)
        return F.struct(
            F.greatest(F.date_add("day", shift), F.lit(start)).alias("rday"),
            (s * F.col("ordered")).alias("o"),
            (s * F.coalesce(F.col("delivered"), F.lit(0))).alias("d"),
            (s * F.col("remaining")).alias("r"),
            s.alias("n"),
            (s * F.col("delivered").isNotNull().cast("int")).alias("nd"),
        )

    # Both events of a line come from one scan; those after the range add nothing.
    flows = lines.select("store", F.inline(F.array(event(1, 0), event(-1, ORDER_WINDOW_DAYS))))
    flows = flows.filter(F.col("rday") <= F.lit(end))
    per_store = flows.groupBy("store", "rday").agg(*[F.sum(c).alias(c) for c in ("o", "d", "r", "n", "nd")])
    w = Window.partitionBy("store").orderBy("rday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_store.select("store", "rday", *[F.sum(c).over(w).alias(c) for c in ("o", "d", "r", "n", "nd")])
    daily = fill_forward_days(state, ["store"], "rday", end).withColumnRenamed("rday", "day")
    daily = daily.filter((F.col("day") <= F.lit(end)) & (F.col("n") > 0))

    # One rollup pass gives the store rows and each day's total. Every reporting day gets
    # a spine row with NULL measures, so a day without lines still has a total row (with
    # NULL measures) while the sums of days with lines are unchanged; a spine row that
    # lands in a store group adds nothing either, and a group of spine rows alone has no
    # line count and is dropped.
    measures = ("o", "d", "r", "n", "nd")
    spine = day_spine(t.spark, start, end).select(
        "day", F.lit(None).cast("string").alias("store"),
        *[F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in measures],
    )
    rolled = (
        daily.select("day", "store", *measures).unionByName(spine)
        .rollup("day", "store")
        .agg(F.grouping_id().alias("_g"), *[F.sum(c).alias(c) for c in measures])
        .filter(F.col("day").isNotNull() & (F.col("_g") < 3))
    )
    is_total = F.col("_g") == 1
    out = rolled.filter(is_total | (F.col("n") > 0)).select(
        "day", F.when(is_total, F.lit(GRAND_TOTAL)).otherwise(F.col("store")).alias("store"),
        is_total.alias("is_total"),
        *_measures(F.col("o"), F.when(F.coalesce(F.col("nd"), F.lit(0)) > 0, F.col("d")), F.col("r")),
    )
    return conform(out, "day date, " + FULFILMENT_COLUMNS)


def order_fulfilment(t: Tables, as_of: dt.date) -> DataFrame:
    """Ordered, delivered, open quantity and fill rate of the last 30 days by store; total last."""
    d = as_of - dt.timedelta(days=1)
    out = conform(order_fulfilment_range(t, d, d), FULFILMENT_COLUMNS)
    return out.orderBy("is_total", F.col("store").asc_nulls_first())
