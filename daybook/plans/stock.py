"""Stock reports: warehouse inventory value and days of stock cover.

Both are written for a range of reporting days r, each reporting on as_of = r + 1. A
ledger line on day m changes the balance of every report with as_of >= m, that is of
every r >= m - 1. So instead of recomputing balances per day, the ledger is reduced to
per-(product, day) changes, the changes are summed per group and change day, and a
running sum over days turns them into the state of each reporting day. Everything
before `start` is folded into `start`. The daily report is the range of one day.

With stored month-end balances at hand, the ledger is read from the month of `start` on
(30 days back for sales), and the balances stand for all stock changes before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.config import (
    CENTRAL_WAREHOUSE, COVER_CATEGORY_ORDER, GRAND_TOTAL, RETURN_WAREHOUSES, SALES_WINDOW_DAYS, STORES,
)
from daybook.functions.columns import business_rank, conform, money
from daybook.operators.calendar import fill_forward_days
from daybook.operators.catalog import product_category
from daybook.operators.ledger import stock_movements, with_class
from daybook.operators.pricing import latest_purchase_price, latest_selling_price
from daybook.sources.tables import Tables

INVENTORY_COLUMNS = (
    "department string, is_total boolean, item_count bigint, quantity decimal(18,2), "
    "stock_value decimal(18,2)"
)
COVER_COLUMNS = (
    "category string, store_qty decimal(18,2), depot_qty decimal(18,2), return_qty decimal(18,2), "
    "store_value decimal(18,2), depot_value decimal(18,2), return_value decimal(18,2), "
    "sales_30d decimal(18,2), daily_sales decimal(18,2), store_cover decimal(18,2), "
    "depot_cover decimal(18,2), total_cover decimal(18,2)"
)


def _report_day(event_day: Column, start: dt.date) -> Column:
    """The first reporting day an event counts for, with earlier days folded into start."""
    return F.greatest(event_day, F.lit(start))


def _running(keys: list[str], order: str = "rday") -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def first_ledger_day(start: dt.date) -> dt.date:
    """From which day on reports of `start` need the ledger if they have stored balances."""
    return min(start.replace(day=1), start - dt.timedelta(days=SALES_WINDOW_DAYS))


def _balance_changes(t: Tables, locations: Column, start: dt.date, end: dt.date) -> DataFrame:
    """Stock changes (sku, location, rday, qty) that reach reporting days start..end."""
    month = start.replace(day=1)
    ledger = t.ledger if t.balances is None else t.ledger_since(month).filter(F.col("day") >= F.lit(month))
    sm = stock_movements(ledger.filter(F.col("day") <= F.lit(end + dt.timedelta(days=1))))
    sm = sm.withColumn("rday", _report_day(F.date_sub("day", 1), start)).select("sku", "location", "rday", "qty")
    if t.balances is not None:
        sm = sm.unionByName(t.balances.before(month).select(
            "sku", "location", F.lit(start).alias("rday"), F.col("quantity").alias("qty")))
    return sm.filter(locations)


def sales_and_returns_flagged(ledger: DataFrame) -> DataFrame:
    """Ledger lines with `sign` and a flag for sale and return lines (other lines kept)."""
    return with_class(ledger).withColumn("_sale_or_return", F.col("movement_class").isin("sale", "return"))


# ---------------------------------------------------------------- inventory valuation


def inventory_valuation_range(t: Tables, start: dt.date, end: dt.date,
                              location: int = CENTRAL_WAREHOUSE) -> DataFrame:
    """Stock at `location` valued at the latest net purchase price, by department, per day.

    A product counts on a day when it is active and its balance is not zero. Per
    product, a running sum over its change days gives the balance and so whether the
    product enters or leaves the count; every other measure is linear in the balance,
    so departments just add up changes.
    """
    changes = (
        _balance_changes(t, F.col("location") == location, start, end)
        .groupBy("sku", "rday").agg(F.sum("qty").alias("dq"))
    )
    bal = F.sum("dq").over(_running(["sku"]))
    changes = changes.withColumn("bal", bal).withColumn(
        "dc", (F.col("bal") != 0).cast("int") - ((F.col("bal") - F.col("dq")) != 0).cast("int")
    )
    active = t.products.filter(F.col("inactive") == F.lit(False)).select("sku", "department")
    names = F.broadcast(t.departments.select(F.col("code").alias("department"), F.col("name").alias("dept_name")))
    active = active.join(names, "department", "left").select("sku", "dept_name")
    price = latest_purchase_price(t.purchase_terms).select("sku", "net_price")
    x = changes.join(active, "sku").join(price, "sku", "left")
    p = F.coalesce(F.col("net_price"), F.lit(0))
    per_dept = x.groupBy("dept_name", "rday").agg(
        F.sum("dc").alias("dc"), F.sum("dq").alias("dq"), F.sum(F.col("dq") * p).alias("dv"),
    )
    w = _running(["dept_name"])
    state = per_dept.select(
        "dept_name", "rday",
        F.sum("dc").over(w).alias("item_count"),
        F.sum("dq").over(w).alias("quantity"),
        F.sum("dv").over(w).alias("stock_value"),
    )
    daily = fill_forward_days(state, ["dept_name"], "rday", end).withColumnRenamed("rday", "day")
    daily = daily.filter(F.col("day") <= F.lit(end)).filter(F.col("item_count") > 0)
    # One rollup pass gives the department rows (unique per day already) and each day's
    # total, so the per-department plan is computed once; a NULL department name stays
    # its own group, told apart from the total by grouping_id.
    rolled = daily.rollup("day", "dept_name").agg(
        F.grouping_id().alias("_g"),
        F.sum("item_count").alias("item_count"), F.sum("quantity").alias("quantity"),
        F.sum("stock_value").alias("stock_value"),
    ).filter(F.col("day").isNotNull() & (F.col("_g") < 3))
    is_total = F.col("_g") == 1
    out = rolled.select(
        "day", F.when(is_total, F.lit(GRAND_TOTAL)).otherwise(F.col("dept_name")).alias("department"),
        is_total.alias("is_total"),
        "item_count", money("quantity").alias("quantity"), money("stock_value").alias("stock_value"),
    )
    return conform(out, "day date, " + INVENTORY_COLUMNS)


def inventory_valuation(t: Tables, as_of: dt.date, location: int = CENTRAL_WAREHOUSE) -> DataFrame:
    """Warehouse stock value by department with a grand total: value descending, total last."""
    d = as_of - dt.timedelta(days=1)
    out = conform(inventory_valuation_range(t, d, d, location), INVENTORY_COLUMNS)
    return out.orderBy("is_total", F.col("stock_value").desc(), F.col("department").asc_nulls_first())


# ---------------------------------------------------------------- days of cover

_ROLE_OF = (
    ("store", STORES),
    ("depot", (CENTRAL_WAREHOUSE,)),
    ("return", RETURN_WAREHOUSES),
)


def _cover_flows(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Per ledger line, its stock and sales-window events (sku, rday, q_<role>..., s).

    One pass over the current ledger: each line yields up to four events, the stock it
    adds at its inbound location, the stock it removes at its outbound location, and,
    for store sales and returns, the signed amount entering the 30-day windows on
    day-1 and leaving them on day+30. A single scan and a single version-merge shuffle
    feed all of them.
    """
    all_locs = [loc for _, locs in _ROLE_OF for loc in locs]
    zero = F.lit(0).cast("decimal(18,2)")
    d = F.col("direction")
    enter_day = _report_day(F.date_sub("day", 1), start)
    month = start.replace(day=1)
    # Stock changes of earlier days are in the stored balances, if there are any.
    counts = F.lit(True) if t.balances is None else F.col("day") >= F.lit(month)
    ledger = t.ledger if t.balances is None else t.ledger_since(first_ledger_day(start))

    def by_role(location: Column, qty: Column) -> list[Column]:
        return [F.when(location.isin(*locs), qty).otherwise(zero).alias(f"q_{role}") for role, locs in _ROLE_OF]

    def stock_event(location: Column, qty: Column) -> Column:
        keep = location.isNotNull() & location.isin(*all_locs) & counts
        return F.when(keep, F.struct(enter_day.alias("rday"), *by_role(location, qty), zero.alias("s")))

    def sales_event(rday: Column, amount: Column, keep: Column) -> Column:
        roles = [zero.alias(f"q_{role}") for role, _ in _ROLE_OF]
        return F.when(keep, F.struct(rday.alias("rday"), *roles, amount.alias("s")))

    lines = sales_and_returns_flagged(ledger.filter(F.col("day") <= F.lit(end + dt.timedelta(days=1))))
    is_store_sale = F.col("_sale_or_return") & F.col("out_location").isin(*STORES)
    signed = (F.col("sign") * F.col("amount")).cast("decimal(18,2)")
    leave_day = F.date_add("day", SALES_WINDOW_DAYS)
    events = F.array(
        stock_event(F.when(d.isin(0, 2), F.col("in_location")), F.col("quantity")),
        stock_event(F.when(d.isin(1, 2), F.col("out_location")), -F.col("quantity")),
        sales_event(enter_day, signed, is_store_sale),
        sales_event(_report_day(leave_day, start), -signed, is_store_sale & (leave_day <= F.lit(end))),
    )
    flows = (
        lines.select("sku", F.explode(events).alias("e"))
        .filter(F.col("e").isNotNull())
        .select("sku", "e.*")
    )
    if t.balances is None:
        return flows
    held = t.balances.before(month).filter(F.col("location").isin(*all_locs))
    return flows.unionByName(held.select(
        "sku", F.lit(start).alias("rday"), *by_role(F.col("location"), F.col("quantity")), zero.alias("s")))


def days_of_cover_range(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Stock, 30-day sales and cover by category for every reporting day, with a total.

    Stock quantities and values per location role, and the sales window, are all sums
    of per-product changes: a sale on day m enters the windows of reports m-1 .. m+29,
    so it is added on m-1 and taken out again on m+30.
    """
    flows = _cover_flows(t, start, end)
    zero = F.lit(0).cast("decimal(18,2)")
    per_sku = flows.groupBy("sku", "rday").agg(
        *[F.sum(f"q_{r}").alias(f"q_{r}") for r, _ in _ROLE_OF], F.sum("s").alias("s"),
    )
    cats = product_category(t.products, t.departments).select("sku", "category")
    price = latest_selling_price(t.purchase_terms).select("sku", "sale_price")
    x = per_sku.join(cats, "sku").join(price, "sku", "left")
    p = F.coalesce(F.col("sale_price"), F.lit(0))
    per_cat = x.groupBy("category", "rday").agg(
        *[F.sum(f"q_{r}").alias(f"q_{r}") for r, _ in _ROLE_OF],
        *[F.sum(F.col(f"q_{r}") * p).alias(f"v_{r}") for r, _ in _ROLE_OF],
        F.sum("s").alias("s"),
    )
    # Every category that has products is shown from the first day, even before it moves.
    measures = [f"q_{r}" for r, _ in _ROLE_OF] + [f"v_{r}" for r, _ in _ROLE_OF] + ["s"]
    present = cats.select("category").distinct().select(
        "category", F.lit(start).alias("rday"), *[zero.alias(m) for m in measures])
    per_cat = per_cat.unionByName(present)
    w = _running(["category"])
    state = per_cat.groupBy("category", "rday").agg(*[F.sum(m).alias(m) for m in measures])
    state = state.select("category", "rday", *[F.sum(m).over(w).alias(m) for m in measures])
    daily = fill_forward_days(state, ["category"], "rday", end).withColumnRenamed("rday", "day")
    daily = daily.filter(F.col("day") <= F.lit(end))
    # One rollup pass gives the category rows and each day's total (hidden categories
    # included), so the per-category plan is computed once.
    rolled = daily.rollup("day", "category").agg(
        F.grouping_id().alias("_g"), *[F.sum(m).alias(m) for m in measures]
    ).filter(F.col("day").isNotNull() & (F.col("_g") < 3))
    shown = rolled.filter((F.col("_g") == 1) | F.col("category").isin(*COVER_CATEGORY_ORDER)).withColumn(
        "category", F.when(F.col("_g") == 1, F.lit(GRAND_TOTAL)).otherwise(F.col("category")))
    s = F.col("s")

    def cover(value: Column) -> Column:
        return F.when(s <= 0, F.lit(0)).otherwise(money(value * F.lit(SALES_WINDOW_DAYS) / s))

    out = shown.select(
        "day", "category",
        money("q_store").alias("store_qty"), money("q_depot").alias("depot_qty"),
        money("q_return").alias("return_qty"),
        money("v_store").alias("store_value"), money("v_depot").alias("depot_value"),
        money("v_return").alias("return_value"),
        money(s).alias("sales_30d"),
        money(s / F.lit(SALES_WINDOW_DAYS)).alias("daily_sales"),
        cover(F.col("v_store")).alias("store_cover"),
        cover(F.col("v_depot")).alias("depot_cover"),
        cover(F.col("v_store") + F.col("v_depot")).alias("total_cover"),
    )
    return conform(out, "day date, " + COVER_COLUMNS)


def days_of_cover(t: Tables, as_of: dt.date) -> DataFrame:
    """Days of stock cover by category and location role, listed categories then the total."""
    d = as_of - dt.timedelta(days=1)
    out = conform(days_of_cover_range(t, d, d), COVER_COLUMNS)
    return out.orderBy(business_rank("category", COVER_CATEGORY_ORDER + (GRAND_TOTAL,)))
