"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler calls. Every job reads the tables under `root`
(`<root>/<table>.parquet`) and returns a DataFrame; jobs that also write tables put
them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import briefing, reports
from daybook.config import (
    ANOMALY_DAYS_BACK, DEFAULT_AS_OF, DEFAULT_END, DEFAULT_PROFILE, DEFAULT_START, MANIFEST,
    SALES_WINDOW_DAYS, KpiSpec, Profile, ReportSpec,
)
from daybook.functions import display
from daybook.functions.columns import conform
from daybook.insights import anomalies, history, metrics, summaries
from daybook.operators import ledger as L
from daybook.operators import merge, pricing
from daybook.operators.balances import StockBalances
from daybook.operators.catalog import product_category as _product_category
from daybook.plans import assortment, baskets, demand, margin, orders, products, sales, stock
from daybook.plans import receipts as receipt_plans
from daybook.session import new_run_dir
from daybook.sources import ingest
from daybook.sources import tables as src
from daybook.sources.tables import Tables
from daybook.streaming import streams


log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------- daily reports


def sales_vs_target(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's till revenue, target, attainment, customers and basket per store."""
    return sales.sales_vs_target(_t(spark, root), as_of)


def inventory_valuation(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Central warehouse stock at the latest net purchase price, by department, with a total."""
    return stock.inventory_valuation(_t(spark, root), as_of)


def days_of_cover(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stock and 30-day sales by category and location role, with days of cover."""
    return stock.days_of_cover(_t(spark, root), as_of)


def revenue_reconciliation(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's till revenue against ledger revenue per store, graded."""
    return sales.revenue_reconciliation(_t(spark, root), as_of)


def order_fulfilment(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Thirty-day warehouse-to-store fulfilment by store, with a total."""
    return orders.order_fulfilment(_t(spark, root), as_of)


def top_products_by_revenue(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's five best sellers by revenue net of returns."""
    return products.top_products_by_revenue(_t(spark, root), as_of)


def top_products_by_quantity(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's five best sellers by quantity sold over the counter."""
    return products.top_products_by_quantity(_t(spark, root), as_of)


def receipts_without_order(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's goods receipts posted without a purchase order."""
    return products.receipts_without_order(_t(spark, root), as_of)


# ---------------------------------------------------------------- backfills


def sales_vs_target_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                             end: dt.date = DEFAULT_END) -> DataFrame:
    """The sales-against-target report for every day of a range."""
    return sales.sales_vs_target_range(_t(spark, root), start, end)


def reconciliation_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                            end: dt.date = DEFAULT_END) -> DataFrame:
    """The till-against-ledger reconciliation for every day of a range."""
    return sales.revenue_reconciliation_range(_t(spark, root), start, end)


def inventory_valuation_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                                 end: dt.date = DEFAULT_END) -> DataFrame:
    """Central warehouse value by department for every day of a range."""
    return stock.inventory_valuation_range(_t(spark, root), start, end)


def days_of_cover_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                           end: dt.date = DEFAULT_END) -> DataFrame:
    """Days of cover by category for every day of a range."""
    out = stock.days_of_cover_range(_t(spark, root), start, end)
    return conform(out, "day date, category string, store_value decimal(18,2), depot_value decimal(18,2), "
                        "sales_30d decimal(18,2), total_cover decimal(18,2)")


def order_fulfilment_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                              end: dt.date = DEFAULT_END) -> DataFrame:
    """Thirty-day fill rate by store for every day of a range."""
    return orders.order_fulfilment_range(_t(spark, root), start, end)


def restated_store_revenue(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                           end: dt.date = DEFAULT_END) -> DataFrame:
    """How far late postings and corrections changed each day's reported store revenue."""
    return sales.restated_store_revenue(_t(spark, root), start, end)


def cancelled_receipt_lines(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                            end: dt.date = DEFAULT_END) -> DataFrame:
    """Receipt lines cancelled by cashiers, per day and store."""
    return baskets.cancelled_receipt_lines(_t(spark, root), start, end)


def store_category_sales_vs_target(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                                   end: dt.date = DEFAULT_END) -> DataFrame:
    """Till and ledger sales against target for every day, store and category."""
    return baskets.store_category_sales_vs_target(_t(spark, root), start, end)


def monthly_gross_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost at the purchase price of the day of sale, and margin by month, store and category."""
    return margin.monthly_gross_margin(_t(spark, root))


def demand_forecast(spark: SparkSession, root: str, last_day: dt.date = DEFAULT_AS_OF - dt.timedelta(days=8)) -> DataFrame:
    """Quantity every store will sell of each product in the week after `last_day`; logs past weeks' errors."""
    made = demand.forecast_demand(_t(spark, root), last_day)
    for r in made.errors.orderBy("origin").collect():  # one row a week
        log.info("Week after %s: squared error %.1f, naive forecast %.1f, over %d series", r.origin, r.squared_error,
                 r.naive_squared_error, r.series)
    return made.forecasts


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the five most often bought on the same receipt."""
    return baskets.products_bought_together(_t(spark, root))


def supplier_receipts_without_order_trend(spark: SparkSession, root: str) -> DataFrame:
    """Goods received without an order per supplier and week."""
    return products.supplier_receipts_without_order_trend(_t(spark, root))


# ---------------------------------------------------------------- ledger and catalogue


def load_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each source table read with its declared schema."""
    return src.load_source_tables(_t(spark, root))


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid version of every ledger line."""
    return _t(spark, root).ledger


def classify_movements(spark: SparkSession, root: str) -> DataFrame:
    """Every current ledger line labelled sale, return, receipt or other, with its sign."""
    return L.classify_movements(_t(spark, root).ledger)


def stock_on_hand(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Balance of every product at every location through as_of."""
    return L.stock_on_hand(_t(spark, root).ledger, as_of)


def stored_stock_balances(spark: SparkSession, root: str, batch_days: int = 180) -> DataFrame:
    """Month-end balances of every product and location, kept up to date batch by batch.

    Stops after the first batch and goes on from there, as a job with a time budget would.
    """
    balances = StockBalances(spark, new_run_dir(spark, "stock_balances"))
    movements = _t(spark, root).movements
    balances.update(movements, batch_days, max_batches=1)
    balances.update(movements, batch_days)
    return balances.month_ends(DEFAULT_START, DEFAULT_END.replace(day=1))


def closing_stock_by_day(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day stock of each product and location on every day it moved."""
    return L.closing_stock_by_day(_t(spark, root).ledger)


def daily_product_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net quantity and revenue per product, store and day over the whole ledger."""
    return L.daily_product_store_sales(_t(spark, root).ledger)


def orphan_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger product codes matching no product, with their lines, quantity and amount."""
    t = _t(spark, root)
    return L.orphan_ledger_lines(t.ledger, t.products)


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows breaking each data rule."""
    t = _t(spark, root)
    return L.ledger_quality_report(t.movements, t.products, t.locations)


def latest_purchase_price(spark: SparkSession, root: str) -> DataFrame:
    """Each product's net purchase price from its newest eligible price version."""
    return pricing.latest_purchase_price(_t(spark, root).purchase_terms)


def latest_selling_price(spark: SparkSession, root: str) -> DataFrame:
    """Each product's selling price from its newest version with a positive price."""
    return pricing.latest_selling_price(_t(spark, root).purchase_terms)


def price_version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Products whose newest eligible price versions tie."""
    return pricing.price_version_ties(_t(spark, root).purchase_terms)


def product_category(spark: SparkSession, root: str) -> DataFrame:
    """Reporting category of every product."""
    t = _t(spark, root)
    return _product_category(t.products, t.departments).select("sku", "category")


def order_line_remaining(spark: SparkSession, root: str) -> DataFrame:
    """Open quantity of every order line."""
    return orders.order_line_remaining(_t(spark, root).transfer_orders)


# ---------------------------------------------------------------- ingestion


def ingest_movements(spark: SparkSession, root: str) -> DataFrame:
    """Curated ledger rows (valid, exact repeats once); rejected rows go to a quarantine table."""
    return ingest.ingest_movements(spark, _t(spark, root).movements, new_run_dir(spark, "ingest_movements"))


def ingest_pos_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Typed till receipts (readable day, once per receipt); unreadable days are quarantined."""
    return ingest.ingest_pos_receipts(spark, _t(spark, root).pos_receipts, new_run_dir(spark, "ingest_pos_receipts"))


def ingest_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Till receipt lines with their receipt's day and store; unmatched lines are quarantined."""
    t = _t(spark, root)
    return ingest.ingest_receipt_lines(spark, t.receipt_lines, t.pos_receipts, new_run_dir(spark, "ingest_receipt_lines"))


# ---------------------------------------------------------------- receipt and assortment analytics


def late_receipt_counts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per store and day, how many arrived late at head office and the worst delay."""
    return receipt_plans.late_receipt_counts(_t(spark, root).receipts)


def basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 basket value per store over all valid receipts."""
    return receipt_plans.basket_value_quantiles(_t(spark, root).receipts)


def store_net_sales_pivot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Thirty-day net sales of each product, one column per store."""
    return assortment.store_net_sales_pivot(
        _t(spark, root).ledger_since(as_of - dt.timedelta(days=SALES_WINDOW_DAYS)), as_of)


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Twenty best-selling products by net quantity over the whole ledger."""
    return assortment.approx_top_sellers(_t(spark, root).ledger)


def approx_distinct_products_sold(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per store and month."""
    return assortment.approx_distinct_products_sold(_t(spark, root).ledger)


# ---------------------------------------------------------------- display helpers


def preview_rows(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest-posted n current ledger lines with their position and the ledger's row count."""
    ledger = _t(spark, root).ledger.select("line_id", "updated_at")
    return display.preview(ledger, [F.col("updated_at").desc(), F.col("line_id").asc()], n)


def clean_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """Receipt number and day text of every raw receipt read as Turkish-formatted numbers."""
    raw = _t(spark, root).pos_receipts
    return raw.select(
        "receipt_id", display.clean_numeric_text("receipt_no").alias("receipt_no_value"),
        display.clean_numeric_text("day").alias("day_value"),
    )


def display_format(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The inventory valuation section as display text (Turkish numbers, dash for missing)."""
    return display.display_table(inventory_valuation(spark, root, as_of))


# ---------------------------------------------------------------- section insights


def _section(spark: SparkSession, root: str, name: str, as_of: dt.date = DEFAULT_AS_OF) -> summaries.Section:
    """A report's section, written once, as its insights read it several times."""
    spec = reports.spec_of(name, MANIFEST)
    path = new_run_dir(spark, "section")
    reports.build_section(_t(spark, root), name, as_of).write.parquet(path)
    return summaries.Section(spec, 1, spark.read.parquet(path),
                             tuple(reports.section_order(name)), reports.key_columns(name))


def configured_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales-against-target metrics from its summary spec: revenue and target totals and attainment."""
    s = _section(spark, root, "sales_vs_target", as_of)
    return metrics.configured_metrics(s.df, s.spec.title, s.spec.summary, list(s.order))


def split_total_rows(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order fulfilment rows with total rows detected from their text cells."""
    return metrics.split_total_rows(order_fulfilment(spark, root, as_of)).select(
        "store", "is_total", "is_total_detected")


def column_totals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Total of each numeric column of the inventory valuation: total row, else detail sum."""
    s = _section(spark, root, "inventory_valuation", as_of)
    return metrics.column_totals(s.df, ["item_count", "quantity", "stock_value"], list(s.order))


# Headline cells picked by (label, column, row) for the KPI query.
KPI_EXAMPLE = (("Toplam Ciro", "revenue", 0), ("Müşteri", "customers", 0), ("Sepet", "avg_basket", 4),
               ("Yok", "revenue", 9))


def kpi_values(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Configured single cells of the sales-against-target section, by column and row."""
    s = _section(spark, root, "sales_vs_target", as_of)
    return metrics.kpi_values(s.df, [KpiSpec(*k) for k in KPI_EXAMPLE], list(s.order))


def auto_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Metrics of the best sellers by revenue, which has no summary spec."""
    return summaries.section_metrics(_section(spark, root, "top_products_by_revenue", as_of))


def top_contributor(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The department with the greatest central warehouse stock value."""
    s = _section(spark, root, "inventory_valuation", as_of)
    return metrics.top_contributor(s.df, "stock_value", [F.col("department").asc_nulls_first()])


def additive_columns(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which columns of the days-of-cover section may be summed."""
    return metrics.additive_column_table(days_of_cover(spark, root, as_of))


def _sections(spark: SparkSession, root: str, as_of: dt.date) -> list[summaries.Section]:
    run = briefing.run_reports(spark, _t(spark, root), as_of, new_run_dir(spark, "sections"))
    return briefing.load_sections(spark, run)


def kpi_cards(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Headline cards of the morning briefing, first twelve in manifest order."""
    return summaries.kpi_cards(spark, _sections(spark, root, as_of))


def _bootstrapped_previous(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Previous metric values from a history backfilled over the week before the reported day."""
    day = as_of - dt.timedelta(days=1)
    hist = briefing.metric_history_range(_t(spark, root), day - dt.timedelta(days=ANOMALY_DAYS_BACK),
                                         day - dt.timedelta(days=1))
    return history.previous_values(hist, day)


def section_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One sentence per report section, with changes against the stored previous values."""
    sections = _sections(spark, root, as_of)
    return summaries.section_summaries(spark, sections, _bootstrapped_previous(spark, root, as_of))


def daily_digest(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The day's digest: the section sentences in manifest order, one a line."""
    return summaries.daily_digest(section_summary(spark, root, as_of))


# ---------------------------------------------------------------- multi-report jobs


def run_reports(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run all enabled reports, write each section, return one status row per report."""
    return briefing.run_reports(spark, _t(spark, root), as_of, new_run_dir(spark, "run_reports")).statuses


def section_export(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write every report section as delimited text and count the rows read back."""
    out = new_run_dir(spark, "section_export")
    run = briefing.run_reports(spark, _t(spark, root), as_of, out + "/sections")
    sections = {name: spark.read.parquet(path) for name, path in run.paths.items()}
    return briefing.section_export(spark, sections, out + "/export")


def metric_history_backfill(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                            end: dt.date = DEFAULT_END) -> DataFrame:
    """Store the spec'd report metrics of every day of a range as the profile's history."""
    path = new_run_dir(spark, "metric_history") + "/history"
    return briefing.metric_history_backfill(spark, _t(spark, root), start, end, path)


def daily_briefing(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The morning job on a new installation: seed the history from the week before, then brief."""
    paths = briefing.BriefingPaths(new_run_dir(spark, "daily_briefing"))
    t = _t(spark, root)
    day = as_of - dt.timedelta(days=1)
    briefing.metric_history_backfill(spark, t, day - dt.timedelta(days=ANOMALY_DAYS_BACK),
                                     day - dt.timedelta(days=1), paths.history)
    return briefing.daily_briefing(spark, t, as_of, paths)


def run_log_append(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the reports of as_of, append the outcome to a run log and read back its newest entries."""
    paths = briefing.BriefingPaths(new_run_dir(spark, "run_log"))
    run = briefing.run_reports(spark, _t(spark, root), as_of, paths.run_dir("sections"))
    record = briefing.run_record("reports", DEFAULT_PROFILE, as_of, run, len(run.paths) + run.failed)
    briefing.append_run_log(spark, paths.run_log, [record])
    return briefing.read_run_log(spark, paths.run_log)


def run_log_stats(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run totals of a run log after one run of the reports, entries newest first."""
    return briefing.run_log_stats(run_log_append(spark, root, as_of))


SAVED_REPORTS = Path(__file__).with_name("saved_reports")


def sql_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
               name: str = "cancelled_receipts") -> DataFrame:
    """A saved SQL report run with the run date as its parameter."""
    text = (SAVED_REPORTS / f"{name}.sql").read_text(encoding="utf-8")
    return briefing.sql_report(spark, _t(spark, root), text, as_of)


def saved_report_functions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open store orders with names and warehouse stock: a saved report that calls the lookup functions."""
    return sql_report(spark, root, as_of, "open_store_orders")


# The morning's briefings: a report switched off, and a saved one that reads a table nobody has.
MORNING_MANIFEST = (*[replace(spec, enabled=spec.name != "top_products_by_quantity") for spec in MANIFEST],
                    ReportSpec("broken", "Bozuk Rapor", 9, sql="SELECT * FROM a_table_that_does_not_exist"))
MORNING_PROFILES = (
    Profile("genel", "Genel"), Profile("depo", "Depo", ("order_fulfilment", "inventory_valuation")),
    Profile("satis", "Satış", ("broken", "sales_vs_target", "top_products_by_quantity")),
    Profile("eski", "Eski", ("top_products_by_quantity",)),
)


def run_all_profiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the reports of all briefing profiles side by side, each one once, with a status row for each."""
    return briefing.run_all_profiles(spark, _t(spark, root), as_of, new_run_dir(spark, "all_profiles"),
                                     MORNING_MANIFEST, MORNING_PROFILES)


def store_revenue_anomalies(spark: SparkSession, root: str, day: dt.date = DEFAULT_END) -> DataFrame:
    """Stores whose till revenue on `day` deviates 20 % or more from their trailing seven-day mean.

    The history is the sales-against-target backfill up to `day`, one series per store.
    """
    title = reports.spec_of("sales_vs_target", MANIFEST).title
    hist = sales.sales_vs_target_range(_t(spark, root), DEFAULT_START, day).select(
        "day", F.lit(title).alias("section"), F.col("store").cast("string").alias("label"),
        F.round("revenue", 2).cast("double").alias("value"),
    )
    current = hist.filter(F.col("day") == F.lit(day)).drop("day")
    return anomalies.detect_anomalies(current, hist, day).select("label", "current", "mean", "pct", "direction")


# ---------------------------------------------------------------- incremental and streaming


def incremental_ledger_merge(spark: SparkSession, root: str, batch_days: int = 90) -> DataFrame:
    """Upsert the ledger into a current-state table batch by batch; stops after two batches
    and resumes from the recorded progress, as a scheduled job with a time budget would."""
    target = new_run_dir(spark, "incremental_ledger_merge")
    movements = _t(spark, root).movements
    merge.incremental_merge(spark, movements, target, batch_days, max_batches=2)
    return merge.incremental_merge(spark, movements, target, batch_days).read()


def stream_ledger_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Keep a current-state ledger table up to date from the ledger read as a stream."""
    out = new_run_dir(spark, "stream_ledger_upserts")
    table = merge.CurrentStateTable(spark, f"{out}/table")
    q = streams.start_ledger_upserts(streams.read_table_stream(spark, root, "movements"), table,
                                     f"{out}/checkpoint")
    q.awaitTermination()
    return table.read()


def stream_pos_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest till receipts as a stream into typed receipts and a quarantine."""
    out = new_run_dir(spark, "stream_pos_receipts")
    raw = streams.read_table_stream(spark, root, "pos_receipts")
    for q in streams.start_receipt_ingest(raw, out, f"{out}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/curated")


def live_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue and customers per store and day from the till receipt stream."""
    out = new_run_dir(spark, "live_store_revenue")
    raw = streams.read_table_stream(spark, root, "pos_receipts")
    streams.start_live_store_revenue(raw, out, f"{out}/checkpoint").awaitTermination()
    return streams.read_live_store_revenue(spark, out)
