"""Multi-report jobs: run the manifest, export sections, build and store the metric history.

`run_reports` computes each enabled report of a profile and writes it as its own table;
a report that fails becomes a status row and the others still run. `daily_briefing`
is the whole morning job on top of it: metrics, cards, anomalies against the stored
history, one sentence per section and the digest, and only then today's metrics are
stored. Everything that reaches the driver is bounded by the manifest (one status row
per report) or by fixed limits (cards, anomalies).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, FloatType

from daybook.config import DEFAULT_PROFILE, MANIFEST, RUN_LOG_KEEP, Profile, ReportSpec
from daybook.insights import anomalies as A
from daybook.insights import history as H
from daybook.insights.metrics import configured_metrics
from daybook.insights.summaries import Section, all_metrics, daily_digest, kpi_cards, section_summaries
from daybook.operators.balances import StockBalances, write_opening_stock
from daybook.operators.ledger import stock_movements
from daybook.plans import orders, sales, stock
from daybook.reports import REPORTS, build_section, key_columns, section_order, selected_reports, spec_of
from daybook.session import new_run_dir
from daybook.sources.tables import Tables

# Reports that run side by side.
REPORTS_AT_ONCE = 4
# Reports that add up stock changes from the ledger's beginning on.
STOCK_REPORTS = ("inventory_valuation", "days_of_cover")
STATUS_COLUMNS = "position int, report string, success boolean, row_count bigint, error string"
RUN_LOG_COLUMNS = (
    "run_id string, finished_at timestamp, profile string, as_of date, reports int, "
    "succeeded int, failed int, success boolean, error string"
)
BRIEFING_COLUMNS = "kind string, position int, section string, label string, value double, text string"


# Quotes are doubled inside quoted cells, and white space at the ends of a text is kept.
EXPORT_FORMAT = {
    "header": True, "nullValue": "", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ReportRun:
    """The outcome of one `run_reports` call: status rows and where sections were written."""

    statuses: DataFrame
    paths: dict[str, str]
    failed: int


def run_reports(spark: SparkSession, t: Tables, as_of: dt.date, out_dir: str,
                manifest: Sequence[ReportSpec] = MANIFEST, profile: Profile = Profile()) -> ReportRun:
    """Compute and write every selected report under `out_dir/<name>`; never stop on a failure.

    The error is caught around the write, which is the action that runs the plan, so a
    failure at execution time is recorded just like one while building the plan. The
    row count comes back from the written files' footers.
    """
    chosen = selected_reports(manifest, profile)
    outcomes = _build_sections(spark, t, as_of, out_dir, chosen)
    rows = [(pos, spec.name, *outcomes[spec.name].status) for pos, spec in enumerate(chosen, start=1)]
    paths = {spec.name: outcomes[spec.name].path for spec in chosen if outcomes[spec.name].error is None}
    return ReportRun(spark.createDataFrame(rows, STATUS_COLUMNS), paths, len(chosen) - len(paths))


@dataclass(frozen=True)
class _Outcome:
    """Where a report's section was written and how many rows it has, or why it failed."""

    path: str
    rows: int = 0
    error: str | None = None

    @property
    def status(self) -> tuple[bool, int, str | None]:
        return self.error is None, self.rows, self.error


def _build_sections(spark: SparkSession, t: Tables, as_of: dt.date, out_dir: str, specs: Sequence[ReportSpec]
                    ) -> dict[str, _Outcome]:
    """Write each report under `out_dir/<name>`, several at a time.

    A single report rarely keeps a cluster busy to its end, so the next ones fill the gaps.
    They share the ledger's last weeks and, for all stock changes before, one balance.
    """
    out_dir = out_dir.rstrip("/")
    day = as_of - dt.timedelta(days=1)
    start = stock.first_ledger_day(day)
    t = copy(t)  # what is shared below serves this run's day only
    try:
        if t.balances is None and any(spec.sql is not None for spec in specs):
            start = None  # saved reports may ask for any day
        elif t.balances is None and any(spec.name in STOCK_REPORTS for spec in specs):
            t.use_balances(write_opening_stock(t.movements, day.replace(day=1), f"{out_dir}/_opening_stock"))
        share_current_ledger(spark, t, f"{out_dir}/_current_ledger", start)
    except Exception:  # reports that need the ledger then fail by themselves, the others still run
        pass

    def build(spec: ReportSpec) -> _Outcome:
        path = f"{out_dir}/{spec.name}"
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", spec.name)
        try:
            section = build_section(t, spec.name, as_of) if spec.sql is None else sql_report(spark, t, spec.sql, as_of)
            section.write.mode("overwrite").parquet(path)
            return _Outcome(path, spark.read.parquet(path).count())
        except Exception as e:  # a broken report must not stop the briefing
            return _Outcome(path, error=f"{type(e).__name__}: {e}")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        running = {spec.name: pool.submit(inheritable_thread_target(spark)(build), spec) for spec in specs}
        return {name: task.result() for name, task in running.items()}


def run_all_profiles(spark: SparkSession, t: Tables, as_of: dt.date, out_dir: str, manifest: Sequence[ReportSpec],
                     profiles: Sequence[Profile]) -> DataFrame:
    """Run the reports of all profiles, each one once; one status row for each profile and report.

    A profile without any enabled report gets a single failed row at position 0.
    """
    chosen: dict[str, list[ReportSpec]] = {}
    empty = []
    for profile in profiles:
        try:
            chosen[profile.id] = selected_reports(manifest, profile)
        except ValueError as e:
            empty.append((profile.id, 0, None, False, 0, str(e)))
    wanted = {spec.name for specs in chosen.values() for spec in specs}
    outcomes = _build_sections(spark, t, as_of, out_dir, [spec for spec in manifest if spec.name in wanted])
    rows = [(profile, pos, spec.name, *outcomes[spec.name].status)
            for profile, specs in chosen.items() for pos, spec in enumerate(specs, start=1)]
    return spark.createDataFrame(rows + empty, f"profile string, {STATUS_COLUMNS}")


def share_current_ledger(spark: SparkSession, t: Tables, path: str, start: dt.date | None = None) -> None:
    """Write the current ledger once and let every report of the run read it.

    Six of the eight reports start from the current ledger, whose version merge is a
    full shuffle of the ledger extract. Writing it once to the run's folder replaces
    six such shuffles with one, and also cuts the lineage: a lost executor costs a
    re-read of this table, not a recomputation from the extract. With `start`, only lines
    from that day on are written.
    """
    ledger = t.ledger if start is None else t.ledger_since(start).filter(F.col("day") >= F.lit(start))
    ledger.write.mode("overwrite").parquet(path)
    t.use_ledger(spark.read.parquet(path), start)


def load_sections(spark: SparkSession, run: ReportRun, manifest: Sequence[ReportSpec] = MANIFEST) -> list[Section]:
    """The written sections of a run, in manifest order, with their display order."""
    out = []
    for pos, (name, path) in enumerate(run.paths.items(), start=1):
        out.append(Section(spec_of(name, manifest), pos, spark.read.parquet(path), tuple(section_order(name)),
                           key_columns(name)))
    return out


# ---------------------------------------------------------------- export


def export_cell(c: str, data_type) -> F.Column:
    """Flat-file text of a cell: decimals at two places with '.', booleans as words."""
    if isinstance(data_type, (DecimalType, DoubleType, FloatType)):
        return F.round(F.col(c), 2).cast("decimal(38,2)").cast("string")
    if isinstance(data_type, BooleanType):
        return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))
    return F.col(c).cast("string")


def export_section(df: DataFrame, path: str) -> None:
    """Write one section as delimited text with a header; NULL becomes empty text.

    Texts stay as they are, white space, quotes and line breaks included. A section of one
    column has every cell quoted, as a NULL row would otherwise be a blank line.
    """
    flat = df.select(*[export_cell(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    flat.write.mode("overwrite").options(**EXPORT_FORMAT, quoteAll=len(df.columns) == 1).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported section with all its columns as text."""
    return spark.read.options(**EXPORT_FORMAT, multiLine=True).csv(path)


def section_export(spark: SparkSession, sections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each section to `out_dir/<report>` and count the data rows read back."""
    parts = []
    for name, df in sections.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        export_section(df, path)
        back = read_export(spark, path)
        parts.append(back.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("report"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- metric history


def metric_history_range(t: Tables, start: dt.date, end: dt.date,
                         manifest: Sequence[ReportSpec] = MANIFEST) -> DataFrame:
    """(day, section, label, value) of the spec'd reports for every reported day of a range.

    Each report is computed once for the whole range (the day-range plans), and its
    metrics come from one aggregate grouped by day, so the cost grows with the data,
    not with the number of days times the data. Each range section (days x groups
    rows) is written once to a fresh folder under the shared root and read back,
    because its total rows and detail rows are read by two branches of the metric plan;
    the written table also cuts the lineage. The current ledger, which two of the
    reports start from, is written once for all of them.
    """
    staging = new_run_dir(t.spark, "metric_sections")
    share_current_ledger(t.spark, t, f"{staging}/_current_ledger")
    ranges = {
        "sales_vs_target": lambda: sales.sales_vs_target_range(t, start, end),
        "inventory_valuation": lambda: stock.inventory_valuation_range(t, start, end),
        "days_of_cover": lambda: stock.days_of_cover_range(t, start, end),
        "order_fulfilment": lambda: orders.order_fulfilment_range(t, start, end),
    }
    specs = {name: spec_of(name, manifest) for name in ranges}
    specs = {name: spec for name, spec in specs.items() if not spec.summary.is_empty()}
    write = inheritable_thread_target(t.spark)(lambda name: ranges[name]().write.parquet(f"{staging}/{name}"))
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        list(pool.map(write, specs))
    out = None
    for name, spec in specs.items():
        section = t.spark.read.parquet(f"{staging}/{name}")
        m = configured_metrics(section, name, spec.summary, section_order(name), by=("day",))
        out = m if out is None else out.unionByName(m)
    return out


def metric_history_backfill(spark: SparkSession, t: Tables, start: dt.date, end: dt.date, history_path: str,
                            profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Store the metric history of start .. end for a profile and return it as stored."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    H.write_history(spark, history_path, metric_history_range(t, start, end), profile, days)
    return H.days_before(H.read_history(spark, history_path, profile), end + dt.timedelta(days=1),
                         (end - start).days + 1)


# ---------------------------------------------------------------- run log


def append_run_log(spark: SparkSession, log_path: str, records: Sequence[tuple]) -> None:
    """Append run outcome records (RUN_LOG_COLUMNS order) to the run log."""
    spark.createDataFrame(list(records), RUN_LOG_COLUMNS).coalesce(1).write.mode("append").parquet(log_path)


def read_run_log(spark: SparkSession, log_path: str, keep: int = RUN_LOG_KEEP) -> DataFrame:
    """The newest `keep` entries of the run log, newest first; older entries are not shown."""
    log = spark.read.parquet(log_path)
    return log.orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).limit(keep)


def run_log_stats(log: DataFrame) -> DataFrame:
    """Entries newest first, each with the log's total, succeeded and failed run counts."""
    totals = log.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("success")).alias("succeeded_runs"),
        F.count_if(~F.col("success")).alias("failed_runs"),
    )
    return (
        log.select("run_id", "finished_at", "profile", "as_of", "success", "error")
        .withColumn("total_runs", totals.select("total_runs").scalar())
        .withColumn("succeeded_runs", totals.select("succeeded_runs").scalar())
        .withColumn("failed_runs", totals.select("failed_runs").scalar())
        .orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
    )


def run_record(run_id: str, profile: str, as_of: dt.date, run: ReportRun, reports: int) -> tuple:
    first_error = None
    for r in run.statuses.filter(~F.col("success")).orderBy("position").limit(1).collect():
        first_error = f"{r['report']}: {r['error']}"
    ok = reports - run.failed
    return (run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), profile, as_of, reports, ok,
            run.failed, run.failed == 0, first_error)


# ---------------------------------------------------------------- the morning job


@dataclass(frozen=True)
class BriefingPaths:
    """Folders of a briefing installation: history, run log and per-run outputs."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root.rstrip('/')}/history"

    @property
    def balances(self) -> str:
        return f"{self.root.rstrip('/')}/balances"

    @property
    def run_log(self) -> str:
        return f"{self.root.rstrip('/')}/run_log"

    def run_dir(self, run_id: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{run_id}"


def daily_briefing(spark: SparkSession, t: Tables, as_of: dt.date, paths: BriefingPaths,
                   manifest: Sequence[ReportSpec] = MANIFEST, profile: Profile = Profile(),
                   insights: bool = True, save_history: bool = True) -> DataFrame:
    """Run the reports of `as_of`, derive the briefing and store the reported day's metrics.

    The reported day is as_of - 1. Anomalies and changes compare today's metrics with
    the history stored *before* this run; today's metrics are written last, replacing
    an earlier run of the same day for this profile only. The stored stock balances are first
    corrected for what was posted since the last run, so the stock reports read the ledger's
    last weeks only; without them they'd add up all of it. Returns the briefing as rows
    of kind 'status', 'card', 'metric', 'anomaly', 'summary' and 'digest'; the run's
    outcome is appended to the run log.
    """
    run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    day = as_of - dt.timedelta(days=1)
    balances = StockBalances(spark, paths.balances)
    try:
        balances.update(t.movements)
        t.use_balances(balances)
    except Exception:  # the stock reports then use the ledger alone
        pass
    run = run_reports(spark, t, as_of, paths.run_dir(run_id) + "/sections", manifest, profile)
    sections = load_sections(spark, run, manifest)
    status_rows = run.statuses.select(
        F.lit("status").alias("kind"), "position", F.col("report").alias("section"),
        F.lit(None).cast("string").alias("label"), F.col("row_count").cast("double").alias("value"),
        F.coalesce(F.col("error"), F.lit("ok")).alias("text"),
    )
    parts = [status_rows]
    if insights and sections:
        metrics = all_metrics(spark, sections).persist()
        history = H.read_history(spark, paths.history, profile.id)
        anomalies = A.detect_anomalies(metrics, history, day)
        previous = H.previous_values(history, day)
        summaries = section_summaries(spark, sections, previous)
        parts += [
            kpi_cards(spark, sections).select(
                F.lit("card").alias("kind"), "position", "section", "label",
                F.lit(None).cast("double").alias("value"), F.col("value").alias("text")),
            metrics.select(F.lit("metric").alias("kind"), F.lit(None).cast("int").alias("position"),
                           "section", "label", "value", F.lit(None).cast("string").alias("text")),
            A.top_anomalies(anomalies).select(
                F.lit("anomaly").alias("kind"), F.col("rank").alias("position"), "section", "label",
                F.col("pct").alias("value"), F.col("message").alias("text")),
            summaries.select(F.lit("summary").alias("kind"), "position", "section",
                             F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("value"),
                             F.col("sentence").alias("text")),
            daily_digest(summaries).select(
                F.lit("digest").alias("kind"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("section"),
                F.lit(None).cast("string").alias("label"), F.col("sections").cast("double").alias("value"),
                F.col("digest").alias("text")),
        ]
        # The briefing is materialised before the history changes, so it reflects the
        # history as it was when the run started.
        briefing_path = paths.run_dir(run_id) + "/briefing"
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("overwrite").parquet(briefing_path)
        if save_history:
            H.write_history(spark, paths.history, metrics.select(F.lit(day).alias("day"), "section", "label", "value"),
                            profile.id, [day])
        metrics.unpersist()
        result = spark.read.parquet(briefing_path)
    else:
        result = status_rows
    append_run_log(spark, paths.run_log, [run_record(run_id, profile.id, as_of, run, len(run.paths) + run.failed)])
    return result


# ---------------------------------------------------------------- saved SQL reports


def register_views(t: Tables) -> None:
    """Register every source table, and the current ledger as `ledger`, as temporary views."""
    from daybook.schemas import SOURCE_TABLES

    for name in SOURCE_TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    t.ledger.createOrReplaceTempView("ledger")


# Functions that saved reports can call: parameters and type, and what they return. Names are
# found for exact codes only. `stock_held` is the balance through a day, 0 without one; call it
# with one date for all rows, as each different date is another sum over the ledger.
REPORT_FUNCTIONS = {
    "product_name(code STRING) RETURNS STRING": "(SELECT max(name) FROM products WHERE sku = code)",
    "location_name(number INT) RETURNS STRING": "(SELECT max(name) FROM locations WHERE location = number)",
    "remaining_quantity(ordered DECIMAL(18,2), delivered DECIMAL(18,2), closed BOOLEAN) RETURNS DECIMAL(18,2)":
        "CASE WHEN closed THEN 0 ELSE greatest(ordered - coalesce(delivered, 0), 0) END",
    "stock_held(code STRING, place INT, through DATE) RETURNS DECIMAL(18,2)":
        "coalesce((SELECT CAST(sum(qty) AS DECIMAL(18,2)) FROM stock_movements "
        "WHERE sku = code AND location = place AND day <= through), 0)",
}


def register_functions(t: Tables) -> None:
    """Offer `REPORT_FUNCTIONS` to SQL; Spark turns their lookups into joins."""
    stock_movements(t.ledger).createOrReplaceTempView("stock_movements")
    for signature, body in REPORT_FUNCTIONS.items():
        t.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def sql_report(spark: SparkSession, t: Tables, text: str, as_of: dt.date) -> DataFrame:
    """Run a saved Spark SQL report over the source views with `:as_of` bound to the run date.

    Reports can call the functions in `REPORT_FUNCTIONS`.
    """
    register_views(t)
    register_functions(t)
    return spark.sql(text, args={"as_of": as_of})


__all__ = [
    "BriefingPaths", "ReportRun", "REPORTS", "append_run_log", "daily_briefing", "load_sections",
    "metric_history_backfill", "metric_history_range", "read_run_log", "run_log_stats", "run_reports",
    "section_export", "sql_report",
]
