"""The daily metric history: a table of (profile, day, section, label, value).

Every write of some days is a *run* with a folder of its own, partitioned by profile and
day, and a row for each day in a small runs table. A reader sees, for each (profile, day),
only the metrics of that day's newest run. Rerunning a day therefore replaces exactly that
day, also when the new run has no metrics at all, and never touches other files.

`compact_history` is the maintenance for it: it merges the many small files and removes the
folders of runs that no reader needs any more.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import ANOMALY_DAYS_BACK, HISTORY_DAYS_BACK
from daybook.session import made_folder, path_exists, remove_made_folder

HISTORY_COLUMNS = "profile string, day date, section string, label string, value double"
# `merged` tells runs that compaction wrote; they keep the time of the runs they stand for.
RUNS_COLUMNS = "profile string, day date, run_id string, written_at bigint, merged boolean"
_ROW_COLUMNS = "section string, label string, value double, run_id string, profile string, day date"
# Upper bound on the tasks writing one history batch.
WRITE_TASKS = 200
# From this many days on, a write gives each day to one task.
MANY_DAYS = 32


def _folder(path: str, merged: bool, run_id: str = "") -> str:
    kind = "merged" if merged else "metrics"
    return f"{path.rstrip('/')}/{kind}" + (f"/run_id={run_id}" if run_id else "")


def _runs(spark: SparkSession, path: str) -> DataFrame:
    runs = f"{path.rstrip('/')}/runs"
    if not path_exists(spark, runs):
        return spark.createDataFrame([], RUNS_COLUMNS)
    return spark.read.schema(RUNS_COLUMNS).parquet(runs)


def _record(spark: SparkSession, path: str, runs: DataFrame) -> None:
    """Let readers see runs: one file that appears at once."""
    runs.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/runs")


def _newest(runs: DataFrame) -> DataFrame:
    """The run that counts for each (profile, day): the last written, or what compaction made of it."""
    return runs.groupBy("profile", "day").agg(
        F.max(F.struct("written_at", "merged", "run_id")).alias("run")).select("profile", "day", "run.*")


def _stored(spark: SparkSession, path: str, newest: DataFrame) -> DataFrame:
    """The metrics of the given runs' days, from both kinds of folders."""
    out = spark.createDataFrame([], _ROW_COLUMNS)
    for merged in (False, True):
        folder = _folder(path, merged)
        if path_exists(spark, folder):
            wanted = newest.where(F.col("merged") == merged).select("profile", "day", "run_id")
            rows = spark.read.schema(_ROW_COLUMNS).parquet(folder)
            out = out.unionByName(rows.join(F.broadcast(wanted), ["profile", "day", "run_id"], "left_semi"))
    return out


def write_history(spark: SparkSession, path: str, metrics: DataFrame, profile: str,
                  days: Iterable[dt.date] | None = None) -> str:
    """Store metrics (day, section, label, value) as the new content of their days.

    `days` lists the days this write replaces; days without metrics in `metrics` are
    then stored as empty. Without `days`, the days present in `metrics` are replaced
    (found with one small distinct query). Values are rounded to 2 places. Returns the
    run id.
    """
    run_id = uuid.uuid4().hex
    written_at = time.time_ns()
    if days is None:
        days = [r["day"] for r in metrics.select("day").distinct().collect()]
    days = sorted(set(days))
    rows = metrics.select(
        F.lit(profile).alias("profile"), F.col("day").cast("date").alias("day"),
        "section", "label", F.round(F.col("value").cast("double"), 2).alias("value"))
    # A few days may hold very many metrics, so a day is split by size. Many days are shared
    # out among the tasks instead: each then gets one file, and small ones are written side by side.
    rows = (rows.hint("rebalance", "profile", "day") if len(days) < MANY_DAYS
            else rows.repartition(min(len(days), WRITE_TASKS), "profile", "day"))
    folder = made_folder(_folder(path, False, run_id))
    rows.write.partitionBy("profile", "day").parquet(folder)
    _record(spark, path, spark.createDataFrame([(profile, d, run_id, written_at, False) for d in days], RUNS_COLUMNS))
    return run_id


def read_history(spark: SparkSession, path: str, profile: str | None = None) -> DataFrame:
    """Every stored metric of the newest run of each (profile, day).

    The runs table holds one small row per written day, so the newest-run choice is a
    broadcast-sized aggregate; the metrics scan is pruned to the profile's partitions.
    """
    runs = _runs(spark, path)
    if profile is not None:
        runs = runs.filter(F.col("profile") == profile)
    return _stored(spark, path, _newest(runs)).select("profile", "day", "section", "label", "value")


def compact_history(spark: SparkSession, path: str) -> list[str]:
    """Merge small files and remove replaced runs; returns the folders left that no reader needs.

    The days that count are copied from all runs that hold few of them or have been replaced in
    part, into files by profile and in order of day. The copy counts as soon as the runs table names
    it, and only then are folders removed, so a stop at any point changes no row. A later write
    of a day still replaces it. Nobody may write or read the history while folders are removed.

    Only folders that this process made are removed. Those of earlier ones are returned, for a
    storage rule or an operator to remove.
    """
    runs = _runs(spark, path)
    newest = _newest(runs)
    whole = runs.where("merged").join(newest.select("profile", "day", "run_id", F.lit(True).alias("counts")),
                                      ["profile", "day", "run_id"], "left").groupBy("run_id").agg(
        F.every(F.coalesce("counts", F.lit(False))).alias("whole")).where("whole").select("run_id")
    todo = newest.join(F.broadcast(whole), "run_id", "left_anti")
    if not todo.isEmpty():
        # A copy has the time of the runs it stands for, as has an earlier copy of them. The greater id
        # then counts, so ids rise with time and lie above those without one.
        run_id = f"m{time.time_ns():020d}{uuid.uuid4().hex}"
        folder = made_folder(_folder(path, True, run_id))
        _stored(spark, path, todo).select("profile", "day", "section", "label", "value").repartitionByRange(
            "profile", "day", "section", "label").sortWithinPartitions("profile", "day").write.partitionBy("profile").parquet(folder)
        _record(spark, path, todo.select("profile", "day", F.lit(run_id).alias("run_id"), "written_at", F.lit(True).alias("merged")))
    needed = {r.run_id for r in _newest(_runs(spark, path)).select("run_id").distinct().collect()}
    left = []
    for r in _runs(spark, path).select("run_id", "merged").distinct().collect():
        folder = _folder(path, r.merged, r.run_id)
        if r.run_id not in needed and path_exists(spark, folder) and not remove_made_folder(spark, folder):
            left.append(folder)
    return left


def days_before(history: DataFrame, as_of: dt.date, days_back: int = HISTORY_DAYS_BACK) -> DataFrame:
    """History rows of the calendar days as_of-days_back .. as_of-1; missing days are absent."""
    return history.filter(
        (F.col("day") >= F.date_sub(F.lit(as_of), days_back)) & (F.col("day") < F.lit(as_of))
    )


def previous_values(history: DataFrame, as_of: dt.date, days_back: int = ANOMALY_DAYS_BACK) -> DataFrame:
    """(section, label, prev_day, prev_value): each series' newest value within the lookback."""
    return (
        days_before(history, as_of, days_back)
        .groupBy("section", "label")
        .agg(F.max("day").alias("prev_day"), F.max_by("value", "day").alias("prev_value"))
    )


def recent_history(history: DataFrame, n: int = 30) -> DataFrame:
    """(day, metric_count) of the n newest days that hold metrics, newest first.

    The per-day count is an aggregate keyed by day, so the top-n step sees one row per
    stored day, however many series a day holds.
    """
    per_day = history.groupBy("day").agg(F.count(F.lit(1)).alias("metric_count"))
    return per_day.orderBy(F.col("day").desc()).limit(n)
