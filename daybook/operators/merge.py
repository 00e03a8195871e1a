"""A current-state ledger table kept up to date as ledger versions arrive.

Every batch appends its newest version of each line as plain Parquet, and readers take the
newest version over all batches. So the merge is "greatest updated_at wins" whatever the
arrival order, and applying the same versions twice changes nothing. A newest version that is
invalid (without a business day, or with one after its posting date) stays stored, so an older
version that arrives later can't bring a removed line back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.ledger import LEDGER_COLUMNS, current_ledger, newest_versions
from daybook.schemas import ddl_of
from daybook.session import path_exists


class CurrentStateTable:
    """The newest version of every ledger line, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def upsert(self, versions: DataFrame) -> None:
        """Merge ledger versions into the table; repeating this changes nothing."""
        newest_versions(versions.select(*LEDGER_COLUMNS)).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Valid current rows: one per line whose newest version is valid."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], ddl_of("movements")).select(*LEDGER_COLUMNS)
        return current_ledger(self.spark.read.schema(ddl_of("movements")).parquet(self.path))


class MergeProgress:
    """Up to which updated_at versions were applied, appended after each batch."""

    COLUMNS = "batch int, applied_to timestamp_ntz, recorded_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def applied_to(self) -> dt.datetime | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(self.COLUMNS).parquet(self.path).agg(F.max("applied_to")).first()[0]

    def record(self, batch: int, applied_to: dt.datetime) -> None:
        self.spark.createDataFrame(
            [(batch, applied_to, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], self.COLUMNS,
        ).coalesce(1).write.mode("append").parquet(self.path)


def _file_of(rows: DataFrame) -> Column:
    """The file that a row was read from, or one value for all if the rows don't come from files."""
    try:
        return rows.metadataColumn("_metadata").getField("file_path")
    except AnalysisException:
        return F.lit("")


def posting_batches(movements: DataFrame, applied_to: dt.datetime | None, batch_days: int | None,
                    max_batches: int | None = None) -> Iterator[tuple[DataFrame, dt.datetime]]:
    """Ledger versions in batches of increasing updated_at, and up to when each batch reaches.

    Batches are windows of `batch_days` of posting time. The first starts at `applied_to`,
    including that moment, since more may have been posted in it, or else at the earliest
    posting. No batch claims to reach beyond the newest posting. Without `batch_days`, one batch
    holds everything. `max_batches` stops early, as a scheduler's time budget would.

    Parquet scans don't skip row groups by a timestamp without time zone. So a batch names the
    files that hold postings of its window, and the others aren't read. Give `movements` as its
    table holds it: once copies are removed, a row no longer belongs to one file.
    """
    file = _file_of(movements)
    posted = movements.groupBy(file.alias("file")).agg(
        F.min("updated_at").alias("first"), F.max("updated_at").alias("last")).where("last IS NOT NULL").collect()
    if not posted:
        return
    lo, hi = min(p.first for p in posted), max(p.last for p in posted)
    bound, done = applied_to or lo, 0
    while bound <= hi and (max_batches is None or done < max_batches):
        lower, bound = bound, bound + dt.timedelta(days=batch_days) if batch_days else hi + dt.timedelta(microseconds=1)
        versions = movements.filter((F.col("updated_at") >= _ntz(lower)) & (F.col("updated_at") < _ntz(bound)))
        files = [p.file for p in posted if p.last >= lower and p.first < bound]
        yield versions.filter(file.isin(files)) if len(files) < len(posted) else versions, min(bound, hi)
        done += 1


def incremental_merge(spark: SparkSession, movements: DataFrame, target_dir: str, batch_days: int = 90,
                      max_batches: int | None = None) -> CurrentStateTable:
    """Apply ledger versions to the current-state table batch by batch; see `posting_batches`.

    Progress is recorded after each batch. A stop between batches loses nothing, and a stop
    inside a batch repeats that batch, which changes nothing that was already applied.
    """
    table = CurrentStateTable(spark, f"{target_dir.rstrip('/')}/table")
    progress = MergeProgress(spark, f"{target_dir.rstrip('/')}/progress")
    batches = posting_batches(movements, progress.applied_to(), batch_days, max_batches)
    for number, (versions, reaches) in enumerate(batches, start=1):
        table.upsert(versions)
        progress.record(number, reaches)
    return table


def _ntz(t: dt.datetime) -> F.Column:
    """A TIMESTAMP_NTZ literal, taken from its text so no time zone is applied."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
