"""Month-end stock balances, stored and corrected as ledger versions arrive.

Summing the whole ledger every morning gets slower with every year. Here the stock movements of
each product and location are stored as one sum a month. A batch of new ledger versions adds what
it changes: a late posting or a corrected line may touch any earlier month, and only the months
that a batch touches are written again. The balance at a month's end is the running sum, and that
of any day needs only the ledger lines of its own month besides.

Each batch writes under an id of its own and counts once the `runs` table names it. A batch that
stopped halfway is therefore as good as absent, and its repetition counts every line once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.ledger import is_valid_version, newest_versions, stock_movements
from daybook.operators.merge import posting_batches
from daybook.session import path_exists

RUN_COLUMNS = "run_id string, month date, applied_to timestamp_ntz, written_at bigint"
MONTH_COLUMNS = "sku string, location int, quantity decimal(28,2), lines bigint, run_id string, month date"
# What a ledger line must tell to take its stock effect back when a newer version arrives.
LINE_COLUMNS = ("line_id", "updated_at", "day", "sku", "direction", "quantity", "in_location", "out_location")
_LINE_DDL = ("line_id bigint, updated_at timestamp_ntz, day date, sku string, direction int, quantity decimal(18,2), "
             "in_location int, out_location int")


def month_of(day: Column) -> Column:
    return F.trunc(day, "month").cast("date")


def _sums(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy("sku", "location", *keys).agg(
        F.sum("quantity").cast("decimal(28,2)").alias("quantity"), F.sum("lines").alias("lines")).where("lines <> 0")


def _changes(lines: DataFrame) -> DataFrame:
    """What lines add to each month's stock movements, less what the versions they replace had added."""
    versions = lines.select(F.inline(F.array(
        F.struct(*LINE_COLUMNS, F.lit(1).cast("bigint").alias("lines")),
        F.col("before").withField("lines", F.lit(-1).cast("bigint")))))
    quantity = F.when(F.col("lines") > 0, F.col("qty")).otherwise(-F.col("qty"))
    return stock_movements(versions.where(is_valid_version()), "lines").select(
        "sku", "location", month_of(F.col("day")).alias("month"), quantity.alias("quantity"), "lines")


@dataclass(frozen=True)
class OpeningStock:
    """The balance with which a month began, for reports of a run that has no stored balances."""

    month: dt.date
    balance: DataFrame

    def before(self, month: dt.date) -> DataFrame:
        """(sku, location, quantity, lines), as `StockBalances.before` gives it, for this one month."""
        if month != self.month:
            raise ValueError(f"this is the stock before {self.month}, not before {month}")
        return self.balance


def write_opening_stock(movements: DataFrame, month: dt.date, path: str) -> OpeningStock:
    """Sum all stock movements before a month and keep the sums under `path`.

    Only the columns that decide a line's stock effect go through the version merge, and the
    merged lines are summed at once instead of being written.
    """
    lines = newest_versions(movements.select(*LINE_COLUMNS)).where(is_valid_version() & (F.col("day") < F.lit(month)))
    moved = stock_movements(lines).select(
        "sku", "location", F.col("qty").alias("quantity"), F.lit(1).cast("bigint").alias("lines"))
    _sums(moved).write.mode("overwrite").parquet(path)
    return OpeningStock(month, movements.sparkSession.read.parquet(path))


class StockBalances:
    """Stored monthly stock movements of every product and location; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self) -> DataFrame:
        path = f"{self.path}/runs"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RUN_COLUMNS)
        return self.spark.read.schema(RUN_COLUMNS).parquet(path)

    def _read(self, table: str, ddl: str) -> DataFrame:
        path = f"{self.path}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def applied_to(self) -> dt.datetime | None:
        """Up to which posting time the balances are complete."""
        return self._runs().agg(F.max("applied_to")).first()[0]

    def update(self, movements: DataFrame, batch_days: int | None = None, max_batches: int | None = None) -> None:
        """Correct the balances for all ledger versions posted since the last update."""
        for versions, reaches in posting_batches(movements, self.applied_to(), batch_days, max_batches):
            self._apply(versions, reaches)

    def _apply(self, versions: DataFrame, reaches: dt.datetime) -> None:
        run_id = uuid.uuid4().hex
        applied = F.broadcast(self._runs().select("run_id").distinct())
        counted = newest_versions(self._read("lines", f"{_LINE_DDL}, run_id string").join(applied, "run_id", "left_semi"))
        before = counted.select("line_id", F.struct(*LINE_COLUMNS).alias("before"))
        fresh = newest_versions(versions.select(*LINE_COLUMNS)).join(before, "line_id", "left").where(
            F.col("before").isNull() | (F.col("updated_at") > F.col("before.updated_at")))
        # Stored with the version that each line replaces, so that the change is read from this batch alone.
        # The months that change are noted during the write: as many as the calendar has.
        touched = Observation()
        fresh.observe(
            touched, F.collect_set(F.when(is_valid_version(), month_of(F.col("day")))).alias("added"),
            F.collect_set(F.when(is_valid_version("before"), month_of(F.col("before.day")))).alias("taken_back"),
        ).withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(f"{self.path}/lines")
        months = sorted({*touched.get["added"], *touched.get["taken_back"]})
        if months:
            lines = self._read("lines", f"{_LINE_DDL}, before struct<{_LINE_DDL}>, run_id string").where(F.col("run_id") == run_id)
            stored = self.monthly_movements().where(F.col("month").isin(months))
            _sums(_changes(lines).unionByName(stored), "month").withColumn("run_id", F.lit(run_id)).repartition("month", "sku").write.mode(
                "append").partitionBy("run_id", "month").parquet(f"{self.path}/months")
        self.spark.createDataFrame([(run_id, m, reaches, time.time_ns()) for m in months or [None]], RUN_COLUMNS).coalesce(
            1).write.mode("append").parquet(f"{self.path}/runs")

    def monthly_movements(self) -> DataFrame:
        """(sku, location, month, quantity, lines): sum and number of the month's current stock movements."""
        newest = self._runs().where("month IS NOT NULL").groupBy("month").agg(F.max_by("run_id", "written_at").alias("run_id"))
        # As literals, since only these keep the folders of replaced sums from being read; one a calendar month.
        current = [f"{r.run_id} {r.month}" for r in newest.collect()]
        return self._read("months", MONTH_COLUMNS).where(F.concat_ws(" ", "run_id", "month").isin(current)).select(
            "sku", "location", "month", "quantity", "lines")

    def month_ends(self, start: dt.date, end: dt.date) -> DataFrame:
        """(sku, location, month, quantity): the balance at the end of every month from `start` to `end`.

        Both are first days of months. A pair's rows begin with the month of its first current
        line, or with `start` if that was earlier. Months without movements repeat the balance.
        """
        moved = self.monthly_movements().where(F.col("month") <= F.lit(end))
        monthly = _sums(moved.withColumn("month", F.greatest("month", F.lit(start))), "month")
        pair = Window.partitionBy("sku", "location").orderBy("month")
        until = F.coalesce(F.add_months(F.lead("month").over(pair), -1), F.lit(end))
        held = F.sum("quantity").over(pair.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return monthly.select("sku", "location", "month", until.alias("until"), held.cast("decimal(18,2)").alias("held")).select(
            "sku", "location", F.explode(F.sequence("month", "until", F.expr("INTERVAL '1' MONTH"))).alias("month"),
            F.col("held").alias("quantity"))

    def before(self, month: dt.date) -> DataFrame:
        """(sku, location, quantity, lines): the balance when the month began, for pairs with earlier lines."""
        return _sums(self.monthly_movements().where(F.col("month") < F.lit(month)))

    def stock_on_hand(self, ledger: DataFrame, as_of: dt.date) -> DataFrame:
        """Balance of every (sku, location) through `as_of`, zero balances included.

        `ledger` is a current ledger that is complete from the first day of that month on.
        """
        month = as_of.replace(day=1)
        later = stock_movements(ledger.filter(F.col("day").between(F.lit(month), F.lit(as_of)))).select(
            "sku", "location", F.col("qty").alias("quantity"), F.lit(1).cast("bigint").alias("lines"))
        return _sums(self.before(month).unionByName(later)).select(
            "sku", "location", F.col("quantity").cast("decimal(18,2)").alias("quantity"))
