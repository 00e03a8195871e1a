"""Metric history from what earlier systems left behind: formatted report sections and daily JSON files."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import NON_ADDITIVE_TOKENS
from daybook.functions.display import clean_numeric_text
from daybook.insights.metrics import name_tokens, total_label, total_row_flag

_DAY_FILE = "date string, metrics array<struct<query: string, label: string, value: double>>"


def section_text_metrics(archived: DataFrame, section: str, day: str = "day") -> DataFrame:
    """(day, section, label, value): column sums of a report section whose cells are display text.

    Total rows are left out, as are columns whose names mark dates or ratios. Which columns hold
    numbers shows only in the text: a column counts on a day if a cell of that day reads as one.
    Sums are exact, so they are those of the numbers as displayed.
    """
    columns = [c for c in archived.columns if c != day and not set(name_tokens(c)) & set(NON_ADDITIVE_TOKENS)]
    if not columns:
        return archived.sparkSession.createDataFrame([], "day date, section string, label string, value double")
    details = archived.where(~total_row_flag(archived))
    sums = details.groupBy(F.col(day).alias("day")).agg(
        *[F.sum(clean_numeric_text(F.col(f"`{c}`")).cast("decimal(38,6)")).alias(total_label(c)) for c in columns])
    return (sums.unpivot(["day"], [f"`{total_label(c)}`" for c in columns], "label", "value").where("value IS NOT NULL")
            .select("day", F.lit(section).alias("section"), "label", F.round("value", 2).cast("double").alias("value")))


@dataclass(frozen=True)
class ImportedFiles:
    """Metrics of the readable files, the days these cover, and the names of the damaged ones."""

    metrics: DataFrame
    days: list[dt.date]
    damaged: list[str]


def read_history_files(spark: SparkSession, folder: str) -> ImportedFiles:
    """Read a folder of daily history files, named after their day and each one JSON object.

    A file that is cut off, or isn't such an object, gives no rows at all and is reported by
    name. Missing days are no fault, and an empty file is like a missing one, as Spark skips it.
    Unknown keys, their order and line breaks don't matter.
    """
    files = spark.read.text(f"{folder.rstrip('/')}/*.json", wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file"), F.col("value").alias("content"))
    # A damaged object still gives the fields before the damage, so its text is checked as a whole.
    whole = F.try_parse_json("content").isNotNull()
    read = files.select("file", F.when(whole, F.from_json("content", _DAY_FILE)).alias("read")).select(
        "file", F.try_to_date("read.date", "yyyy-MM-dd").alias("day"), "read.metrics").withColumn(
        "readable", F.col("day").isNotNull() & F.col("metrics").isNotNull())
    outcome = read.select("file", "day", "readable").collect()  # one row a file, that is a day
    metrics = read.where("readable").select("day", F.inline("metrics")).select(
        "day", F.col("query").alias("section"), "label", F.round("value", 2).alias("value"))
    return ImportedFiles(metrics, sorted({r.day for r in outcome if r.readable}), sorted(r.file for r in outcome if not r.readable))
