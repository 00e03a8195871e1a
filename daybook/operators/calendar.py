"""Day ranges and entity spines, built as generators rather than joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def days_between(start: dt.date, end: dt.date) -> Column:
    """Array of every date from start to end inclusive (empty when end < start)."""
    s, e = F.lit(start), F.lit(end)
    return F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def day_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day; its size depends on the range only."""
    return spark.range(1).select(F.explode(days_between(start, end)).alias("day"))


def day_entity_spine(spark: SparkSession, start: dt.date, end: dt.date, entities: Sequence[int],
                     name: str = "store") -> DataFrame:
    """Every (day, entity) pair: every reporting day for every listed store."""
    return day_spine(spark, start, end).select(
        "day", F.explode(F.array(*[F.lit(e) for e in entities])).alias(name)
    )


def fill_forward_days(df: DataFrame, keys: Sequence[str], day: str, end: dt.date) -> DataFrame:
    """Expand rows that hold from their `day` until the next row of the same key.

    Input has one row per key and change day; output has one row per key and every day
    from its first change day through `end`, carrying the values of the latest change.
    The window partitions are keys of an already aggregated table (departments,
    categories, stores), so each holds at most one row per calendar day.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(day)
    nxt = F.lead(day).over(w)
    return (
        df.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.lit(end)))
        .withColumn(day, F.explode(F.sequence(F.col(day), F.col("_until"))))
        .drop("_until")
    )
