"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.schemas import EXTRA_TABLES, SOURCE_TABLES, schema_of
from daybook.sources.receipts import parse_receipts

if TYPE_CHECKING:
    from daybook.operators.balances import OpeningStock, StockBalances
    from daybook.sources.connections import ConfiguredSources


class SchemaMismatch(ValueError):
    """A source table is missing a declared column or stores it with another type."""


def check_schema(table: str, stored: StructType, declared: StructType, untyped: Sequence[str] = ()) -> None:
    """Fail if a declared column is missing or stored with another type; `untyped` ones need only exist."""
    types = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in types:
            raise SchemaMismatch(f"{table}: column {f.name} is missing")
        if f.name not in untyped and types[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{table}: column {f.name} is {types[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read `<root>/<table>.parquet` and check it against the declared schema.

    Only the Parquet footers are read here; the check fails before any task runs.
    Columns come back in declared order, so later `select`s prune the scan.
    """
    declared = schema_of(table)
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    check_schema(table, df.schema, declared)
    return df.select(*declared.names)


class Tables:
    """The twelve source tables of one extract, loaded on first use.

    `ledger` and `receipts` are the cleaned views most reports start from; they are
    plans, not materialised data, unless `use_ledger` or `use_receipts` has put a written
    table in place. Tables are Parquet files under `root`, or read as `sources` configures.
    """

    def __init__(self, spark: SparkSession, root: str = "", sources: ConfiguredSources | None = None):
        self.spark = spark
        self.root = root
        self.sources = sources
        self._cache: dict[str, DataFrame] = {}
        self._ledger: DataFrame | None = None
        self._ledger_from: dt.date | None = None
        self.balances: StockBalances | OpeningStock | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES + EXTRA_TABLES:
            if name not in self._cache:
                self._cache[name] = self.sources.read(name) if self.sources else read_table(self.spark, self.root, name)
            return self._cache[name]
        raise AttributeError(name)

    @property
    def ledger(self) -> DataFrame:
        """Current ledger: the newest valid version of every ledger line."""
        if self._ledger is not None and self._ledger_from is None:
            return self._ledger
        from daybook.operators.ledger import current_ledger

        return current_ledger(self.movements)

    def ledger_since(self, start: dt.date) -> DataFrame:
        """A current ledger that is complete for business days from `start` on.

        No line is posted before its business day, so versions posted before `start` can't
        matter to those days. Leaving them out before the version merge lets the filter
        reach the scan; a day's report then reads and shuffles recent postings only.
        """
        if self._ledger is not None and (self._ledger_from is None or start >= self._ledger_from):
            return self._ledger
        from daybook.operators.ledger import current_ledger

        return current_ledger(self.movements.filter(F.col("updated_at") >= F.lit(start).cast("timestamp_ntz")))

    def use_ledger(self, ledger: DataFrame, start: dt.date | None = None) -> None:
        """Use an already written current ledger, complete for all days or from `start` on."""
        self._ledger, self._ledger_from = ledger, start

    def use_balances(self, balances: StockBalances | OpeningStock) -> None:
        """Let stock reports start from stored month-end balances, which must be up to date."""
        self.balances = balances

    def use_receipts(self, receipts: DataFrame) -> None:
        """Use till receipts that ingestion has already typed, so that a report on some days reads those only."""
        self.receipts = receipts

    @cached_property
    def receipts(self) -> DataFrame:
        """Till receipts with parsed day and normalised codes; repeats not yet removed."""
        return parse_receipts(self.pos_receipts)


def load_source_tables(tables: Tables) -> DataFrame:
    """Row count of every source table, each read in full with its declared schema."""
    parts = [
        getattr(tables, t).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), F.col("row_count").cast("bigint"))
        for t in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
