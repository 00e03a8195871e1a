"""Source tables read through configured connections: partitioned folders, catalogue tables or files.

A configuration names the connections and tells which one holds each table:

    {"connections": {"archive": {"kind": "folder", "location": "s3a://erp/archive",
                                 "partitioned_by": {"movements": ["day"]}},
                     "tills": {"kind": "catalogue", "location": "pos"},
                     "extract": {"kind": "file", "location": "/data/extract"}},
     "tables": {"movements": "archive", "pos_receipts": "tills"},
     "default": "extract"}

Whatever the connection, a table arrives with its declared columns, types and values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import EXTRA_TABLES, SOURCE_TABLES, schema_of
from daybook.sources.tables import check_schema, read_table

FOLDER, CATALOGUE, FILE = "folder", "catalogue", "file"


class UnknownConnection(KeyError):
    """A table's connection isn't configured, or is of a kind that doesn't exist."""


@dataclass(frozen=True)
class Connection:
    """Where tables are kept: a folder of folders, a catalogue's database, or a folder of Parquet files.

    `partitioned_by` names a folder table's partition columns. Their values stand in folder
    names, where text can't be told from numbers, so they are read with their declared types. A
    text column that may be empty is no partition column: Spark keeps empty values as missing.
    """

    kind: str
    location: str
    partitioned_by: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.kind == FILE:
            return read_table(spark, self.location, table)
        declared = schema_of(table)
        if self.kind == CATALOGUE:
            stored = spark.table(f"`{self.location}`.`{table}`")
            check_schema(table, stored.schema, declared)
        elif self.kind == FOLDER:
            path = f"{self.location.rstrip('/')}/{table}"
            check_schema(table, spark.read.parquet(path).schema, declared, self.partitioned_by.get(table, ()))
            stored = spark.read.schema(declared).parquet(path)
        else:
            raise UnknownConnection(f"{table}: no connection of kind {self.kind!r}")
        return stored.select(*declared.names)


@dataclass(frozen=True)
class ConfiguredSources:
    """Reads each source table through the connection that the configuration names for it."""

    spark: SparkSession
    connections: Mapping[str, Connection]
    tables: Mapping[str, str]
    default: str | None = None

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping) -> ConfiguredSources:
        connections = {name: Connection(**c) for name, c in config["connections"].items()}
        return cls(spark, connections, config.get("tables", {}), config.get("default"))

    def connection(self, table: str) -> Connection:
        name = self.tables.get(table, self.default)
        if name not in self.connections:
            raise UnknownConnection(f"{table}: connection {name!r} isn't configured")
        return self.connections[name]

    def read(self, table: str) -> DataFrame:
        return self.connection(table).read(self.spark, table)


def describe_sources(sources: ConfiguredSources, tables: Sequence[str] = SOURCE_TABLES + EXTRA_TABLES) -> DataFrame:
    """(table_name, source, row_count, filled_cells) of every table, each read in full."""
    out = None
    for table in tables:
        df = sources.read(table)
        filled = sum((F.count(F.col(c)) for c in df.columns[1:]), F.count(F.col(df.columns[0])))
        row = df.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("filled_cells")).select(
            F.lit(table).alias("table_name"), F.lit(sources.connection(table).kind).alias("source"), "row_count", "filled_cells")
        out = row if out is None else out.unionByName(row)
    return out
