"""Tables read through configured connections equal the ones written, odd values included."""

import datetime as dt
import decimal
import uuid

import pytest

from daybook.plans import sales
from daybook.schemas import schema_of
from daybook.sources.connections import ConfiguredSources, UnknownConnection, describe_sources
from daybook.sources.ingest import ingest_pos_receipts
from daybook.sources.tables import SchemaMismatch, Tables

ROWS = [(dt.date(2025, 1, 2), 101, "  GIDA ", decimal.Decimal("1.50")), (None, 102, "", None),
        (None, 102, "", None), (dt.date(2051, 1, 1), 101, "007", decimal.Decimal("0.00"))]


@pytest.fixture
def config(spark, tmp_path):
    """The same made-up targets behind all three kinds of connection."""
    df = spark.createDataFrame(ROWS, schema_of("sales_targets"))
    database = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/catalogue'")
    df.write.partitionBy("store").saveAsTable(f"{database}.sales_targets")
    df.write.partitionBy("day", "store").parquet(f"{tmp_path}/folder/sales_targets")
    df.write.parquet(f"{tmp_path}/files/sales_targets.parquet")
    return {"connections": {
        "a": {"kind": "folder", "location": f"{tmp_path}/folder", "partitioned_by": {"sales_targets": ["day", "store"]}},
        "b": {"kind": "catalogue", "location": database}, "c": {"kind": "file", "location": f"{tmp_path}/files"},
        "odd": {"kind": "tape", "location": "x"}}, "default": "c"}


def test_every_connection_gives_equal_rows(spark, config):
    for name, kind in (("a", "folder"), ("b", "catalogue"), ("c", "file")):
        sources = ConfiguredSources.from_config(spark, config | {"tables": {"sales_targets": name}})
        got = Tables(spark, sources=sources).sales_targets
        assert got.schema.names == schema_of("sales_targets").names
        assert sorted(map(tuple, got.collect()), key=str) == sorted(ROWS, key=str)
        assert tuple(describe_sources(sources, ["sales_targets"]).first()) == ("sales_targets", kind, 4, 12)


def test_wrong_configurations_fail(spark, config, tmp_path):
    read = lambda **changes: ConfiguredSources.from_config(spark, config | changes).read("sales_targets")
    for tables in ({"sales_targets": "nowhere"}, {"sales_targets": "odd"}):
        with pytest.raises(UnknownConnection):
            read(tables=tables)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ConfiguredSources.from_config(spark, config).read("products")
    spark.createDataFrame([(1,)], "amount int").selectExpr("current_date() day", "1 store", "'x' category", "amount").write.parquet(
        f"{tmp_path}/folder2/sales_targets")
    with pytest.raises(SchemaMismatch, match="amount"):
        read(connections={"c": {"kind": "folder", "location": f"{tmp_path}/folder2"}})


def test_reports_read_typed_receipts_of_their_day_only(spark, sf0001, tmp_path):
    raw, typed = Tables(spark, sf0001), Tables(spark, sf0001)
    typed.use_receipts(ingest_pos_receipts(spark, raw.pos_receipts, str(tmp_path / "r")))
    as_of = dt.date(2026, 6, 30)
    for report in (sales.sales_vs_target, sales.revenue_reconciliation):
        got = report(typed, as_of)
        assert got.collect() == report(raw, as_of).collect()
        assert "GreaterThanOrEqual(day,2026-06-29)" in got._jdf.queryExecution().toString()
