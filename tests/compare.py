"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from daybook.schemas import EXTRA_TABLES, SOURCE_TABLES


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES + EXTRA_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def rows_of_df(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(got, expected, context: str = ""):
    gcols, grows = got
    ecols, erows = expected
    assert gcols == ecols, f"{context}: columns {gcols} != {ecols}"
    from collections import Counter

    g, e = Counter(grows), Counter(erows)
    only_got = list((g - e).elements())
    only_exp = list((e - g).elements())
    assert len(grows) == len(erows) and not only_got and not only_exp, (
        f"{context}: {len(grows)} vs {len(erows)} rows; only in Spark {only_got[:5]}; "
        f"only in SQL {only_exp[:5]}"
    )
