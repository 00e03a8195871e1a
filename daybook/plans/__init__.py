"""Report plans, plus the plain-SQL statements that state what several of them return.

Each `sql/<name>.sql` file is an independent statement of one report or backfill over
the source tables registered as views under their own names; the tests run it on a
separate SQL engine and compare its rows with the Spark plan's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement_names() -> list[str]:
    """Names of the reports that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL text stating what report `name` returns."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
