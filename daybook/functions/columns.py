"""Column expressions shared by the reports: money rounding, guarded ratios, prefixes.

All of these are native Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """Round half up to `scale` places and cast to DECIMAL(precision, scale)."""
    return F.round(col(c), scale).cast(DecimalType(precision, scale))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def safe_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """num * scale / den, or 0 when the denominator is 0 or NULL.

    Both sides are amounts or counts, with two decimals at most. As DECIMAL(18,2) their ratio
    keeps 16 decimals, so a caller that rounds it rounds once.
    """
    n, d = (col(c).cast(DecimalType(18, 2)) for c in (num, den))
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0)).otherwise(n * F.lit(scale) / d)


def starts_with_any(c: str | Column, prefixes: Iterable[str], ignore_case: bool = False) -> Column:
    """True when the text starts with one of the prefixes; NULL text gives NULL.

    With `ignore_case`, both sides are lower-cased by Unicode rules, so 'SRF.' matches
    'srf' while a dotted capital İ does not match a plain i.
    """
    c = col(c)
    if ignore_case:
        c = F.lower(c)
    cond = None
    for p in prefixes:
        p = p.lower() if ignore_case else p
        term = c.startswith(p)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def not_starting_with(c: str | Column, prefixes: Iterable[str], ignore_case: bool = False) -> Column:
    """Keeps text starting with none of the prefixes; NULL text is dropped too."""
    return col(c).isNotNull() & ~starts_with_any(c, prefixes, ignore_case)


def cascade_discount(gross: str | Column, rates: Sequence[str | Column]) -> Column:
    """round(gross x (1 - r1/100) x ... x (1 - rn/100), 2), half up.

    NULL rates count as 0 and a NULL gross price gives 0. Each factor is exact at six
    places; the product is held at 18 places before the gross price multiplies it, so
    only a difference below 1e-12 of a cent could move the rounding.
    """
    factor = None
    for r in rates:
        f = (F.lit(1) - zero_if_null(r).cast(DecimalType(18, 4)) / F.lit(100)).cast(DecimalType(12, 6))
        factor = f if factor is None else (factor * f).cast(DecimalType(24, 18))
    g = zero_if_null(gross).cast(DecimalType(18, 2))
    if factor is None:
        return money(g)
    return money(g * factor)


def document_number(series: str | Column, number: str | Column) -> Column:
    """'series-number', a NULL part shown as empty text and the dash always kept."""
    return F.concat(
        F.coalesce(col(series), F.lit("")),
        F.lit("-"),
        F.coalesce(col(number).cast("string"), F.lit("")),
    )


def business_rank(c: str | Column, values: Sequence) -> Column:
    """Position of the value in a listed order; unlisted values sort after all listed."""
    c = col(c)
    expr = F.when(F.lit(False), F.lit(0))
    for i, v in enumerate(values):
        expr = expr.when(c == F.lit(v), F.lit(i))
    return expr.otherwise(F.lit(len(values)))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns of a `name type, ...` list, in that order."""
    exprs = []
    for part in _split_top_level(ddl):
        name, typ = part.strip().split(" ", 1)
        exprs.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*exprs)


def _split_top_level(ddl: str) -> list[str]:
    out, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        out.append("".join(cur))
    return out
