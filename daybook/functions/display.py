"""Turkish-formatted numbers in and out, and bounded previews of large results.

All of these are column expressions over whole tables; nothing is formatted or parsed
row by row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, FloatType, IntegralType, NumericType

from daybook.functions.columns import col

# Plain finite number after cleaning: digits with an optional decimal point and exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING = "-"


def clean_numeric_text(c: str | Column) -> Column:
    """Turkish-formatted text as DOUBLE: '18.235,79' -> 18235.79; anything else NULL.

    The text is trimmed, spaces and dots (thousand separators) are removed and the
    comma becomes the decimal point. Only plain finite numbers are accepted: a pattern
    guard keeps out the extra spellings a cast would take ('12d', 'nan', 'inf'), and
    an overflow to infinity is NULL too.
    """
    t = F.regexp_replace(F.regexp_replace(col(c), r"^\s+|\s+$", ""), r"[ .]", "")
    t = F.translate(t, ",", ".")
    v = F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def turkish_number(c: str | Column, decimals: int) -> Column:
    """'1.234.567' or '18.235,79': rounded half up first, then grouped."""
    rounded = F.round(col(c), decimals)
    return F.translate(F.format_number(rounded, decimals), ",.", ".,")


def display_cell(c: str | Column, data_type) -> Column:
    """Display text of one cell by its column type; NULL shows as a dash."""
    c = col(c)
    if isinstance(data_type, BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    elif isinstance(data_type, IntegralType):
        text = turkish_number(c, 0)
    elif isinstance(data_type, (DecimalType, DoubleType, FloatType)):
        text = turkish_number(c, 2)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(MISSING))


def display_table(df: DataFrame) -> DataFrame:
    """Every cell of a section as display text, column order and names kept."""
    return df.select(*[display_cell(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def preview(df: DataFrame, order: Sequence[Column], n: int = 50) -> DataFrame:
    """The first n rows in `order` with position 1..n and the full row count on each row.

    The first rows come from a bounded take-ordered step and the count from a scalar
    subquery, so neither step ever gathers more than n rows in one place. `order` must
    end with a unique key for the preview to be stable.
    """
    top = df.orderBy(*order).limit(n)
    total = df.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), *df.columns,
        total.cast("bigint").alias("total_rows"),
    )
