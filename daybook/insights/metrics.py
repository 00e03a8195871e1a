"""Metrics of a report section: additive columns, total rows, column totals, KPIs.

A section is any DataFrame; what these functions read from it is its schema and one
aggregate pass over its rows. A section may be as large as the fact table (a product
by store by day report), so nothing here collects rows to the driver: totals come from
a single `agg`, cells by position from a bounded take-ordered step. Where a section is
computed for many days at once, `by` keys give one set of metrics per group from the
same pass.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from daybook.config import NON_ADDITIVE_TOKENS, TOTAL_ROW_CONTAINS, TOTAL_ROW_EQUALS, KpiSpec, SummarySpec
from daybook.functions.columns import safe_ratio

METRIC_COLUMNS = ("section", "label", "value")
TOTAL_SUFFIX = " (Toplam)"
RATIO_DEFAULT_LABEL = "Oran"


def total_label(column: str) -> str:
    return f"{column}{TOTAL_SUFFIX}"


def ratio_metric_label(spec: SummarySpec) -> str:
    """Stored label of a spec's ratio: its own label, else 'num/den'."""
    return spec.ratio_label or f"{spec.ratio_num}/{spec.ratio_den}"


def name_tokens(name: str) -> list[str]:
    return [t for t in re.split(r"[_\s]+", name.strip().lower()) if t]


def is_additive(name: str, data_type, extra_tokens: Sequence[str] = ()) -> bool:
    """Numeric, and no whole name token marks a date, ratio or cover figure."""
    if not isinstance(data_type, NumericType):
        return False
    banned = set(NON_ADDITIVE_TOKENS) | {t.lower() for t in extra_tokens}
    return not any(t in banned for t in name_tokens(name))


def additive_columns(df: DataFrame, exclude: Sequence[str] = (), extra_tokens: Sequence[str] = ()) -> list[str]:
    """Columns of a section that may be summed; `exclude` drops helper columns by name."""
    skip = {c.lower() for c in exclude}
    return [
        f.name for f in df.schema.fields
        if f.name.lower() not in skip and is_additive(f.name, f.dataType, extra_tokens)
    ]


def additive_column_table(df: DataFrame) -> DataFrame:
    """(column_name, additive) for every column of a section, from its schema alone."""
    rows = [(f.name, is_additive(f.name, f.dataType)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, additive boolean")


def find_column(df: DataFrame, name: str) -> str | None:
    """The section column whose trimmed name equals `name` without case; first match wins."""
    want = name.strip().lower()
    for c in df.columns:
        if c.strip().lower() == want:
            return c
    return None


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def detected_total() -> "function":
    """Predicate on one trimmed, upper-cased text cell that marks a total row."""
    def pred(x: Column) -> Column:
        cond = None
        for m in TOTAL_ROW_CONTAINS:
            term = x.contains(m)
            cond = term if cond is None else cond | term
        for m in TOTAL_ROW_EQUALS:
            term = x == F.lit(m)
            cond = term if cond is None else cond | term
        return cond
    return pred


def total_row_flag(df: DataFrame) -> Column:
    """True when any text cell marks the row as a total; NULL cells never match."""
    cols = text_columns(df)
    if not cols:
        return F.lit(False)
    cells = F.array(*[F.upper(F.trim(F.col(f"`{c}`"))) for c in cols])
    pred = detected_total()
    return F.coalesce(F.exists(cells, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def split_total_rows(df: DataFrame) -> DataFrame:
    """The section with `is_total_detected` added by text detection; other columns unchanged."""
    return df.withColumn("is_total_detected", total_row_flag(df))


def _total_flag(df: DataFrame) -> Column:
    return F.coalesce(F.col("is_total"), F.lit(False)) if "is_total" in df.columns else total_row_flag(df)


def totals_frame(df: DataFrame, columns: Sequence[str], order: Sequence[Column] = (),
                 by: Sequence[str] = ()) -> DataFrame:
    """One row per `by` group with, per column, the last total row's value, else the detail sum.

    The last total row in `order` wins; when its value is NULL, or there is no total
    row, the sum of non-NULL detail values is used; NULL when there are none. Detail
    rows are summed in one partial aggregate. Total rows are few (one per group), so
    numbering them with a window keyed by the groups stays small.
    """
    is_total = _total_flag(df)
    flagged = df.withColumn("_is_total", is_total)
    details = flagged.filter(~F.col("_is_total")).groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in columns]
    ).withColumn("_kind", F.lit(1))
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order) if order else None
    totals = flagged.filter(F.col("_is_total"))
    pos = F.row_number().over(w) if w is not None else F.lit(0)
    totals = totals.withColumn("_pos", pos).groupBy(*by).agg(
        *[F.max_by(F.col(c), F.col("_pos")).alias(c) for c in columns]
    ).withColumn("_kind", F.lit(0))
    both = totals.unionByName(details.select(*totals.columns))
    return both.groupBy(*by).agg(*[
        F.coalesce(F.max(F.when(F.col("_kind") == 0, F.col(c))), F.max(F.when(F.col("_kind") == 1, F.col(c))))
        .alias(c) for c in columns
    ])


def column_totals(df: DataFrame, columns: Sequence[str] | None = None, order: Sequence[Column] = (),
                  by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, total DOUBLE) for every numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, NumericType) and f.name not in by and f.name != "is_total"]
    wide = totals_frame(df, columns, order, by)
    wide = wide.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(by), list(columns), "column_name", "total")


def configured_metrics(df: DataFrame, section: str, spec: SummarySpec, order: Sequence[Column] = (),
                       by: Sequence[str] = ()) -> DataFrame:
    """Metrics a summary spec asks for: '<col> (Toplam)' per total column and the ratio.

    Values are rounded to 2 places and returned as DOUBLE. The ratio is num total / den
    total x 100, left out when either total is missing or the denominator is 0. A
    column the section does not have gives no metric.
    """
    wanted = [c for c in spec.totals]
    if spec.ratio_num and spec.ratio_den:
        wanted += [spec.ratio_num, spec.ratio_den]
    resolved = {c: find_column(df, c) for c in dict.fromkeys(wanted)}
    found = list(dict.fromkeys(r for r in resolved.values() if r))
    if not found:
        return df.sparkSession.createDataFrame([], _metric_schema(by, df))
    wide = totals_frame(df, found, order, by).select(*by, *[F.col(c).alias(f"_t_{c}") for c in found])
    items = []
    for c in spec.totals:
        r = resolved.get(c)
        if r:
            items.append(F.struct(F.lit(total_label(c)).alias("label"), F.col(f"_t_{r}").alias("value")))
    if spec.ratio_num and spec.ratio_den:
        rn, rd = resolved.get(spec.ratio_num), resolved.get(spec.ratio_den)
        if rn and rd:
            num, den = F.col(f"_t_{rn}"), F.col(f"_t_{rd}")
            ratio = F.when(num.isNotNull() & (den != 0), safe_ratio(num, den, 100))
            items.append(F.struct(F.lit(ratio_metric_label(spec)).alias("label"), ratio.alias("value")))
    if not items:
        return df.sparkSession.createDataFrame([], _metric_schema(by, df))
    items = [F.struct(i["label"].alias("label"), F.round(i["value"], 2).cast("double").alias("value"))
             for i in items]
    return (
        wide.select(*by, F.inline(F.array(*items)))
        .filter(F.col("value").isNotNull())
        .select(*by, F.lit(section).alias("section"), "label", "value")
    )


def _metric_schema(by: Sequence[str], df: DataFrame) -> str:
    keys = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in by)
    return (keys + ", " if keys else "") + "section string, label string, value double"


def kpi_values(df: DataFrame, kpis: Sequence[KpiSpec], order: Sequence[Column]) -> DataFrame:
    """(label, value DOUBLE) of the cell at (column, row) of each KPI spec.

    Rows are numbered from 0 in `order`, which must end with a unique key. Each cell is
    found by a take-ordered step that keeps only `row + 1` rows per task, so no window
    gathers the section into one partition. An unknown column or a row past the end
    yields nothing.
    """
    parts = []
    for k in kpis:
        c = find_column(df, k.column)
        if c is None or k.row < 0:
            continue
        cell = df.orderBy(*order).offset(k.row).limit(1)
        parts.append(cell.select(F.lit(k.label).alias("label"), F.col(c).try_cast("double").alias("value")))
    if not parts:
        return df.sparkSession.createDataFrame([], "label string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def auto_metrics(df: DataFrame, section: str, kpis: Sequence[KpiSpec] = (), order: Sequence[Column] = (),
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Metrics of a section without a summary spec, from the first non-empty tier of:

    1. configured KPIs with a numeric value;
    2. every numeric cell of a one-row section, under its bare column name;
    3. '<col> (Toplam)': the detail sum of each additive column.

    Tiers 2 and 3 come from the same single aggregate over the section; the tier choice
    is made on the few metric rows that result.
    """
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in exclude and f.name != "is_total"]
    additive = additive_columns(df, exclude=list(exclude) + ["is_total"])
    is_total = _total_flag(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.max(F.col(c)).cast("double").alias(f"_one_{i}") for i, c in enumerate(numeric)]
    aggs += [F.sum(F.when(~is_total, F.col(c))).cast("double").alias(f"_sum_{i}") for i, c in enumerate(additive)]
    wide = df.agg(*aggs)
    items = [
        F.struct(F.lit(2).alias("tier"), F.lit(i).alias("pos"), F.lit(c).alias("label"),
                 F.when(F.col("_rows") == 1, F.col(f"_one_{i}")).alias("value"))
        for i, c in enumerate(numeric)
    ] + [
        F.struct(F.lit(3).alias("tier"), F.lit(i).alias("pos"), F.lit(total_label(c)).alias("label"),
                 F.col(f"_sum_{i}").alias("value"))
        for i, c in enumerate(additive)
    ]
    tiers = wide.select(F.inline(F.array(*items))) if items else None
    if kpis:
        k = kpi_values(df, kpis, order).select(
            F.lit(1).alias("tier"), F.lit(0).alias("pos"), "label", "value")
        tiers = k if tiers is None else k.unionByName(tiers)
    if tiers is None:
        return df.sparkSession.createDataFrame([], "section string, label string, value double")
    tiers = tiers.filter(F.col("value").isNotNull())
    best = tiers.groupBy().agg(F.min("tier").alias("tier"))
    return (
        tiers.join(best, "tier")
        .select(F.lit(section).alias("section"), "label", F.round("value", 2).alias("value"))
    )


def looks_numeric(c: Column) -> Column:
    from daybook.functions.display import clean_numeric_text

    return clean_numeric_text(c).isNotNull()


def top_contributor(df: DataFrame, measure: str, order: Sequence[Column]) -> DataFrame:
    """The detail row with the greatest `measure`, first in `order` on ties, and its name.

    The name is the row's first non-blank text cell that does not read as a number.
    """
    is_total = _total_flag(df)
    best = df.filter(~is_total).orderBy(F.col(measure).desc_nulls_last(), *order).limit(1)
    names = [F.when((F.trim(F.col(c)) != "") & ~looks_numeric(F.col(c)), F.col(c)) for c in text_columns(df)]
    name = F.coalesce(*names) if names else F.lit(None).cast("string")
    return best.select(name.alias("name"), F.col(measure))
