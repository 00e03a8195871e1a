"""Section metrics, headline cards, one-sentence summaries and the daily digest.

Everything here works on the few metric rows a section yields, never on the section's
rows themselves: sections are reduced by the aggregates in `metrics`, and the text is
assembled with `concat` and `array_join` on those small results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from daybook.config import KPI_CARD_LIMIT, ReportSpec
from daybook.functions.display import display_cell, turkish_number
from daybook.insights.anomalies import SAME_BELOW_PCT
from daybook.insights.metrics import (
    RATIO_DEFAULT_LABEL, additive_columns, auto_metrics, configured_metrics, find_column, ratio_metric_label,
    top_contributor, total_label, totals_frame,
)

CARD_COLUMNS = "position int, section string, label string, value string"
SUMMARY_COLUMNS = "position int, section string, sentence string"


@dataclass(frozen=True)
class Section:
    """A computed report section with its manifest entry and display order."""

    spec: ReportSpec
    position: int
    df: DataFrame
    order: tuple[Column, ...]
    helper_columns: tuple[str, ...] = ()


def section_metrics(s: Section) -> DataFrame:
    """(section, label, value) of one section, keyed by the report's stable name.

    A non-empty summary spec decides alone, even if it yields nothing; without one the
    KPI, one-row and column-sum tiers apply.
    """
    if not s.spec.summary.is_empty():
        return configured_metrics(s.df, s.spec.name, s.spec.summary, list(s.order))
    return auto_metrics(s.df, s.spec.name, s.spec.kpis, list(s.order), exclude=s.helper_columns)


def all_metrics(spark: SparkSession, sections: Sequence[Section]) -> DataFrame:
    out = spark.createDataFrame([], "section string, label string, value double")
    for s in sections:
        out = out.unionByName(section_metrics(s))
    return out


def _delta_text(current: Column, prev: Column) -> Column:
    """' (↑ %3,2)', ' (↓ %3,2)' or ' (=)' against the previous stored value; '' if none."""
    pct = (current - prev) / F.abs(prev) * F.lit(100.0)
    shown = turkish_number(F.abs(pct), 1)
    return (
        F.when(prev.isNull() | (prev == 0) | current.isNull(), F.lit(""))
        .when(F.abs(pct) < SAME_BELOW_PCT, F.lit(" (=)"))
        .when(pct > 0, F.concat(F.lit(" (↑ %"), shown, F.lit(")")))
        .otherwise(F.concat(F.lit(" (↓ %"), shown, F.lit(")")))
    )


def _parts_with_spec(s: Section, metrics: DataFrame) -> DataFrame:
    """(part, text) for the totals and the ratio a summary spec names."""
    spec = s.spec.summary
    labels = [(i, total_label(c), c) for i, c in enumerate(spec.totals)]
    ratio = None
    if spec.ratio_num and spec.ratio_den:
        ratio = (len(labels), ratio_metric_label(spec), spec.ratio_label or RATIO_DEFAULT_LABEL)
    pos = F.lit(None).cast("int")
    shown = F.lit(None).cast("string")
    is_ratio = F.lit(False)
    for i, label, name in labels:
        pos = F.when(F.col("label") == label, F.lit(i)).otherwise(pos)
        shown = F.when(F.col("label") == label, F.lit(name)).otherwise(shown)
    if ratio:
        pos = F.when(F.col("label") == ratio[1], F.lit(ratio[0])).otherwise(pos)
        shown = F.when(F.col("label") == ratio[1], F.lit(ratio[2])).otherwise(shown)
        is_ratio = F.col("label") == ratio[1]
    value = F.when(is_ratio, F.concat(F.lit("%"), turkish_number("value", 2))).otherwise(
        turkish_number("value", 2))
    delta = _delta_text(F.col("value"), F.col("prev_value")) if spec.delta else F.lit("")
    return metrics.select(
        pos.alias("part"), F.concat(shown, F.lit(": "), value, delta).alias("text")
    ).filter(F.col("part").isNotNull())


def _parts_without_spec(s: Section, metrics: DataFrame) -> DataFrame:
    """KPIs or one-row cells as they are; for a column-sum result, the first column's
    total and the detail row that contributes most to it."""
    additive = additive_columns(s.df, exclude=list(s.helper_columns) + ["is_total"])
    first = total_label(additive[0]) if additive else None
    is_sum = F.col("label").endswith(" (Toplam)")
    kept = metrics.filter(~is_sum | (F.col("label") == F.lit(first)))
    if first is not None:  # the section's own total row, if it has one, rather than the sum of its details
        total = totals_frame(s.df, [additive[0]], list(s.order)).select(F.col(additive[0]).cast("double")).scalar()
        kept = kept.withColumn("value", F.when(is_sum, F.round(total, 2)).otherwise(F.col("value")))
    # Parts follow the KPI order, else the section's column order.
    known = [k.label for k in s.spec.kpis] + s.df.columns
    part = F.lit(len(known))
    for i, label in reversed(list(enumerate(known))):
        part = F.when(F.col("label") == F.lit(label), F.lit(i)).otherwise(part)
    parts = kept.select(
        part.alias("part"),
        F.concat(F.col("label"), F.lit(": "), turkish_number("value", 2)).alias("text"),
    )
    if first is None:
        return parts
    top = top_contributor(s.df, additive[0], list(s.order))
    has_sum = kept.filter(is_sum).select(F.lit(1).alias("_k"))
    lead = (
        top.filter(F.col("name").isNotNull()).select(F.lit(1).alias("_k"), "name")
        .join(has_sum, "_k", "left_semi")
        .select(F.lit(len(known) + 1).alias("part"), F.concat(F.lit("en yüksek: "), F.col("name")).alias("text"))
    )
    return parts.unionByName(lead)


def section_summaries(spark: SparkSession, sections: Sequence[Section], previous: DataFrame) -> DataFrame:
    """(position, section, sentence): 'Title: part; part.' for every section with metrics.

    `previous` is (section, label, prev_value) from the stored history; it adds change
    marks where a spec asks for them. Sections without rows or metrics get no sentence.
    """
    out = spark.createDataFrame([], SUMMARY_COLUMNS)
    prev = previous.select("section", "label", "prev_value")
    for s in sections:
        m = section_metrics(s).join(prev, ["section", "label"], "left")
        parts = _parts_with_spec(s, m) if not s.spec.summary.is_empty() else _parts_without_spec(s, m)
        sentence = (
            parts.groupBy().agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("p"))
            .filter(F.size("p") > 0)
            .filter(s.df.limit(1).select(F.count(F.lit(1))).scalar() > 0)
            .select(
                F.lit(s.position).alias("position"), F.lit(s.spec.title).alias("section"),
                F.concat(F.lit(s.spec.title), F.lit(": "), F.array_join(F.col("p.text"), "; "), F.lit(".")
                         ).alias("sentence"),
            )
        )
        out = out.unionByName(sentence)
    return out


def daily_digest(summaries: DataFrame) -> DataFrame:
    """One row: the non-empty sentences in manifest order, one a line."""
    return summaries.filter(F.length(F.trim("sentence")) > 0).groupBy().agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("position", "sentence")))["sentence"], "\n")
        .alias("digest"),
        F.count(F.lit(1)).alias("sections"),
    )


def _kpi_cards(s: Section) -> DataFrame | None:
    parts = []
    for i, k in enumerate(s.spec.kpis):
        c = find_column(s.df, k.column)
        if c is None or k.row < 0:
            continue
        cell = s.df.orderBy(*s.order).offset(k.row).limit(1)
        parts.append(
            cell.filter(F.col(c).isNotNull()).select(
                F.lit(i).alias("card"), F.lit(k.label).alias("label"),
                display_cell(F.col(c), s.df.schema[c].dataType).alias("value"),
            )
        )
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _one_row_cards(s: Section) -> DataFrame | None:
    fields = [f for f in s.df.schema.fields
              if isinstance(f.dataType, NumericType) and f.name not in s.helper_columns]
    if not fields:
        return None
    wide = s.df.agg(F.count(F.lit(1)).alias("_rows"), *[F.max(f.name).alias(f.name) for f in fields])
    items = [
        F.struct(F.lit(i).alias("card"), F.lit(f.name).alias("label"),
                 F.when((F.col("_rows") == 1) & (F.col(f.name) != 0), display_cell(F.col(f.name), f.dataType))
                 .alias("value"))
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*items))).filter(F.col("value").isNotNull())


def kpi_cards(spark: SparkSession, sections: Sequence[Section], limit: int = KPI_CARD_LIMIT) -> DataFrame:
    """(position, section, label, value): headline cards, first `limit` in manifest order.

    A section with configured KPIs shows those cells (text allowed, NULL skipped);
    otherwise a one-row section shows its non-zero numeric cells.
    """
    out = spark.createDataFrame([], "spos int, card int, section string, label string, value string")
    for s in sections:
        cards = _kpi_cards(s) if s.spec.kpis else _one_row_cards(s)
        if cards is not None:
            out = out.unionByName(cards.select(
                F.lit(s.position).alias("spos"), "card", F.lit(s.spec.title).alias("section"), "label", "value"))
    order = [F.col("spos"), F.col("card")]
    top = out.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "section", "label", "value"
    )
