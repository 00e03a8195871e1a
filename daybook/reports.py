"""The eight daily reports by name, each with the sort keys that give its rows a position.

Row positions matter to the insight layer (a KPI names a row by its index, the top
contributor is the first row on ties), and a DataFrame has no row order of its own, so
every report declares its display order here, ending in a unique key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.config import COVER_CATEGORY_ORDER, GRAND_TOTAL, MANIFEST, Profile, ReportSpec
from daybook.functions.columns import business_rank
from daybook.plans import orders, products, sales, stock
from daybook.sources.tables import Tables


@dataclass(frozen=True)
class Report:
    """A report function of (tables, as_of) and its display order."""

    build: Callable[[Tables, dt.date], DataFrame]
    order: Callable[[], list[Column]]
    keys: tuple[str, ...] = ()


REPORTS: dict[str, Report] = {
    "sales_vs_target": Report(sales.sales_vs_target, lambda: [F.col("store").asc()], ("store",)),
    "inventory_valuation": Report(
        stock.inventory_valuation,
        lambda: [F.col("is_total").asc(), F.col("stock_value").desc(), F.col("department").asc_nulls_first()],
    ),
    "days_of_cover": Report(
        stock.days_of_cover,
        lambda: [business_rank("category", COVER_CATEGORY_ORDER + (GRAND_TOTAL,)).asc(), F.col("category").asc()],
    ),
    "revenue_reconciliation": Report(sales.revenue_reconciliation, lambda: [F.col("store").asc()], ("store",)),
    "order_fulfilment": Report(
        orders.order_fulfilment, lambda: [F.col("is_total").asc(), F.col("store").asc_nulls_first()]
    ),
    "top_products_by_revenue": Report(products.top_products_by_revenue, lambda: [F.col("rank").asc()], ("rank",)),
    "top_products_by_quantity": Report(products.top_products_by_quantity, lambda: [F.col("rank").asc()],
                                       ("rank",)),
    "receipts_without_order": Report(
        products.receipts_without_order,
        lambda: [F.col("day").desc(), *[F.col(c).asc_nulls_first() for c in (
            "document_no", "sku", "quantity", "department", "main_group", "sub_group", "product",
            "receiving_mode", "location", "supplier")]],
    ),
}


def spec_of(name: str, manifest: Sequence[ReportSpec] = MANIFEST) -> ReportSpec:
    for s in manifest:
        if s.name == name:
            return s
    raise KeyError(name)


def selected_reports(manifest: Sequence[ReportSpec], profile: Profile) -> list[ReportSpec]:
    """Enabled reports of the profile's subset (empty = all), ordered by (order, name).

    Selecting nothing is an error: a briefing without reports is a configuration
    mistake, not an empty success.
    """
    chosen = [
        s for s in manifest
        if s.enabled and (not profile.reports or s.name in profile.reports)
    ]
    if not chosen:
        raise ValueError(f"profile {profile.id!r} selects no enabled report")
    return sorted(chosen, key=lambda s: (s.order, s.name))


def build_section(t: Tables, name: str, as_of: dt.date) -> DataFrame:
    return REPORTS[name].build(t, as_of)


def section_order(name: str) -> list[Column]:
    return REPORTS[name].order()


def key_columns(name: str) -> tuple[str, ...]:
    """Numeric columns of a report that are codes or positions, never summed into metrics."""
    return REPORTS[name].keys
