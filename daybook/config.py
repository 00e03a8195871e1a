"""Business configuration: location roles, movement codes, category rules and report specs.

Every code list the reports depend on lives here, so a chain with other store
numbers or exclusion lists changes configuration, not report logic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default run date of the daily reports; D, the reported day, is the day before.
DEFAULT_AS_OF = dt.date(2026, 6, 30)
# Default span of the day-by-day backfills.
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 6, 29)

# Location roles.
STORES = (101, 102, 103, 104, 105)
CENTRAL_WAREHOUSE = 5
RETURN_WAREHOUSES = (501, 502, 503, 504, 505, 6)
# Locations whose name the goods-receipt report shows (stores and the outside warehouse).
RECEIPT_LABELLED_LOCATIONS = (101, 102, 103, 104, 105, 10)

# "No purchase order" marker on goods receipts.
ZERO_GUID = "00000000-0000-0000-0000-000000000000"

# Label written on grand-total rows.
GRAND_TOTAL = "GENEL TOPLAM"

# Product-name prefixes left out of the best-seller reports (compared without case).
TOP_SELLER_EXCLUDED_NAME_PREFIXES = ("Tanım", "srf", "IPTAL", "TOPTAN GROSS")
# Product-name prefixes left out of order fulfilment (compared without case).
FULFILMENT_EXCLUDED_NAME_PREFIXES = ("SRF.", "TOPTAN GROSS")
# Product-code prefixes left out of the ledger side of the revenue reconciliation
# (weighed in-store goods).
RECONCILIATION_EXCLUDED_SKU_PREFIXES = ("29",)
# Price-version series that never set a purchase price (compared without case).
EXCLUDED_PRICE_SERIES_PREFIXES = ("DVR", "DEMO")

# Main group of fruit and vegetables.
PRODUCE_MAIN_GROUP = "200.30"

# Category rules in order: (department code, main group or None for any, category).
CATEGORY_RULES = (
    ("100", None, "GIDA"),
    ("200", PRODUCE_MAIN_GROUP, "MANAV"),
    ("200", None, "TAZE GIDA"),
    ("300", None, "GIDA DIŞI"),
    ("400", None, "NON FOOD"),
)
OTHER_CATEGORY = "DİĞER REYONLAR"
# Category codes of the sales targets, by reporting category; all else is the last one.
TARGET_CATEGORIES = {"GIDA": "GIDA", "TAZE GIDA": "TAZE", "MANAV": "MANAV", "GIDA DIŞI": "TEMIZLIK", "NON FOOD": "BAKIM"}
OTHER_TARGET_CATEGORY = "DIGER"
# Categories shown in the days-of-cover report, in display order; the rest is counted
# in the total only.
COVER_CATEGORY_ORDER = ("GIDA", "TAZE GIDA", "MANAV", "GIDA DIŞI", "NON FOOD")

# Customer-counting receipt types and the till return type.
CUSTOMER_RECEIPT_TYPES = ("EA", "EF", "2")
RETURN_RECEIPT_TYPE = "2"

# Reconciliation bands on the absolute difference and their labels.
RECONCILED_BELOW = 100
MINOR_AT_MOST = 5000
STATUS_OK = "UYUMLU"
STATUS_MINOR = "KÜÇÜK FARK"
STATUS_ALERT = "DİKKAT - FARK VAR"

# Cover and fulfilment windows, in days.
SALES_WINDOW_DAYS = 30
ORDER_WINDOW_DAYS = 30

# Insight defaults.
ANOMALY_THRESHOLD_PCT = 20.0
ANOMALY_DAYS_BACK = 7
ANOMALY_MIN_OBSERVATIONS = 3
HISTORY_DAYS_BACK = 30
TOP_ANOMALIES = 8
KPI_CARD_LIMIT = 12
RUN_LOG_KEEP = 500
DEFAULT_PROFILE = "genel"

# Text markers of a total row, after trimming and upper-casing.
TOTAL_ROW_CONTAINS = ("GENEL TOPLAM",)
TOTAL_ROW_EQUALS = ("TOPLAM", "TOTAL")

# Whole name tokens that make a numeric column non-additive.
NON_ADDITIVE_TOKENS = ("day", "date", "tarih", "pct", "ratio", "oran", "cover", "daily")


@dataclass(frozen=True)
class KpiSpec:
    """One headline number: the cell of `column` at zero-based `row` of a section."""

    label: str
    column: str
    row: int = 0


@dataclass(frozen=True)
class SummarySpec:
    """Which column totals and which ratio a section's metrics and sentence show."""

    totals: tuple[str, ...] = ()
    ratio_num: str | None = None
    ratio_den: str | None = None
    ratio_label: str | None = None
    delta: bool = False

    def is_empty(self) -> bool:
        return not (self.totals or self.ratio_num or self.ratio_den or self.ratio_label or self.delta)


@dataclass(frozen=True)
class ReportSpec:
    """A manifest entry: a report, its title, order and insight settings.

    `sql` is the text of a saved report; without it, `name` is one of the built-in reports.
    """

    name: str
    title: str
    order: int = 999
    enabled: bool = True
    kpis: tuple[KpiSpec, ...] = ()
    summary: SummarySpec = field(default_factory=SummarySpec)
    sql: str | None = None


# The eight reports with their titles and shipped summary specs.
MANIFEST = (
    ReportSpec(
        "sales_vs_target", "Mağaza Ciro (Dün)", 1,
        kpis=(KpiSpec("101 Ciro", "revenue", 0), KpiSpec("101 Müşteri", "customers", 0),
              KpiSpec("105 Sepet", "avg_basket", 4)),
        summary=SummarySpec(("revenue", "target"), "revenue", "target", "Hedef Gerçekleşme"),
    ),
    ReportSpec("inventory_valuation", "Depo Stok Değeri", 2,
               summary=SummarySpec(("stock_value",), delta=True)),
    ReportSpec("days_of_cover", "Stok Yeterliliği", 3,
               summary=SummarySpec(("total_cover",), delta=True)),
    ReportSpec("revenue_reconciliation", "Kasa ve Stok Defteri Ciro Karşılaştırması", 4),
    ReportSpec("order_fulfilment", "Mağaza Siparişlerinin Karşılanması", 5,
               summary=SummarySpec((), "delivered", "ordered", None, True)),
    ReportSpec("top_products_by_revenue", "Ciroya Göre İlk Beş Ürün", 6),
    ReportSpec("top_products_by_quantity", "Adede Göre İlk Beş Ürün", 7),
    ReportSpec("receipts_without_order", "Siparişe Bağlı Olmayan Mal Girişi", 8),
)


@dataclass(frozen=True)
class Profile:
    """A named briefing: a subset of the manifest (empty means every report)."""

    id: str = DEFAULT_PROFILE
    name: str = "Genel"
    reports: tuple[str, ...] = ()
