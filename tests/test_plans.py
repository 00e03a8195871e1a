"""Plan checks: the reports run as JVM expressions only, and the version merge limits
rows per line before its shuffle."""

import pytest

from daybook import jobs

REPORTS = (
    "sales_vs_target", "inventory_valuation", "days_of_cover", "revenue_reconciliation", "order_fulfilment",
    "top_products_by_revenue", "top_products_by_quantity", "receipts_without_order",
    "sales_vs_target_backfill", "inventory_valuation_backfill", "days_of_cover_backfill",
    "order_fulfilment_backfill", "reconciliation_backfill", "closing_stock_by_day", "daily_product_store_sales",
    "store_net_sales_pivot", "approx_top_sellers", "basket_value_quantiles", "late_receipt_counts",
    "clean_numeric_text", "display_format", "preview_rows",
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_version_merge_limits_before_shuffle(spark, sf0001):
    plan = physical_plan(jobs.current_ledger(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
