"""Daily reports on a few rows made up for the test, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from daybook.config import ZERO_GUID
from daybook.operators import pricing
from daybook.plans import orders, products, sales
from daybook.schemas import ddl_of, schema_of
from daybook.sources.tables import Tables

DAY = dt.date(2025, 3, 1)
NOON = dt.datetime(2025, 3, 1, 12)
NEXT = DAY + dt.timedelta(days=1)


def table(spark, name, rows):
    """A source table from dicts; columns left out are null."""
    columns = schema_of(name).names
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ddl_of(name))


@pytest.fixture
def tables(spark):
    t = Tables(spark, "not read")
    t.departments = table(spark, "departments", [{"code": "100", "name": "Food"}])
    t.main_groups = table(spark, "main_groups", [{"code": "100.10", "name": "Dry"}, {"code": "200.30", "name": "Greens"}])
    t.sub_groups = table(spark, "sub_groups", [])
    t.locations = table(spark, "locations", [{"location": 101, "name": "A"}, {"location": 102, "name": "B"}])
    t.accounts = table(spark, "accounts", [{"code": "S", "name": "Supplier"}])
    t.product_locations = table(spark, "product_locations", [])
    t.products = table(spark, "products", [
        {"sku": "1", "name": "Rice", "unit": "kg", "department": "100", "main_group": "100.10"},
        {"sku": "2", "name": "Leek", "unit": "kg", "department": "200", "main_group": "200.30"},
        {"sku": "3", "name": "Misc", "unit": "pc", "department": "100"}])
    return t


def line(line_id, codes, quantity, amount=0, discount=0, **more):
    direction, kind, return_flag, doc_type = codes
    return {"line_id": line_id, "day": DAY, "sku": "1", "direction": direction, "kind": kind,
            "return_flag": return_flag, "doc_type": doc_type, "quantity": D(quantity), "amount": D(amount),
            "discount": D(discount), "in_location": 101, "out_location": 101, "account": "S", "doc_series": "X",
            "doc_number": 7, "order_uid": "0", "updated_at": NOON} | more


SALE, RETURN, RECEIPT = (1, 1, 0, 1), (0, 1, 1, 3), (0, 0, 0, 13)


def test_sales_against_target(spark, tables):
    receipts = [("0", "EA", "118", "18"), ("0", "EF", "59", "9"), ("0", "2", "23.60", "3.60"), ("1", "EA", "999", "0")]
    tables.pos_receipts = table(spark, "pos_receipts", [
        {"receipt_id": i, "store": 101, "day": "01.03.2025", "status": status, "doc_type": kind, "receipt_no": str(i),
         "gross": D(gross), "vat": D(vat), "created_at": NOON} for i, (status, kind, gross, vat) in enumerate(receipts)])
    tables.sales_targets = table(spark, "sales_targets", [
        {"day": DAY, "store": 101, "category": c, "amount": D(a)} for c, a in (("x", "199.60"), ("y", "200.20"))])
    first, *others = [tuple(r)[1:] for r in sales.sales_vs_target(tables, NEXT).collect()]
    assert first == (101, D("150.00"), 400, D("37.50"), 3, D("50.00"))
    assert len(others) == 4 and all(not any(r[1:]) for r in others)


def test_size_of_a_revenue_gap(spark):
    gaps = spark.createDataFrame([(D("99.99"),), (D("100"),), (D("-5000"),), (D("5000.01"),)], "gap decimal(18,2)")
    found = [r[0] for r in gaps.select(sales.reconciliation_status(gaps["gap"])).collect()]
    assert found == [sales.STATUS_OK, sales.STATUS_MINOR, sales.STATUS_MINOR, sales.STATUS_ALERT]


def test_fill_rate_of_the_total_is_weighted(spark, tables):
    tables.transfer_orders = table(spark, "transfer_orders", [
        {"order_line_id": 1, "day": DAY, "sku": "1", "to_location": 101, "ordered": D(100), "delivered": D(80), "closed": True},
        {"order_line_id": 2, "day": DAY, "sku": "1", "to_location": 102, "ordered": D(10), "delivered": D(10), "closed": False}])
    rows = orders.order_fulfilment(tables, NEXT).collect()
    assert [(r.is_total, r.fill_pct, r.remaining) for r in rows] == [
        (False, D("80.00"), 0), (False, D("100.00"), 0), (True, D("81.82"), 0)]


def test_best_sellers_by_revenue_and_by_quantity(spark, tables):
    tables.movements = table(spark, "movements", [line(1, SALE, 3, 30, 3), line(2, RETURN, 1, 10, 1)])
    (by_revenue,) = products.top_products_by_revenue(tables, NEXT).collect()
    assert (by_revenue.quantity, by_revenue.revenue) == (2, 18)
    (by_quantity,) = products.top_products_by_quantity(tables, NEXT).collect()
    assert (by_quantity.quantity, by_quantity.revenue) == (3, 81)


def test_goods_received_without_an_order(spark, tables):
    tables.movements = table(spark, "movements", [
        line(1, RECEIPT, 5, order_uid=ZERO_GUID), line(2, RECEIPT, 5, order_uid=ZERO_GUID),
        line(3, RECEIPT, 6, order_uid=None), line(4, RECEIPT, 7, order_uid=ZERO_GUID, sku="2"),
        line(5, RECEIPT, 8, order_uid=ZERO_GUID, sku="3")])
    (row,) = products.receipts_without_order(tables, NEXT).collect()
    assert (row["product"], row.quantity, row.supplier) == ("Rice", 5, "Supplier")


def test_purchase_price_and_ties(spark):
    def term(term_id, sku, series, price, days=0, **rates):
        return {"term_id": term_id, "sku": sku, "doc_date": DAY + dt.timedelta(days), "valid_from": DAY, "created_at": NOON,
                "doc_series": series, "gross_price": D(price)} | {r: D(0) for r in pricing.RATE_COLUMNS} | rates

    terms = table(spark, "purchase_terms", [
        term(1, "1", "STD", 100, rate1=D(10), rate2=D(5)), term(2, "1", "dvr1", 80, days=9), term(3, "1", None, 70, days=9),
        term(4, "1", "STD", 60, days=-1),
        term(5, "2", "STD", 10), term(6, "2", "STD", 20), term(7, "2", "STD", 20), term(8, "2", "DEMO", 30)])
    newest = {r.sku: (r.term_id, r.net_price) for r in pricing.latest_purchase_price(terms).collect()}
    assert newest == {"1": (1, D("85.50")), "2": (7, D("20"))}
    assert [tuple(r) for r in pricing.price_version_ties(terms).collect()] == [("2", 3, 2)]
