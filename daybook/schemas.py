"""Declared schemas of the twelve source tables."""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

MONEY = "decimal(18,2)"
RATE = "decimal(18,4)"

_DDL = {
    "movements": (
        "line_id bigint, day date, sku string, direction int, kind int, return_flag int, "
        "doc_type int, quantity decimal(18,2), amount decimal(18,2), discount decimal(18,2), "
        "in_location int, out_location int, doc_series string, doc_number bigint, "
        "account string, order_uid string, updated_at timestamp_ntz"
    ),
    "pos_receipts": (
        "receipt_id bigint, store int, day string, status string, doc_type string, "
        "receipt_no string, gross decimal(18,2), vat decimal(18,2), created_at timestamp_ntz"
    ),
    "sales_targets": "day date, store int, category string, amount decimal(18,2)",
    "purchase_terms": (
        "term_id bigint, sku string, doc_date date, valid_from date, created_at timestamp_ntz, "
        "doc_series string, account string, gross_price decimal(18,2), rate1 decimal(18,4), "
        "rate2 decimal(18,4), rate3 decimal(18,4), rate4 decimal(18,4), rate5 decimal(18,4), "
        "sale_price decimal(18,2)"
    ),
    "transfer_orders": (
        "order_line_id bigint, day date, sku string, from_location int, to_location int, "
        "ordered decimal(18,2), delivered decimal(18,2), closed boolean"
    ),
    "products": (
        "sku string, name string, unit string, department string, main_group string, "
        "sub_group string, inactive boolean"
    ),
    "departments": "code string, name string",
    "main_groups": "code string, name string",
    "sub_groups": "code string, name string",
    "product_locations": "sku string, location int, place_code string",
    "accounts": "code string, name string",
    "locations": "location int, name string",
}

SOURCE_TABLES = tuple(_DDL)

# Tables that only some extracts hold; reports that need them read them on demand.
EXTRA_TABLES = ("receipt_lines",)
_DDL["receipt_lines"] = (
    "receipt_id bigint, line_no int, sku string, status string, quantity decimal(18,2), "
    "amount decimal(18,2), vat decimal(18,2)"
)


def schema_of(table: str) -> StructType:
    """The declared StructType of a source table."""
    return _parse_datatype_string(_DDL[table])


def ddl_of(table: str) -> str:
    return _DDL[table]
