"""Declared schemas of the input tables and of the stored campaign."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def D(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = struct(("item_id", S), ("item_name", S), ("line_id", S))
PRODUCT_LINES = struct(("line_id", S), ("line_name", S), ("group_id", I))
PRODUCT_GROUPS = struct(("group_id", I), ("group_name", S))
MOVEMENT_TYPES = struct(("movement_type", S), ("movement_type_name", S))
MOVEMENTS = struct(
    ("movement_id", L),
    ("item_id", S),
    ("warehouse_id", S),
    ("direction", S),
    ("qty", D(18, 4)),
    ("status", S),
    ("movement_type", S),
    ("moved_at", TS),
    ("recorded_at", TS),
    ("doc_ref", S),
)
RECEIPT_COSTS = struct(("movement_id", L), ("unit_cost", D(14, 4)))
CONSUMPTION = struct(("item_id", S), ("year", I), ("month", I), ("qty", D(18, 4)))
SALES_DOCS = struct(
    ("doc_type", S),
    ("series", S),
    ("doc_no", L),
    ("issued_at", TS),
    ("status", S),
    ("currency", S),
    ("fx_rate", D(12, 6)),
)
SALES_DOC_LINES = struct(
    ("doc_type", S),
    ("series", S),
    ("doc_no", L),
    ("line_no", I),
    ("item_id", S),
    ("qty", D(18, 4)),
    ("net_amount", D(18, 4)),
)
PRICES = struct(("item_id", S), ("net_price", D(14, 4)))
BALANCES = struct(("item_id", S), ("warehouse_id", S), ("stock", D(18, 4)))
TIERS = struct(
    ("tier_id", I),
    ("min_months", I),
    ("tier_name", S),
    ("discount", I),
    ("bonus", D(6, 2)),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "product_lines": PRODUCT_LINES,
    "product_groups": PRODUCT_GROUPS,
    "movement_types": MOVEMENT_TYPES,
    "movements": MOVEMENTS,
    "receipt_costs": RECEIPT_COSTS,
    "consumption": CONSUMPTION,
    "sales_docs": SALES_DOCS,
    "sales_doc_lines": SALES_DOC_LINES,
    "prices": PRICES,
    "balances": BALANCES,
    "tiers": TIERS,
}

# Code columns in which the empty string means "no value".
BLANK_CODES: dict[str, tuple[str, ...]] = {
    "movements": ("warehouse_id", "direction", "status", "movement_type"),
    "sales_docs": ("status", "currency"),
}

# Primary keys of the tables that have one.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "tiers": ("tier_id",),
    "prices": ("item_id",),
    "products": ("item_id",),
    "product_lines": ("line_id",),
    "product_groups": ("group_id",),
    "movement_types": ("movement_type",),
    "movements": ("movement_id",),
    "sales_docs": ("doc_type", "series", "doc_no"),
    "sales_doc_lines": ("doc_type", "series", "doc_no", "line_no"),
}

# The stored campaign table: column, type, and the stored width. A string width
# is a length in characters; a number width is (precision, scale) of the
# stored decimal, integer columns included.
CAMPAIGN_COLUMNS: tuple[tuple[str, T.DataType, tuple[int, int] | int], ...] = (
    ("item_id", S, 30),
    ("item_name", S, 100),
    ("line_id", S, 4),
    ("line_name", S, 80),
    ("group_id", I, (3, 0)),
    ("group_name", S, 80),
    ("stock", D(12, 2), (12, 2)),
    ("avg_qty", D(12, 2), (12, 2)),
    ("net_price", D(14, 4), (14, 4)),
    ("last_receipt_at", TS, 0),
    ("cover_months", D(12, 2), (12, 2)),
    ("demand_12m", D(12, 2), (12, 2)),
    ("demand_24m", D(12, 2), (12, 2)),
    ("demand_36m", D(12, 2), (12, 2)),
    ("excess_qty", D(12, 2), (12, 2)),
    ("excess_value", D(14, 4), (14, 4)),
    ("tier_id", I, (3, 0)),
    ("tier_name", S, 50),
    ("discount", I, (6, 0)),
    ("bonus", D(6, 2), (6, 2)),
)
CAMPAIGN = struct(*((name, dtype) for name, dtype, _ in CAMPAIGN_COLUMNS))
CAMPAIGN_NAMES: tuple[str, ...] = tuple(name for name, _, _ in CAMPAIGN_COLUMNS)

# Widths of the stored tier table.
TIER_WIDTHS: tuple[tuple[str, tuple[int, int] | int], ...] = (
    ("tier_id", (3, 0)),
    ("min_months", (4, 0)),
    ("tier_name", 50),
    ("discount", (6, 0)),
    ("bonus", (6, 2)),
)
TIER_REQUIRED: tuple[str, ...] = ("min_months", "tier_name", "bonus")
