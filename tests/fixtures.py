"""Small input tables for the golden cases.

Every row here is made up for the tests: item codes A-L, invented prices,
movements, consumption and sales documents chosen so that each row pins one
rule of the campaign (window edges, rounding, void and missing codes, receipts
at the cutoff, cover past the last band, and so on).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from clearstock.sources.tables import FrameTables


def ts(text: str | None):
    if not text:
        return None
    return datetime.fromisoformat(text)


def dec(text: str | None):
    return Decimal(text) if text not in (None, "") else None


TIERS = [(1, 12, "Slow", 10, "1.00"), (2, 24, "Very slow", 20, "2.50"), (3, 36, "Dormant", None, "5.00")]
GROUPS = [(1, "Gaskets"), (7, "Tools")]
LINES = [("L1", "Head", 1), ("L7", "Hand", 7), ("L11", "Seals", 11)]
ITEM_LINES = {c: "L1" for c in "ABCDEFGHIJKL"} | {"I": "L11", "K": "L7", "L": "L99"}
PRICES = {"A": "2.5", "B": "10"} | {c: "1" for c in "CEFGHIJKL"}

# item, warehouse, direction, qty, status, type, moved_at
MOVEMENTS = [
    ("A", "F0", "I", "150", "1", "11", "2022-05-01"),
    ("A", "F0", "S", "30", "1", "21", "2023-10-09"),
    ("B", "F0", "I", "94", "1", "17", "2022-12-31 23:59:59"),
    ("C", "F0", "I", "100", "1", "11", "2023-01-01"),
    ("D", "F0", None, "5", "1", "12", "2022-05-01"),
    ("E", "F0", "I", "40", "1", "12", "2022-05-01"),
    ("E", "F0", "I", "60", None, "12", "2022-05-01"),
    ("E", "F0", "I", "500", "9", "11", "2023-03-01"),
    ("F", "F0", "I", "10", "1", "12", "2022-05-01"),
    ("F", "F1", "I", "70", None, "11", "2023-03-01"),
    ("G", "F0", "I", "10", "1", "12", "2022-05-01"),
    ("H", "F0", "I", "100000", "1", "12", "2022-05-01"),
    ("I", "F0", "I", "50", "1", "12", "2022-05-01"),
    ("I", "F0", "I", "30", "1", "17", "2023-11-01"),
    ("J", "F0", "I", "10", "1", "12", "2022-05-01"),
    ("J", "F0", "S", "10", "1", "21", "2022-06-01"),
    ("K", "F0", "I", "10", "1", "12", "2022-05-01"),
    ("L", "F0", "I", "10", "1", "12", "2022-05-01"),
]

CONSUMPTION = [
    ("A", 2022, 7, "99"),
    ("A", 2023, 5, "99"),
    ("A", 2023, 6, "10"),
    ("A", 2023, 9, "10"),
    ("A", 2023, 10, "99"),
    ("B", 2023, 7, "16"),
    ("C", 2023, 7, "4"),
    ("E", 2023, 8, "4"),
    ("F", 2023, 8, "-8"),
    ("G", 2023, 8, "4.02"),
    ("I", 2023, 8, "0"),
]

SALES_DOCS = [
    ("01", "X", 1, "2023-06-01", None, "D", "3.7"),
    ("03", "X", 1, "2023-07-15", "1", "S", "3"),
    ("01", "Y", 1, "2023-09-30", "1", "S", None),
    ("01", "X", 2, "2023-09-30 10:00:00", "1", "D", "3.7"),
    ("01", "X", 3, "2023-08-01", "9", "D", "3.7"),
    ("07", "X", 1, "2023-08-01", "1", "D", "3.7"),
    ("01", "X", 4, "2023-08-01", "1", "D", "3.7"),
]

SALES_LINES = [
    ("01", "X", 1, 1, "A", "4", "100"),
    ("03", "X", 1, 1, "A", "1", "10"),
    ("03", "X", 1, 2, "A", "1", "10"),
    ("01", "Y", 1, 1, "A", "2", "50"),
    ("01", "X", 2, 1, "A", "100", "100"),
    ("01", "X", 3, 1, "A", "100", "100"),
    ("07", "X", 1, 1, "A", "4", "40"),
    ("01", "X", 4, 1, "B", "16", "160"),
]


def movement_rows(rows=MOVEMENTS):
    return [
        (i + 1, item, wh, d, dec(q), st, mt, ts(at), ts(at), None)
        for i, (item, wh, d, q, st, mt, at) in enumerate(rows)
    ]


def golden_tables(spark, **overrides) -> FrameTables:
    frames = {
        "tiers": spark.createDataFrame(
            [(a, b, c, d, dec(e)) for a, b, c, d, e in TIERS],
            "tier_id int, min_months int, tier_name string, discount int, bonus decimal(6,2)",
        ),
        "product_groups": spark.createDataFrame(GROUPS, "group_id int, group_name string"),
        "product_lines": spark.createDataFrame(LINES, "line_id string, line_name string, group_id int"),
        "products": spark.createDataFrame(
            [(c, f"Item {c}", line) for c, line in ITEM_LINES.items()],
            "item_id string, item_name string, line_id string",
        ),
        "prices": spark.createDataFrame(
            [(c, dec(p)) for c, p in PRICES.items()], "item_id string, net_price decimal(14,4)"
        ),
        "movements": spark.createDataFrame(
            movement_rows(),
            "movement_id bigint, item_id string, warehouse_id string, direction string, qty decimal(18,4), "
            "status string, movement_type string, moved_at timestamp_ntz, recorded_at timestamp_ntz, doc_ref string",
        ),
        "movement_types": spark.createDataFrame(
            [("11", "Purchase"), ("17", "Production"), ("21", "Issue")],
            "movement_type string, movement_type_name string",
        ),
        "consumption": spark.createDataFrame(
            [(i, y, m, dec(q)) for i, y, m, q in CONSUMPTION],
            "item_id string, year int, month int, qty decimal(18,4)",
        ),
        "sales_docs": spark.createDataFrame(
            [(a, b, c, ts(d), e, f, dec(g)) for a, b, c, d, e, f, g in SALES_DOCS],
            "doc_type string, series string, doc_no bigint, issued_at timestamp_ntz, status string, "
            "currency string, fx_rate decimal(12,6)",
        ),
        "sales_doc_lines": spark.createDataFrame(
            [(a, b, c, d, e, dec(f), dec(g)) for a, b, c, d, e, f, g in SALES_LINES],
            "doc_type string, series string, doc_no bigint, line_no int, item_id string, "
            "qty decimal(18,4), net_amount decimal(18,4)",
        ),
        "balances": spark.createDataFrame(
            [("A", "F0", dec("120")), ("B", "F0", dec("90"))], "item_id string, warehouse_id string, stock decimal(18,4)"
        ),
    }
    frames.update(overrides)
    return FrameTables(spark, **frames)
