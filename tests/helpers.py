"""Where the test tables are, and comparison with DuckDB reference SQL row by row."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "products",
    "product_lines",
    "product_groups",
    "movement_types",
    "movements",
    "consumption",
    "sales_docs",
    "sales_doc_lines",
    "prices",
    "balances",
    "tiers",
)


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: Path | str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return Decimal(f"{value:.12g}").normalize()  # sums may round differently in the last digits
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual, expected, ordered: bool = False) -> tuple[bool, str]:
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    if a == e:
        return True, ""
    missing = [r for r in e if r not in a][:5]
    extra = [r for r in a if r not in e][:5]
    return False, f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
