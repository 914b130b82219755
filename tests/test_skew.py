"""A key holding a large share of the rows is split across tasks, and results stay exact.

The inputs are built here and made up for the tests: one sales document holds a
third of all lines and one item a third of the ledger, with re-sent copies
mixed in. Broadcasting is switched off so the joins must shuffle, and the skew
thresholds are lowered to the size of these tables; adaptive execution must
then split the busy key, and the rows must equal a brute-force reckoning.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from clearstock.config import DEFAULT_CONFIG
from clearstock.operators import ledger, sales
from clearstock.schemas import MOVEMENTS, PRICES, SALES_DOC_LINES, SALES_DOCS

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
    # Tables this small would otherwise be coalesced into one map task, and a
    # partition written by one task cannot be split; large inputs never are.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_session(spark):
    saved = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_and_plan(df):
    """Collect through the frame's own execution, then read its final adaptive plan."""
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_busy_document_is_split_and_lines_stay_whole(skew_session):
    spark = skew_session
    issued = datetime(2024, 3, 1, 10, 30)
    docs = [("01", "F001", n, issued, "1", "S", Decimal("3.500000")) for n in range(1, 301)]
    docs += docs[:5]  # re-sent headers
    lines = [("01", "F001", 1, i, f"IT{i % 7}", Decimal("1.0000"), Decimal("2.0000")) for i in range(1, 3001)]
    lines += [
        ("01", "F001", n, i, f"IT{(n + i) % 7}", Decimal(i), Decimal("1.5000"))
        for n in range(2, 301)
        for i in range(1, 21)
    ]
    lines += lines[:40] + lines[-40:]  # re-sent lines
    lines += [("01", "F001", 999, 1, "IT0", Decimal("1.0000"), None)]  # no header
    result = sales.sales_detail(
        spark.createDataFrame(docs, SALES_DOCS), spark.createDataFrame(lines, SALES_DOC_LINES), DEFAULT_CONFIG
    )
    rows, plan = run_and_plan(result)

    headers = {d[:3]: d for d in docs}
    expected = {
        (t, s, n, line_no, headers[(t, s, n)][3], "1", "S", Decimal("3.500000"), item, qty, amount)
        for (t, s, n, line_no, item, qty, amount) in set(lines)
        if (t, s, n) in headers
    }
    assert "skew=true" in plan
    assert len(rows) == len(expected) == 3000 + 299 * 20
    assert {tuple(r) for r in rows} == expected


def test_busy_item_is_split_in_the_valued_ledger(skew_session):
    spark = skew_session
    moved = datetime(2023, 5, 2)
    rows_in = []
    for m in range(1, 6001):
        item = "HOT" if m % 3 == 0 else f"IT{m % 400}"
        direction = "S" if m % 5 == 0 else "I"
        rows_in.append((m, item, "F0", direction, Decimal(m % 17), "1", "11", moved, moved, f"R{m}"))
    rows_in += rows_in[:30]  # re-sent batch
    prices = [("HOT", Decimal("2.5000"))] + [(f"IT{k}", Decimal(k)) for k in range(0, 400, 2)]
    result = ledger.valued_ledger(
        spark.createDataFrame(rows_in, MOVEMENTS), spark.createDataFrame(prices, PRICES), DEFAULT_CONFIG
    )
    rows, plan = run_and_plan(result.select("movement_id", "item_id", "signed_qty", "net_price", "value"))

    price = dict(prices)
    expected = set()
    for m, item, _, direction, qty, *_ in set(rows_in):
        signed = -qty if direction == "S" else qty
        unit = price.get(item)
        expected.add((m, item, signed, unit, None if unit is None else signed * unit))
    assert "skew=true" in plan
    assert len(rows) == len(expected) == 6000
    assert {tuple(r) for r in rows} == expected


def test_single_item_valuation_broadcasts_one_price_row(skew_session):
    spark = skew_session
    moved = datetime(2023, 5, 2)
    rows_in = [
        (m, "HOT" if m % 2 else "OTHER", "F0", "I", Decimal(1), "1", "11", moved, moved, None) for m in range(1, 501)
    ]
    prices = [("HOT", Decimal("2.5000")), ("OTHER", Decimal("1.0000"))]
    result = ledger.valued_ledger(
        spark.createDataFrame(rows_in, MOVEMENTS), spark.createDataFrame(prices, PRICES), DEFAULT_CONFIG, item_id="HOT"
    )
    rows, plan = run_and_plan(result)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(rows) == 250 and {r.net_price for r in rows} == {Decimal("2.5000")}
