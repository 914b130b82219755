"""Properties on random small inputs, checked against brute-force Python, and
invariants of the campaign over the test tables.

The random ledgers and tier tables are generated and made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clearstock import jobs
from clearstock.config import CampaignConfig
from clearstock.operators.ledger import stock_and_recent_receipt, stock_as_of
from clearstock.operators.tiers import tier_bands
from clearstock.schemas import MOVEMENTS, TIERS
from clearstock.streaming.ledger_stock import running_stock
from helpers import data_dir

AS_OF = datetime(2024, 6, 15)
CFG = CampaignConfig(run_date=AS_OF, as_of=AS_OF)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

movement = st.tuples(
    st.sampled_from(["A", "B", "JT 0000001 MX"]),
    st.sampled_from(["F0", "F0 ", "F1", "", None]),
    st.sampled_from(["I", "S", "", None]),
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=4, allow_nan=False)),
    st.sampled_from(["1", "9", "", None]),
    st.integers(min_value=-3, max_value=3),
)


def _rows(draws):
    rows = []
    for mid, (item, wh, direction, qty, status, day) in enumerate(draws):
        moved = AS_OF + timedelta(days=day)
        rows.append((mid, item, wh, direction, qty, status, "12", moved, moved, None))
    return rows


def _brute_stock(rows):
    totals, seen = {}, set()
    for mid, item, wh, direction, qty, status, _, moved, _, _ in rows:
        if mid in seen:
            continue
        seen.add(mid)
        if wh != "F0" or status in (None, "", "9") or moved > AS_OF:
            continue
        signed = None if qty is None else (-qty if direction == "S" else qty)
        current = totals.get(item, "none")
        if current == "none":
            totals[item] = signed
        elif signed is not None:
            totals[item] = signed if current is None else current + signed
    return totals


@SETTINGS
@given(draws=st.lists(movement, min_size=1, max_size=25), copies=st.lists(st.integers(0, 24), max_size=6))
def test_stock_as_of_matches_brute_force(spark, draws, copies):
    rows = _rows(draws)
    rows += [rows[i % len(rows)] for i in copies]  # re-sent exact copies
    df = spark.createDataFrame(rows, MOVEMENTS)
    got = {r.item_id: r.stock for r in stock_as_of(df, CFG).collect()}
    assert got == _brute_stock(rows)


CUTOFF = CFG.receipt_cutoff
typed_movement = st.tuples(
    st.sampled_from(["A", "B", "JT 0000001 MX"]),
    st.sampled_from(["F0", "F1", None]),
    st.sampled_from(["I", "S", None]),
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=4, allow_nan=False)),
    st.sampled_from(["1", "9", "", None]),
    st.sampled_from(["11", "12", "17"]),
    st.sampled_from([CUTOFF - timedelta(seconds=1), CUTOFF, AS_OF, AS_OF + timedelta(seconds=1)]),
)


def _typed_rows(draws, first_id=0):
    return [
        (first_id + mid, item, wh, direction, qty, status, mtype, moved, moved, None)
        for mid, (item, wh, direction, qty, status, mtype, moved) in enumerate(draws)
    ]


def _brute_position(rows):
    """Per item: stock of the counted rows (NULL without one) and the recent-receipt flag."""
    unique = {row[0]: row for row in rows}.values()
    stock, recent = {}, {}
    for _, item, wh, direction, qty, status, mtype, moved, _, _ in unique:
        if wh == "F0" and status not in (None, "", "9") and moved <= AS_OF:
            signed = None if qty is None else (-qty if direction == "S" else qty)
            current = stock.get(item)
            stock[item] = signed if current is None else current if signed is None else current + signed
            recent.setdefault(item, False)
        if mtype == "11" and moved >= CUTOFF and status != "9":
            recent[item] = True
            stock.setdefault(item, None)
    return {item: (stock[item], recent.get(item, False)) for item in stock}


def _position(spark, rows):
    df = spark.createDataFrame(rows, MOVEMENTS)
    return {r.item_id: (r.stock, r.recently_received) for r in stock_and_recent_receipt(df, CFG).collect()}


@SETTINGS
@given(draws=st.lists(typed_movement, min_size=1, max_size=25), copies=st.lists(st.integers(0, 24), max_size=6))
def test_one_scan_position_matches_brute_force(spark, draws, copies):
    rows = _typed_rows(draws)
    rows += [rows[i % len(rows)] for i in copies]  # re-sent exact copies
    assert _position(spark, rows) == _brute_position(rows)


@SETTINGS
@given(
    draws=st.lists(typed_movement, min_size=1, max_size=20),
    voids=st.lists(typed_movement, min_size=1, max_size=10),
)
def test_void_movements_never_change_stock(spark, draws, voids):
    rows = _typed_rows(draws)
    void_rows = [row[:5] + ("9",) + row[6:] for row in _typed_rows(voids, first_id=1000)]
    stock = {r.item_id: r.stock for r in stock_as_of(spark.createDataFrame(rows, MOVEMENTS), CFG).collect()}
    with_voids = spark.createDataFrame(rows + void_rows, MOVEMENTS)
    assert {r.item_id: r.stock for r in stock_as_of(with_voids, CFG).collect()} == stock
    assert _position(spark, rows + void_rows) == _position(spark, rows)


@SETTINGS
@given(draws=st.lists(movement, min_size=1, max_size=25), copies=st.lists(st.integers(0, 24), max_size=6))
def test_running_stock_counts_each_movement_once(spark, draws, copies):
    rows = _rows(draws)
    rows += [rows[i % len(rows)] for i in copies]
    df = spark.createDataFrame(rows, MOVEMENTS)
    got = {(r.item_id, r.warehouse_id): (r.stock, r.n_movements) for r in running_stock(df, CFG).collect()}
    expected: dict = defaultdict(lambda: [None, 0])
    seen = set()
    for mid, item, wh, direction, qty, status, *_ in rows:
        if mid in seen or status in (None, "", "9"):
            continue
        seen.add(mid)
        key = (item, None if wh == "" else wh)
        entry = expected[key]
        if qty is not None:
            signed = -qty if direction == "S" else qty
            entry[0] = signed if entry[0] is None else entry[0] + signed
        entry[1] += 1
    assert got == {k: (v[0], v[1]) for k, v in expected.items()}


@SETTINGS
@given(
    thresholds=st.lists(st.integers(min_value=0, max_value=120), min_size=1, max_size=6),
    covers=st.lists(st.integers(min_value=0, max_value=200), min_size=1, max_size=10),
)
def test_tier_bands_never_overlap_and_highest_id_wins_ties(spark, thresholds, covers):
    tiers = [(i + 1, m, f"T{i + 1}", None, Decimal("1")) for i, m in enumerate(thresholds)]
    bands = [tuple(r) for r in tier_bands(spark.createDataFrame(tiers, TIERS), CFG).collect()]
    for cover in covers:
        holding = [b[0] for b in bands if b[5] <= cover <= b[6]]
        assert len(holding) <= 1
        eligible = [t for t in tiers if t[1] <= cover]
        if eligible:
            best = max(t[1] for t in eligible)
            assert holding == [max(t[0] for t in eligible if t[1] == best)]
        else:
            assert holding == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaign_invariants_on_the_tables(spark, folder):
    """One row per item, in the campaign's groups, with positive stock and an excess never below zero."""
    rows = jobs.excess_campaign(spark, str(data_dir() / folder)).collect()
    ids = [r.item_id for r in rows]
    assert rows and len(ids) == len(set(ids))
    assert all(r.group_id in CFG.groups for r in rows)
    assert all(r.stock > 0 for r in rows)
    assert all(r.excess_qty is not None and r.excess_qty >= 0 for r in rows)
    assert all(r.excess_qty <= r.stock for r in rows if r.avg_qty >= 0)  # negative demand adds to the excess
