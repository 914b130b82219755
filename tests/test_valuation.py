"""The valued ledger against a plain walk over each item's movements."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from clearstock import jobs
from clearstock.operators.valuation import moving_average_ledger
from clearstock.runs import STANDARD_RUN
from clearstock.schemas import INPUT_SCHEMAS
from helpers import data_dir


def walked(movements, costs) -> dict:
    """movement_id to (signed quantity, balance, average, value), one movement after the other."""
    ledgers = defaultdict(dict)
    for m in movements:
        if m["status"] not in (None, "", "9"):
            ledgers[m["item_id"], m["warehouse_id"] or None][m["movement_id"]] = m
    found = {}
    for ledger in ledgers.values():
        balance, average = Decimal(0), None
        for m in sorted(ledger.values(), key=lambda m: (m["moved_at"], m["movement_id"])):
            qty = m["qty"] or Decimal(0)
            qty = -qty if m["direction"] == "S" else qty
            cost = costs.get(m["movement_id"])
            if qty > 0 and cost is not None:
                if balance <= 0 or average is None:
                    average = float(cost)
                else:
                    average = (float(balance) * average + float(qty) * float(cost)) / float(balance + qty)
            balance += qty
            found[m["movement_id"]] = (qty, balance, average, None if average is None else float(balance) * average)
    return found


def assert_walked(rows, movements, costs) -> None:
    expected = walked(movements, costs)
    assert len(rows) == len(expected)
    for r in rows:
        qty, balance, average, value = expected[r["movement_id"]]
        assert (r["signed_qty"], r["balance_qty"]) == (qty, balance)
        assert r["average_cost"] == (None if average is None else pytest.approx(average, rel=1e-9))
        assert r["balance_value"] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9))


def test_a_busy_ledger_runs_over_many_partitions(spark):
    rng = random.Random(3)
    rows, costs = [], {}
    for i in range(600):
        item = rng.choice(["A", "A", "A", "B", "C"])
        moved = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(200))
        qty = rng.choice([None, Decimal(0), Decimal(-2), *[Decimal(n) / 4 for n in range(1, 40)]])
        warehouse = rng.choice(["F0", "F0", "F0", None, ""])
        row = (i, item, warehouse, rng.choice("IIS"), qty, rng.choice("11119"), "11", moved, moved, None)
        rows += [row] * rng.choice([1, 1, 2])
        if rng.random() < 0.4:
            costs[i] = rng.choice([None, Decimal(0), Decimal(rng.randrange(1, 900)) / 100])
    movements = spark.createDataFrame(rows, INPUT_SCHEMAS["movements"])
    receipt_costs = spark.createDataFrame(list(costs.items()), INPUT_SCHEMAS["receipt_costs"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        valued = moving_average_ledger(movements, receipt_costs, STANDARD_RUN)
        assert valued.rdd.getNumPartitions() > 4
        assert_walked(valued.collect(), [r.asDict() for r in movements.collect()], costs)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_movements_give_no_rows(spark):
    empty = [spark.createDataFrame([], INPUT_SCHEMAS[name]) for name in ("movements", "receipt_costs")]
    assert moving_average_ledger(*empty, STANDARD_RUN).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_ledger_can_be_read_again(spark, folder, scratch):
    tables = str(data_dir() / folder)
    stored = jobs.valued_ledger(spark, tables, store_dir=scratch)
    movements = spark.read.parquet(f"{tables}/movements.parquet").drop("doc_ref").collect()
    costs = {r["movement_id"]: r["unit_cost"] for r in spark.read.parquet(f"{tables}/receipt_costs.parquet").collect()}
    assert_walked(stored.collect(), [r.asDict() for r in movements], costs)
