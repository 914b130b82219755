"""The alert stream over made-up ledger files that arrive one by one, with stops in between."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.streaming.query import StreamingQuery

from clearstock.config import CampaignConfig
from clearstock.schemas import MOVEMENTS
from clearstock.streaming.cover_alerts import NO_TIER, _tier_watch, read_cover_alerts, run_cover_alerts
from fixtures import golden_tables, ts

RUN = CampaignConfig(run_date=datetime(2023, 10, 9), as_of=datetime(2023, 10, 9))

# id, item, direction, qty, status, recorded_at. Demand: C sells 1 a month; D sells nothing, so 0.01 counts.
ARRIVALS = [
    (1, "C", "I", "11.99", "1", "2023-01-01"),  # cover 11.99: no tier yet
    (2, "C", "I", "0.01", "1", "2023-01-02"),  # 12: tier 1
    (3, "D", "I", "0.3", "1", "2023-01-02"),  # 30: tier 2
    (2, "C", "I", "0.01", "1", "2023-01-02"),  # sent again
    (4, "C", "I", "30", "9", "2023-01-03"),  # void
    (5, "C", "I", None, "1", "2023-01-04"),
    (6, "C", "I", "24", "1", "2023-01-05"),  # 36: tier 3
    (7, "C", "S", "40", "1", "2023-01-05"),  # below 0: no tier
    (1, "C", "I", "11.99", "1", "2023-01-01"),  # sent again, batches later
    (8, "D", "S", "0.29", "1", "2023-01-06"),  # 1: no tier
]
EXPECTED = [
    (2, "C", Decimal("12"), Decimal("12"), None, 1),
    (3, "D", Decimal("0.3"), Decimal("30"), None, 2),
    (6, "C", Decimal("36"), Decimal("36"), 1, 3),
    (7, "C", Decimal("-4"), Decimal("-4"), 3, None),
    (8, "D", Decimal("0.01"), Decimal("1"), 2, None),
]


@pytest.mark.parametrize("per_file", [3, 10])
def test_restarts_neither_lose_nor_repeat_alerts(spark, scratch, per_file):
    t = golden_tables(spark)
    demand = spark.createDataFrame([("C", 2023, 6, Decimal(4))], "item_id string, year int, month int, qty decimal(18,4)")
    for start in range(0, len(ARRIVALS), per_file):
        rows = [
            (i, item, "F0", way, qty and Decimal(qty), status, "12", ts("2022-01-01"), ts(at), None)
            for i, item, way, qty, status, at in ARRIVALS[start : start + per_file]
        ]
        spark.createDataFrame(rows, MOVEMENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/ledger")
        for _ in range(2):  # the second call finds nothing new
            run_cover_alerts(
                spark, f"{scratch}/ledger", demand, t.tiers, f"{scratch}/alerts", f"{scratch}/checkpoint", RUN
            )
    found = read_cover_alerts(spark, f"{scratch}/alerts").drop("recorded_at").collect()
    assert sorted(tuple(r) for r in found) == EXPECTED


def arrived(spark, folder, rows):
    """Writes ledger rows of id, item, quantity and recorded_at, and returns a demand table without that item."""
    made = [(i, item, "F0", "I", Decimal(qty), "1", "12", ts("2022-01-01"), at and ts(at), None) for i, item, qty, at in rows]
    spark.createDataFrame(made, MOVEMENTS).coalesce(1).write.parquet(folder)
    return spark.createDataFrame([("C", 2023, 6, Decimal(4))], "item_id string, year int, month int, qty decimal(18,4)")


def test_movements_without_a_time_or_item(spark, scratch):
    """Movements without a time come last and keep none; those without an item are followed together."""
    rows = [(1, "E", "0.18", None), (2, "E", "0.12", "2023-01-01 10:00:00.000001"), (3, None, "0.12", "2023-01-02")]
    demand = arrived(spark, f"{scratch}/ledger", rows)
    run_cover_alerts(
        spark, f"{scratch}/ledger", demand, golden_tables(spark).tiers, f"{scratch}/alerts", f"{scratch}/checkpoint", RUN
    )
    found = read_cover_alerts(spark, f"{scratch}/alerts").select("movement_id", "item_id", "recorded_at", "tier_before", "tier_after")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "E", None, 1, 2),
        (2, "E", datetime(2023, 1, 1, 10, 0, 0, 1), None, 1),
        (3, None, datetime(2023, 1, 2), None, 1),
    ]


def test_movements_join_demand_where_their_state_is(spark, scratch, monkeypatch):
    """Movements are dealt by id and by item group, and not once more for the join with demand."""
    demand = arrived(spark, f"{scratch}/ledger", [(1, "E", "0.12", "2023-01-01")])
    plans, wait = [], StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", lambda query: (wait(query), plans.append(query._jsq.explainInternal(False)))
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run_cover_alerts(
            spark, f"{scratch}/ledger", demand, golden_tables(spark).tiers, f"{scratch}/alerts", f"{scratch}/checkpoint", RUN
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    movements = plans[0].split("SortMergeJoin")
    assert "Exchange" not in movements[0]
    assert movements[1].count("Exchange hashpartitioning(movement_id") == 1


class HeldValue:
    """A state value kept in memory, in place of Spark's store."""

    value = None
    exists = lambda self: self.value is not None
    get = lambda self: self.value

    def getValueState(self, name, schema):
        return self

    def update(self, value):
        self.value = value


def test_one_call_follows_many_items():
    """Large catalogues would otherwise cost a Python call and a state lookup per item."""
    watch = _tier_watch([(12, 23, 1), (24, 99, 2)])
    watch.init(HeldValue())

    def arrive(*rows):
        made = pd.DataFrame(rows, columns=["movement_id", "item_id", "recorded_at", "change"])
        made = made.assign(recorded_at=pd.to_datetime(made["recorded_at"]), change=made["change"] * 10_000, average=100)
        found = pd.concat(watch.handleInputRows((0,), iter([made[:2], made[2:]]), None))
        found["stock"] = found["stock_units"] // 10_000
        return sorted(zip(*[found[c].tolist() for c in ("movement_id", "item_id", "stock", "tier_before", "tier_after")]))

    first = [(3, "A", "2023-01-03", 12), (2, "B", "2023-01-01", 13), (1, "A", "2023-01-02", 12), (4, None, "2023-01-01", 5)]
    assert arrive(*first) == [(1, "A", 12, NO_TIER, 1), (2, "B", 13, NO_TIER, 1), (3, "A", 24, 1, 2)]
    second = [(5, "C", "2023-01-04", 12), (6, None, "2023-01-04", 7), (7, "A", "2023-01-04", -12)]
    assert arrive(*second) == [(5, "C", 12, NO_TIER, 1), (6, None, 12, NO_TIER, 1), (7, "A", 12, 2, 1)]
