"""Queries over time, rankings and look-alikes, on rows made up for the tests and worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from clearstock.config import CampaignConfig
from clearstock.operators import aliases, history, rates, series
from clearstock.plans import backtest, bundles, clearance, ranking
from fixtures import golden_tables, ts

RUN = CampaignConfig(run_date=datetime(2021, 6, 1), as_of=datetime(2021, 6, 1))
CONSUMPTION = "item_id string, year int, month int, qty decimal(18,4)"


def ledger(spark, rows):
    """item, direction, qty, moved_at, recorded_at; the last row is sent twice."""
    made = [
        (i, item, "F0", way, None if qty is None else Decimal(qty), "1", "12", ts(moved), ts(recorded), None)
        for i, (item, way, qty, moved, recorded) in enumerate(rows)
    ]
    return spark.createDataFrame(
        [*made, *made[-1:]],
        "movement_id bigint, item_id string, warehouse_id string, direction string, qty decimal(18,4), "
        "status string, movement_type string, moved_at timestamp_ntz, recorded_at timestamp_ntz, doc_ref string",
    )


def test_restated_stock(spark):
    rows = [
        ("A", "I", "10", "2021-01-05", "2021-01-06"),
        ("A", "S", "4", "2021-01-20", "2021-03-01"),  # late for February, known at 00:00 on 1 March
        ("A", "I", None, "2021-02-01", "2021-02-01 00:00:01"),  # moved exactly at a review, recorded after it
        ("B", "I", "7", "2021-03-31", "2022-01-01"),  # never known within these reviews
    ]
    found = history.restated_stock(ledger(spark, rows), RUN, date(2021, 2, 1), date(2021, 4, 1)).collect()
    assert sorted((r[1], r[0].month, int(r[2]), int(r[3]), r[4]) for r in found) == [
        ("A", 2, 10, 6, 2), ("A", 3, 6, 6, 0), ("A", 4, 6, 6, 0), ("B", 4, 0, 7, 1)
    ]


def test_stockout_periods(spark):
    rows = [
        ("A", "S", "2", "2021-01-01", "2021-01-01"),  # out from the start
        ("A", "S", "3", "2021-01-01 10:00:00", "2021-01-02"),
        ("A", "I", "9", "2021-01-03 12:00:00", "2021-01-04"),
        ("A", "S", "4", "2021-02-01", "2021-02-02"),  # out and back at the same instant: no period
        ("A", "I", "1", "2021-02-01", "2021-02-02"),
        ("A", "S", "1", "2021-03-01", "2021-03-02"),
        ("A", "S", "5", "2021-04-01", "2021-04-02"),  # still out at as_of
        ("B", "I", "5", "2021-04-01", "2021-04-02"),
    ]
    found = history.stockout_periods(ledger(spark, rows), RUN).collect()
    assert sorted(tuple(r) for r in found) == [
        ("A", datetime(2021, 1, 1), datetime(2021, 1, 3, 12), 2, Decimal("-5")),
        ("A", datetime(2021, 3, 1), None, 92, Decimal("-5")),
    ]


def test_stockout_periods_within_and_across_days(spark):
    rows = [
        ("A", "I", "1", "2021-01-01 08:00:00", "2021-01-01"),
        ("A", "S", "1", "2021-01-01 09:00:00", "2021-01-01"),  # out for an hour
        ("A", "I", "2", "2021-01-01 10:00:00", "2021-01-01"),
        ("A", "S", "1", "2021-01-01 11:00:00", "2021-01-01"),  # two at one instant
        ("A", "S", "1", "2021-01-01 11:00:00", "2021-01-01"),
        ("A", "S", "4", "2021-01-02 11:00:00", "2021-01-02"),  # out all day
        ("A", "I", "5", "2021-01-03 11:00:00", "2021-01-03"),
        ("A", "S", "1", "2021-01-03 12:00:00", "2021-01-03"),
        ("A", "I", "1", "2021-01-03 13:00:00", "2021-01-03"),
        ("B", "I", None, "2021-05-31", "2021-05-31"),  # no quantity: out from the start
        (None, "S", "1", "2021-01-01", "2021-01-01"),
        ("C", "I", "1", "2021-01-01", "2021-01-01"),
    ]
    found = history.stockout_periods(ledger(spark, rows), RUN)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", datetime(2021, 1, 1, 9), datetime(2021, 1, 1, 10), 0, Decimal("0")),
        ("A", datetime(2021, 1, 1, 11), datetime(2021, 1, 3, 11), 2, Decimal("-4")),
        ("A", datetime(2021, 1, 3, 12), datetime(2021, 1, 3, 13), 0, Decimal("0")),
        ("B", datetime(2021, 5, 31), None, 1, Decimal("0")),
    ]


def test_stockout_periods_read_the_ledger_once(spark, scratch):
    """Days' opening stocks and the periods come from the same scan and the same shuffle by item and day."""
    ledger(spark, [("A", "S", "2", "2021-01-01", "2021-01-01")]).write.parquet(scratch + "/ledger")
    found = history.stockout_periods(spark.read.parquet(scratch + "/ledger"), RUN)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert plan.count(" Exchange ") <= 5


def test_intermittent_demand_and_backtest(spark):
    rows = [("A", 2021, 2, 10), ("A", 2021, 2, 10), ("A", 2021, 3, -1), ("A", 2021, 5, 40), ("A", 2021, None, 99)]
    used = spark.createDataFrame([(i, y, m, Decimal(q)) for i, y, m, q in rows], CONSUMPTION)
    found = series.intermittent_demand(used, date(2021, 1, 1), date(2021, 2, 1), date(2021, 7, 1), date(2022, 2, 1)).collect()
    by_month = {r["review_date"].month: r for r in found}
    assert sorted(by_month) == [3, 4, 5, 6, 7]  # nothing sold before February's review
    assert tuple(by_month[3])[2:] == (20.0, 2.0, 120.0, Decimal("60.00"), Decimal("39"))  # 12 * 20 / 4
    size, interval = 20 + 0.1 * (40 - 20), 2 + 0.1 * (3 - 2)
    assert by_month[6]["forecast_12m"] == pytest.approx(12 * size / interval)
    assert by_month[6]["fixed_12m"] == Decimal("177.00")  # (20 - 1 + 0 + 40) / 4 = 14.75 a month
    assert by_month[4]["actual_12m"] is None  # its year is not over


def test_backtest_runs_with_the_forecast(spark):
    t = golden_tables(spark)
    cfg = CampaignConfig(run_date=datetime(2023, 10, 9), as_of=datetime(2023, 10, 9))
    months = date(2023, 9, 1), date(2023, 10, 1)
    forecast = series.intermittent_demand(t.consumption, date(2022, 1, 1), *months, months[1])
    fixed = {(r[0], r[1]): r for r in backtest.excess_backtest(t, cfg, *months).collect()}
    found = {(r[0], r[1]): r for r in backtest.excess_backtest(t, cfg, *months, forecast=forecast).collect()}
    assert fixed.keys() == found.keys()
    b = found[date(2023, 10, 1), "B"]  # 16 sold in July 2023, the 19th month: 12 * 16 / 19
    assert (b["demand_12m"], b["excess_qty"]) == (Decimal("10.11"), Decimal("83.89"))
    assert fixed[date(2023, 10, 1), "B"]["demand_12m"] == 48
    assert found[date(2023, 10, 1), "H"]["demand_12m"] == 0  # never sold


def test_demand_shifts(spark):
    rows = [("A", m, 5) for m in (1, 2)] + [("A", m, 1) for m in (3, 4)] + [("B", m, 3) for m in range(1, 5)] + [("C", 2, 4), ("C", 9, 7)]
    used = spark.createDataFrame([(i, 2021, m, Decimal(q)) for i, m, q in rows], CONSUMPTION)
    found = {r["item_id"]: tuple(r)[1:] for r in series.demand_shifts(used, date(2021, 1, 1), date(2021, 4, 1)).collect()}
    # C sold 4 in February: demand up to January is 1 below even demand, up to February 2 above it.
    assert found == {"A": (date(2021, 3, 1), 5.0, 1.0, -4.0), "C": (date(2021, 3, 1), 2.0, 0.0, -2.0)}


def test_document_rates(spark):
    docs = [
        ("07", "A", 1, "2021-01-01 10:00:00", "9", "S", "2"),  # void, and still lends its rate
        ("01", "B", 2, "2021-01-01 10:00:00", "1", "D", "4"),
        ("01", "A", 9, "2021-01-01 10:00:00", "1", "D", "3"),
        ("01", "N", 0, "2021-01-01 09:59:59", "1", "S", None),
        ("01", "N", 1, "2021-01-01 10:00:00", "1", "S", None),
        ("01", "N", 2, "2021-01-01 10:00:30", None, "E", None),
        ("03", "N", 3, "2021-01-01 18:00:00", "1", None, None),
        ("01", "N", 4, "2021-03-01", "1", "S", None),
        ("01", "N", 5, "2021-03-01", "1", "D", None),  # needs no rate
        ("07", "N", 6, "2021-03-01", "1", "S", None),  # no sale
    ]
    t = golden_tables(
        spark,
        sales_docs=spark.createDataFrame(
            [(a, b, c, ts(d), e, f, g and Decimal(g)) for a, b, c, d, e, f, g in docs],
            "doc_type string, series string, doc_no bigint, issued_at timestamp_ntz, status string, currency string, fx_rate decimal(12,6)",
        ),
        sales_doc_lines=spark.createDataFrame(
            [(a, b, c, 1, "X", Decimal(1), Decimal("10.01")) for a, b, c, *_ in [*docs, docs[4]]],
            "doc_type string, series string, doc_no bigint, line_no int, item_id string, qty decimal(18,4), net_amount decimal(18,4)",
        ),
    )
    # 07 A 1 is the last by type among the documents of 10:00, so its rate of 2 counts.
    found = rates.document_rates(t.sales_docs, t.sales_doc_lines, RUN).collect()
    assert sorted((r["doc_no"], r["rate"], r["amount"]) for r in found) == [
        (0, None, None), (1, 2, Decimal("5.01")), (2, 2, Decimal("20.02")), (3, 2, Decimal("20.02")), (4, 2, Decimal("5.01"))
    ]


CAMPAIGN = "item_id string, tier_id int, net_price decimal(14,4), bonus decimal(6,2), excess_qty decimal(12,2), excess_value decimal(14,4)"


def test_rankings(spark):
    rows = [
        ("A", 1, 40, 2, 1, 40), ("B", 1, 40, 2, 1, 40), ("C", 2, 15, 1, 1, 15), ("D", 3, 1, -1, 5, 5),
        ("E", None, 9, 1, 1, 0), ("F", 1, None, 1, 1, None),
    ]
    campaign = spark.createDataFrame([tuple(Decimal(v) if k > 1 and v is not None else v for k, v in enumerate(r)) for r in rows], CAMPAIGN).repartition(4)
    found = {r["item_id"]: (r["value_rank"], r["running_value"], r["abc_class"]) for r in ranking.excess_pareto(campaign).collect()}
    # B starts at 40 %; C at exactly 80 %, which is no longer less; D at exactly 95 %.
    assert found == {"A": (1, 40, "A"), "B": (2, 80, "A"), "C": (3, 95, "B"), "D": (4, 100, "C")}

    def chosen(**options):
        rows = ranking.budgeted_campaign(campaign, **options).collect()
        return sorted((r["item_id"], r["cost"], r["running_cost"]) for r in rows)

    # All cost 5. D has no bonus to pay; then A and B at 20 per unit, C at 15.
    assert chosen() == [("D", 0, 0)]
    assert chosen(budget=Decimal(2)) == [("A", 2, 2), ("D", 0, 0)]
    assert chosen(budget=Decimal("4.99")) == [("A", 2, 2), ("B", 2, 4), ("D", 0, 0)]
    assert ranking.excess_pareto(campaign.limit(0)).count() == 0


def test_bundle_partners(spark):
    baskets = {1: "AB", 2: "ABC", 3: "ABBC", 4: "AC", 5: "D", 6: "C"}
    docs = [("01", "S", n, ts("2021-01-01"), "1", "D", None) for n in baskets]
    lines = [("01", "S", n, k, item, Decimal(1), None) for n, items in baskets.items() for k, item in enumerate(items)]
    t = golden_tables(
        spark,
        sales_docs=spark.createDataFrame(
            [*docs, docs[0]],
            "doc_type string, series string, doc_no bigint, issued_at timestamp_ntz, status string, currency string, fx_rate decimal(12,6)",
        ),
        sales_doc_lines=spark.createDataFrame(
            [*lines, lines[0]],
            "doc_type string, series string, doc_no bigint, line_no int, item_id string, qty decimal(18,4), net_amount decimal(18,4)",
        ),
    )
    campaign = spark.createDataFrame([("A", Decimal(1)), ("C", Decimal(0))], "item_id string, excess_qty decimal(12,2)")
    found = bundles.bundle_partners(campaign, t.sales_docs, t.sales_doc_lines, RUN).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 6), r[4], round(r[5], 6)) for r in found) == [
        ("A", "B", 3, 0.5, 0.75, 1.5), ("A", "C", 3, 0.5, 0.75, 1.125)
    ]


def test_item_aliases(spark):
    lines = [("JT 1 ", 1), ("JT 1 ", 2), ("XT 1Z", 3), ("nothing like it", 4), ("", 5), ("JT 1", 6), ("x", 7)]
    made = [("01", "S", n, 1, item, Decimal(2), None) for item, n in lines]
    sold = spark.createDataFrame(
        [*made, made[0]],
        "doc_type string, series string, doc_no bigint, line_no int, item_id string, qty decimal(18,4), net_amount decimal(18,4)",
    )
    products = spark.createDataFrame([("JT 1",), ("JT 2",), ("JT 10",)], "item_id string")
    found = {r["item_id"]: tuple(r)[1:] for r in aliases.item_aliases(sold, products).collect()}
    assert found == {
        "JT 1 ": ("JT 1", 1, 1 + 1, 2, 4),  # JT 10 is one edit away too
        "XT 1Z": ("JT 1", 2, 2, 1, 2),
        "nothing like it": (None, None, 0, 1, 2),
        "x": (None, None, 0, 1, 2),
    }


def test_item_aliases_broadcast_no_shortened_ids(spark, scratch):
    """A small file of ids has a hundred times as many keys, too many for the driver of a large catalogue."""
    line = ("01", "S", 1, 1, "JT 1", Decimal(2), None)
    schema = "doc_type string, series string, doc_no bigint, line_no int, item_id string, qty decimal(18,4), net_amount decimal(18,4)"
    spark.createDataFrame([line], schema).write.parquet(f"{scratch}/lines")
    spark.createDataFrame([("JT 2",)], "item_id string").write.parquet(f"{scratch}/products")
    found = aliases.item_aliases(spark.read.parquet(f"{scratch}/lines"), spark.read.parquet(f"{scratch}/products"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "BroadcastHashJoin [key#" not in plan


def test_clearance_margin(spark):
    campaign = spark.createDataFrame(
        [("A", 1, Decimal(10), 20, Decimal(5)), ("B", 2, None, None, Decimal(1)), ("C", 1, Decimal(3), None, Decimal(2)), ("D", None, Decimal(9), 5, Decimal(9))],
        "item_id string, tier_id int, net_price decimal(14,4), discount int, excess_qty decimal(12,2)",
    )
    costs = spark.createDataFrame(
        [
            (1, "A", "F0", ts("2021-01-01"), 6.0), (3, "A", "F0", ts("2021-02-01"), 9.0), (2, "A", "F0", ts("2021-02-01"), 7.0),
            (4, "A", "F0", ts("2021-07-01"), 99.0), (5, "A", "F1", ts("2021-03-01"), 99.0), (6, "B", "F0", ts("2021-01-01"), 2.0),
        ],
        "movement_id long, item_id string, warehouse_id string, moved_at timestamp_ntz, average_cost double",
    )
    found = sorted(tuple(r)[:1] + tuple(r)[3:] for r in clearance.clearance_margin(campaign, costs, RUN).collect())
    # A: 5 units at 10 less 20 %, which cost 9 each after the last movement up to June.
    assert found == [("A", 40.0, 9.0, 45.0, -5.0), ("B", None, 2.0, 2.0, None), ("C", 6.0, None, None, None)]


def test_excess_goes_to_the_largest_need_first(spark):
    moves = [("F1", "S", 6, "21"), ("F1", "I", 1, "12"), ("F2", "S", 9, "22"), ("F2", "I", 12, "12"), ("T0", "S", 4, "21"), ("A1", "S", 4, "21"), ("A1", "S", 3, "31")]
    rows = [(i, "A", wh, way, Decimal(q), "1", kind, ts("2021-05-01"), ts("2021-05-02"), None) for i, (wh, way, q, kind) in enumerate(moves)]
    movements = golden_tables(spark).movements
    movements = spark.createDataFrame([*rows, rows[0]], movements.schema)
    balances = spark.createDataFrame([("B", wh, Decimal(0)) for wh in ("F0", "F1", "F2", "T0", "A1", "")], "item_id string, warehouse_id string, stock decimal(18,4)")
    campaign = spark.createDataFrame([("A", Decimal(9)), ("B", Decimal(5))], "item_id string, excess_qty decimal(12,2)")
    found = clearance.excess_transfers(campaign, movements, balances, RUN).collect()
    # F2 still has 3, so it needs 6; F1 went below 0, which counts as 0.
    assert sorted(tuple(r)[1:] for r in found) == [("A1", 4, 4, 0), ("F1", 6, 6, 6), ("F2", 9, 6, 3), ("T0", 4, 4, 0)]
