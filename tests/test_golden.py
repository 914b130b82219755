"""Golden cases: small invented inputs with expected results worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from clearstock.config import CampaignConfig
from clearstock.operators.ledger import valued_ledger
from clearstock.operators.sales import average_sales
from clearstock.plans.campaign import excess_campaign
from clearstock.plans.sales_campaign import sales_excess_campaign
from fixtures import golden_tables

RUN = CampaignConfig(run_date=datetime(2023, 10, 9), as_of=datetime(2023, 10, 9))

# item, stock, avg_qty, cover, demand_12m, excess_qty, excess_value, last_receipt_at, tier_id
EXPECTED = {
    "A": ("120", "5", "24", "60", "60", "150", "2022-05-01", 2),
    "B": ("94", "4", "23.5", "48", "46", "460", "2022-12-31 23:59:59", 1),
    "C": ("100", "1", "100", "12", "88", "88", "2023-01-01", None),
    "D": ("5", "0", "500", "0", "5", None, None, 3),
    "E": ("40", "1", "40", "12", "28", "28", "2023-03-01", None),
    "F": ("10", "-2", "1000", "-24", "34", "34", None, 3),
    "G": ("10", "1.01", "9.9", "12.12", "0", "0", None, None),
    "H": ("100000", "0", "10000000", "0", "100000", "100000", None, None),
    "I": ("50", "0", "5000", "0", "50", "50", "2023-11-01", None),
}


def _d(text):
    return None if text is None else Decimal(text)


def _t(text):
    return None if text is None else datetime.fromisoformat(text)


def test_consumption_campaign(spark):
    rows = {r.item_id: r for r in excess_campaign(golden_tables(spark), RUN).collect()}
    assert set(rows) == set(EXPECTED)
    for item, (stock, avg, cover, d12, excess, value, receipt, tier) in EXPECTED.items():
        r = rows[item]
        got = (r.stock, r.avg_qty, r.cover_months, r.demand_12m, r.excess_qty, r.excess_value, r.last_receipt_at, r.tier_id)
        want = (_d(stock), _d(avg), _d(cover), _d(d12), _d(excess), _d(value), _t(receipt), tier)
        assert got == want, item
    assert rows["I"].group_name is None
    assert rows["A"].group_name == "Gaskets" and rows["A"].line_name == "Head"
    assert rows["D"].net_price is None
    assert rows["A"].demand_36m == Decimal("180")
    assert rows["D"].tier_name == "Dormant" and rows["D"].discount is None and rows["D"].bonus == Decimal("5.00")


def test_window_early_in_year_selects_nothing(spark):
    run = RUN.replace(run_date=datetime(2024, 2, 15))
    rows = excess_campaign(golden_tables(spark), run).collect()
    assert rows and all(r.avg_qty == 0 for r in rows)


def test_rolling_window_crosses_the_year(spark):
    run = RUN.replace(run_date=datetime(2024, 2, 15), rolling_window=True)
    rows = {r.item_id: r for r in excess_campaign(golden_tables(spark), run).collect()}
    assert rows["A"].avg_qty == Decimal("24.75")


@pytest.mark.parametrize(
    "currency, doc_types, expected",
    [
        ("D", ("01", "03"), {"A": ("2", "26.67"), "B": ("4", "40")}),
        ("S", ("01", "03"), {"A": ("2", "110"), "B": ("4", "148")}),
        ("D", None, {"A": ("3", "36.67"), "B": ("4", "40")}),
    ],
)
def test_sales_averages(spark, currency, doc_types, expected):
    t = golden_tables(spark)
    cfg = RUN.replace(currency=currency, doc_types=doc_types)
    got = {r.item_id: (r.avg_qty, r.avg_amount) for r in average_sales(t.sales_docs, t.sales_doc_lines, cfg).collect()}
    assert got == {k: (Decimal(a), Decimal(b)) for k, (a, b) in expected.items()}


def test_sales_campaign(spark):
    rows = {r.item_id: r for r in sales_excess_campaign(golden_tables(spark), RUN).collect()}
    expected = {
        "A": ("60", "96", "Dormant", "Head"),
        "D": ("500", "5", "Dormant", "Head"),
        "E": ("4000", "40", "Dormant", "Head"),
        "G": ("1000", "10", "Dormant", "Head"),
        "I": ("5000", "50", "Dormant", "Seals"),
    }
    assert set(rows) == set(expected)
    for item, (cover, excess, tier, group_name) in expected.items():
        r = rows[item]
        assert (r.cover_months, r.excess_qty, r.tier_name, r.group_name) == (
            Decimal(cover),
            Decimal(excess),
            tier,
            group_name,
        ), item


def test_sales_campaign_fails_on_zero_average(spark):
    t = golden_tables(spark)
    # Two lines of G in one document of the window that net to zero.
    lines = t.sales_doc_lines.unionByName(
        spark.createDataFrame(
            [("01", "X", 9, 1, "G", Decimal("1"), Decimal("1")), ("01", "X", 9, 2, "G", Decimal("-1"), Decimal("-1"))],
            t.sales_doc_lines.schema,
        )
    )
    docs = t.sales_docs.unionByName(
        spark.createDataFrame([("01", "X", 9, datetime(2023, 8, 1), "1", "D", Decimal("3.7"))], t.sales_docs.schema)
    )
    bad = golden_tables(spark, sales_doc_lines=lines, sales_docs=docs)
    with pytest.raises(Exception, match="average demand is zero"):
        sales_excess_campaign(bad, RUN).collect()


def test_zero_rate_on_local_currency_fails(spark):
    t = golden_tables(spark)
    docs = t.sales_docs.where("NOT (doc_type = '03' AND series = 'X' AND doc_no = 1)").unionByName(
        spark.createDataFrame([("03", "X", 1, datetime(2023, 7, 15), "1", "S", Decimal("0"))], t.sales_docs.schema)
    )
    bad = golden_tables(spark, sales_docs=docs)
    with pytest.raises(Exception, match="exchange rate is zero"):
        average_sales(bad.sales_docs, bad.sales_doc_lines, RUN).collect()


def test_duplicate_price_fails_instead_of_doubling(spark):
    t = golden_tables(spark)
    prices = t.prices.unionByName(spark.createDataFrame([("A", Decimal("3"))], t.prices.schema))
    with pytest.raises(Exception, match="more than one row"):
        excess_campaign(golden_tables(spark, prices=prices), RUN).collect()
    with pytest.raises(ValueError, match="more than one row for item 'A'"):
        valued_ledger(t.movements, prices, RUN)
    assert valued_ledger(t.movements, prices, RUN, item_id="B").count() == 1


def test_invalid_tier_table_is_refused_before_broadcast(spark):
    t = golden_tables(spark)
    tiers = t.tiers.unionByName(
        spark.createDataFrame([(1, 48, "Again", None, Decimal("1.00"))], t.tiers.schema)
    )
    with pytest.raises(Exception, match="tier key violations"):
        excess_campaign(golden_tables(spark, tiers=tiers), RUN)
