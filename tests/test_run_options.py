"""Jobs under changed options, lasting stores, and results worked out in plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from clearstock import jobs
from clearstock.__main__ import run_config
from clearstock.operators.checks import ValidationError
from clearstock.operators.sales import monthly_sales
from clearstock.runs import BACKDATED_RUN, EARLY_YEAR_RUN, PREVIOUS_RUN, STANDARD_RUN
from clearstock.sources import store
from clearstock.sources.tables import Tables
from helpers import data_dir


@pytest.fixture(scope="module")
def tables():
    return str(data_dir() / "sf0.01")


def test_options_change_the_jobs_own_run():
    early = run_config(run_date="2024-03-11", base=EARLY_YEAR_RUN)
    assert early.rolling_window and early.run_date == datetime(2024, 3, 11)
    backdated = run_config(as_of="2023-11-30", base=BACKDATED_RUN)
    assert (backdated.avg_months, backdated.currency) == (6, "S")
    assert STANDARD_RUN.months_later(-1) == PREVIOUS_RUN
    assert STANDARD_RUN.replace(warehouse="F1").months_later(-1).warehouse == "F1"


def test_changes_compare_the_same_warehouse(spark, tables):
    cfg = STANDARD_RUN.replace(warehouse="F1")
    derived = jobs.campaign_changes(spark, tables, cfg=cfg).collect()
    given = jobs.campaign_changes(spark, tables, previous=PREVIOUS_RUN.replace(warehouse="F1"), cfg=cfg).collect()
    assert derived and sorted(map(str, derived)) == sorted(map(str, given))


def test_stock_history_ends_with_the_run(spark, tables):
    cfg = STANDARD_RUN.replace(run_date=datetime(2023, 12, 31))
    found = jobs.monthly_stock_positions(spark, tables, cfg=cfg)
    assert str(found.agg({"month": "max"}).first()[0]).startswith("2023-12")


def test_reports_read_the_store_without_inputs(spark, tables, scratch):
    first = jobs.refresh_and_report(spark, tables, store_dir=scratch).collect()
    for job in (jobs.campaign_lookup, jobs.campaign_untiered, jobs.campaign_group_list, jobs.campaign_report,
                jobs.excess_value_by_group_tier):
        assert job(spark, "/no/tables", store_dir=scratch).count() > 0
    again = jobs.stored_reports(spark, "/no/tables", scratch).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert {r["report"] for r in first} >= {"lookup", "groups", "tiers", "full"}
    jobs.campaign_refresh(spark, tables, PREVIOUS_RUN, store_dir=scratch)
    assert jobs.stored_reports(spark, "/no/tables", scratch).count() != 0
    with pytest.raises(FileNotFoundError):
        jobs.campaign_report(spark, tables, store_dir=scratch + "/elsewhere")


def test_a_second_clustered_write_replaces_the_first(spark, tables, scratch):
    campaign = jobs.excess_campaign(spark, tables)
    store.write_clustered(campaign.limit(3), scratch)
    store.write_clustered(campaign.limit(5), scratch)
    assert store.read_clustered(spark, scratch).count() == 5


def test_wide_tier_values_are_reported_and_refused(spark, tables, monkeypatch):
    wide = Tables(spark, tables).tiers.selectExpr(
        "tier_id", "min_months", "repeat('x', 51) AS tier_name", "discount", "bonus"
    )
    monkeypatch.setattr(Tables, "tiers", property(lambda self: wide))
    found = jobs.campaign_width_violations(spark, tables)
    tiered = jobs.campaign.campaign_rows(Tables(spark, tables), STANDARD_RUN, check_tiers=False).where("tier_id IS NOT NULL")
    assert found.count() == tiered.count() > 0
    with pytest.raises(ValidationError):
        jobs.campaign_refresh(spark, tables)


def test_only_lines_in_the_window_are_deduplicated(spark, tables):
    t = Tables(spark, tables)
    plan = monthly_sales(t.sales_docs, t.sales_doc_lines, STANDARD_RUN)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index("Join Inner")


def _movements(spark, tables):
    """Posted main-warehouse movements up to the review, each once, with signed quantities."""
    rows = {r.movement_id: r for r in Tables(spark, tables).movements.collect()}
    for r in rows.values():
        if r.warehouse_id == "F0" and r.status not in (None, "", "9") and r.moved_at <= datetime(2024, 6, 15):
            yield r, (r.qty or Decimal(0)) * (-1 if r.direction == "S" else 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receipt_layers_worked_out_row_by_row(spark, folder):
    tables = str(data_dir() / folder)
    by_item = defaultdict(list)
    for row, change in _movements(spark, tables):
        by_item[row.item_id].append((row.moved_at, row.movement_id, change))
    expected = {}
    for moves in by_item.values():
        left = sum(change for *_, change in moves)
        for _, movement_id, change in sorted(moves, reverse=True):
            if change > 0 and left > 0:
                expected[movement_id] = min(change, left)
                left -= change
    found = {r.movement_id: r.qty_left for r in jobs.stock_receipt_layers(spark, tables).collect()}
    assert found == expected and found


def test_sales_after_the_review_worked_out_row_by_row(spark, tables):
    t = Tables(spark, tables)
    docs = {(d.doc_type, d.series, d.doc_no): d for d in t.sales_docs.collect()}
    lines = {(x.doc_type, x.series, x.doc_no, x.line_no): x for x in t.sales_doc_lines.collect()}
    sold = defaultdict(Decimal)
    for (*key, _), line in lines.items():
        doc = docs.get(tuple(key))
        if doc and doc.doc_type in ("01", "03") and doc.status != "9":
            if datetime(2024, 5, 15) <= doc.issued_at < datetime(2024, 6, 15):
                sold[line.item_id] += line.qty
    rows = jobs.campaign_sales_results(spark, tables).collect()
    assert len(rows) == jobs.excess_campaign(spark, tables, PREVIOUS_RUN).count()
    assert all(r.sold_qty == sold[r.item_id] for r in rows) and any(r.sold_qty for r in rows)
    assert all(r.excess_left == max(r.excess_qty - r.sold_qty, 0) for r in rows)
