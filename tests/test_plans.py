"""Physical plans: pushdown, pruning, one ledger scan, no Python or Cartesian nodes."""

from __future__ import annotations

import contextlib
import io

import pytest

from clearstock import jobs
from clearstock.plans import campaign, sales_campaign
from clearstock.runs import STANDARD_RUN
from clearstock.sources.tables import Tables
from helpers import data_dir, same_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


@pytest.mark.parametrize(
    "name", ["excess_campaign", "sales_excess_campaign", "item_demand_comparison", "monthly_stock_positions"]
)
def test_no_python_or_cartesian_nodes(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan, node


def test_campaign_reads_the_ledger_once_with_pushdown_and_pruning(spark):
    plan = plan_text(jobs.excess_campaign(spark, str(data_dir() / "sf0.01")))
    ledger = scans_of(plan, "movements")
    assert len(ledger) == 1
    scan = ledger[0]
    assert "EqualTo(warehouse_id,F0)" in scan
    assert "doc_ref" not in scan and "recorded_at" not in scan
    assert "BroadcastNestedLoopJoin" in plan
    consumption = scans_of(plan, "consumption")
    assert len(consumption) == 1 and "EqualTo(year,2024)" in consumption[0]


def test_sales_campaign_reads_the_ledger_once(spark):
    plan = plan_text(jobs.sales_excess_campaign(spark, str(data_dir() / "sf0.01")))
    (scan,) = scans_of(plan, "movements")
    assert "doc_ref" not in scan and "recorded_at" not in scan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_scan_scope_equals_the_anti_join(spark, folder):
    t = Tables(spark, str(data_dir() / folder))
    fused = sales_campaign.sales_scope(t, STANDARD_RUN).select("item_id", "stock")
    anti = sales_campaign.exclude_recently_received(campaign.in_scope_items(t, STANDARD_RUN), t, STANDARD_RUN)
    ok, why = same_rows(fused.collect(), anti.select("item_id", "stock").collect())
    assert ok, why
    (scan,) = scans_of(plan_text(fused), "movements")


def test_sales_window_reaches_the_header_scan(spark):
    plan = plan_text(jobs.average_sales(spark, str(data_dir() / "sf0.01")))
    headers = scans_of(plan, "sales_docs")
    assert len(headers) == 1
    assert "GreaterThanOrEqual(issued_at" in headers[0] and "LessThanOrEqual(issued_at" in headers[0]


def test_single_item_job_filters_every_scan(spark):
    plan = plan_text(jobs.excess_campaign_item(spark, str(data_dir() / "sf0.01")))
    for table in ("products", "movements", "consumption", "prices"):
        (scan,) = scans_of(plan, table)
        assert "EqualTo(item_id,JT 0000001 MX)" in scan, table


@pytest.mark.parametrize("name", ["excess_campaign", "sales_excess_campaign", "monthly_stock_positions"])
def test_result_does_not_depend_on_partitioning(spark, name):
    folder = str(data_dir() / "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in getattr(jobs, name)(spark, folder).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0]
    for other in results[1:]:
        ok, why = same_rows(other, results[0])
        assert ok, why


def _tree(plan: str) -> list[tuple[int, str]]:
    """(depth, node) pairs of the plan tree, in printed order."""
    nodes = []
    for line in plan.split("\n\n")[0].splitlines()[1:]:
        stripped = line.lstrip(" :|+-")
        if not stripped:
            continue
        nodes.append((len(line) - len(stripped), stripped))
    return nodes


FACT_TABLES = ("movements", "consumption", "sales_docs", "sales_doc_lines")


def _streamed_source(nodes, details, i):
    """Follow the streamed (first) child down from node i to the first aggregate or scan."""
    for _, node in nodes[i + 1 :]:
        if node.startswith("HashAggregate"):
            return "aggregate"
        if node.startswith("Scan parquet"):
            block = details.get(f"{node[node.index('('):]} Scan parquet", "")
            location = next((ln for ln in block.splitlines() if ln.startswith("Location")), "")
            return location.rsplit("/", 1)[-1].split(".parquet")[0]
    return ""


@pytest.mark.parametrize(
    "name",
    [
        "excess_campaign",
        "sales_excess_campaign",
        "stock_reconciliation",
        "monthly_stock_positions",
        "last_receipt",
        "ledger_quality",
    ],
)
def test_no_raw_fact_rows_are_shuffled_by_item(spark, name):
    """A busy item must never send its raw ledger or sales rows to one task.

    Every shuffle keyed by item alone carries aggregated rows, or rows of a
    table that already holds one row per item.
    """
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.01")))
    details = {
        block.strip().split("\n")[0].strip(): block
        for block in plan.split("\n\n")[1:]
        if block.strip().startswith("(")
    }
    nodes = _tree(plan)
    checked = 0
    for i, (_, node) in enumerate(nodes):
        if not node.startswith("Exchange"):
            continue
        block = details.get(f"{node[node.index('('):]} Exchange", "")
        arguments = [ln for ln in block.splitlines() if ln.startswith("Arguments")]
        if arguments and "hashpartitioning(item_id#" in arguments[0] and arguments[0].count("#") == 1:
            assert _streamed_source(nodes, details, i) not in FACT_TABLES, (name, node)
            checked += 1
    assert checked >= 1
