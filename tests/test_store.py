"""The stored campaign and tier table: all-or-nothing loads, refreshes and checks."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from clearstock.config import CampaignConfig
from clearstock.operators.checks import ValidationError
from clearstock.plans.campaign import campaign_rows, excess_campaign
from clearstock.plans.reports import campaign_trend
from clearstock.sources.paths import next_folder
from clearstock.sources.store import (
    CampaignStore,
    create_tier_table,
    drop_campaign_snapshot,
    freeze_campaign,
    read_clustered,
    read_tier_table,
    write_clustered,
    write_layout,
)
from fixtures import golden_tables, movement_rows
from helpers import same_rows

RUN = CampaignConfig(run_date=datetime(2023, 10, 9), as_of=datetime(2023, 10, 9))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_stores_the_campaign_and_is_repeatable(spark, scratch):
    t = golden_tables(spark)
    store = CampaignStore(spark, scratch)
    store.refresh(campaign_rows(t, RUN), tiers=t.tiers, prices=t.prices)
    first = rows_of(store.read())
    store.refresh(campaign_rows(t, RUN), tiers=t.tiers, prices=t.prices)
    second = rows_of(store.read())
    expected = rows_of(excess_campaign(t, RUN))
    assert same_rows(first, expected)[0]
    assert same_rows(second, expected)[0]
    assert store.read().columns == excess_campaign(t, RUN).columns


def test_load_twice_fails_and_keeps_first_load(spark, scratch):
    t = golden_tables(spark)
    store = CampaignStore(spark, scratch)
    store.clear()
    assert store.read().count() == 0
    store.load(campaign_rows(t, RUN))
    before = rows_of(store.read())
    with pytest.raises(ValidationError, match="already stored"):
        store.load(campaign_rows(t, RUN))
    assert same_rows(rows_of(store.read()), before)[0]
    store.clear()
    assert store.read().count() == 0


def test_loads_add_to_the_stored_rows(spark, scratch):
    t = golden_tables(spark)
    rows = campaign_rows(t, RUN)
    store = CampaignStore(spark, scratch)
    assert not store.exists() and store.read().count() == 0
    store.load(rows.where("item_id < 'E'"))
    store.load(rows.where("item_id >= 'E'"))
    assert same_rows(rows_of(store.read()), rows_of(excess_campaign(t, RUN)))[0]


def test_a_write_cut_short_is_never_read(spark, scratch):
    t = golden_tables(spark)
    store = CampaignStore(spark, scratch)
    store.refresh(campaign_rows(t, RUN))
    before = rows_of(store.read())
    partial = next_folder(spark, scratch)
    write_layout(excess_campaign(t, RUN).limit(2), partial)
    # As a run leaves its folder that stopped before its last step.
    (Path(partial) / "_SUCCESS").rename(Path(partial) / "_unfinished")
    assert same_rows(rows_of(store.read()), before)[0]


def test_failed_refresh_leaves_previous_rows(spark, scratch):
    t = golden_tables(spark)
    store = CampaignStore(spark, scratch)
    store.refresh(campaign_rows(t, RUN), tiers=t.tiers, prices=t.prices)
    before = rows_of(store.read())
    dup_prices = t.prices.unionByName(spark.createDataFrame([("A", Decimal("3"))], t.prices.schema))
    with pytest.raises(ValidationError, match="price key"):
        store.refresh(campaign_rows(t, RUN), tiers=t.tiers, prices=dup_prices)
    assert same_rows(rows_of(store.read()), before)[0]


def test_cover_too_large_for_storage_fails_the_load(spark, scratch):
    t = golden_tables(spark)
    huge = spark.createDataFrame(
        movement_rows([("D", "F0", "I", "100000000", "1", "12", "2022-05-01")]), t.movements.schema
    ).selectExpr("movement_id + 1000 AS movement_id", *[c for c in t.movements.columns if c != "movement_id"])
    bad = golden_tables(spark, movements=t.movements.unionByName(huge))
    store = CampaignStore(spark, scratch)
    store.clear()
    with pytest.raises(ValidationError, match="cover_months"):
        store.load(campaign_rows(bad, RUN))
    assert store.read().count() == 0


@pytest.mark.parametrize(
    "row, problem",
    [
        ((1, 48, "Duplicate", 5, Decimal("1.00")), "key"),
        ((4, 48, "No bonus", 5, None), "missing"),
        ((4, 48, "x" * 51, 5, Decimal("1.00")), "too wide"),
        ((1000, 48, "Wide id", 5, Decimal("1.00")), "too wide"),
    ],
)
def test_tier_table_rejects_bad_rows_and_keeps_previous(spark, scratch, row, problem):
    t = golden_tables(spark)
    stored = create_tier_table(spark, t.tiers, scratch)
    before = rows_of(stored)
    bad = t.tiers.unionByName(spark.createDataFrame([row], t.tiers.schema))
    with pytest.raises(ValidationError, match=problem):
        create_tier_table(spark, bad, scratch)
    assert same_rows(rows_of(read_tier_table(spark, scratch)), before)[0]


def test_clustered_layout_reads_back_unchanged(spark, scratch):
    t = golden_tables(spark)
    campaign = excess_campaign(t, RUN)
    write_clustered(campaign, scratch + "/layout")
    back = read_clustered(spark, scratch + "/layout")
    assert back.columns == campaign.columns and back.schema == campaign.schema
    assert same_rows(rows_of(back), rows_of(campaign))[0]
    write_clustered(campaign.limit(0), scratch + "/empty")
    assert read_clustered(spark, scratch + "/empty").count() == 0


def test_session_snapshot_is_frozen_and_private(spark):
    t = golden_tables(spark)
    frozen = freeze_campaign(spark, excess_campaign(t, RUN), "golden_snapshot")
    first = rows_of(spark.table("golden_snapshot"))
    assert same_rows(first, rows_of(excess_campaign(t, RUN)))[0]
    other = spark.newSession()
    assert "golden_snapshot" not in [v.name for v in other.catalog.listTables()]
    assert same_rows(rows_of(frozen), first)[0]
    assert drop_campaign_snapshot(spark, "golden_snapshot")


def test_trend_stacks_one_summary_per_labelled_version(spark):
    t = golden_tables(spark)
    later = CampaignConfig(run_date=datetime(2024, 1, 9), as_of=datetime(2024, 1, 9))
    runs = [("2023-10-09", excess_campaign(t, RUN)), ("2024-01-09", excess_campaign(t, later))]
    trend = campaign_trend(runs).collect()
    for label, rows in runs:
        assert sum(r.n_items for r in trend if r.review == label) == rows.count()
    assert trend and campaign_trend(runs).columns[0] == "review"
    with pytest.raises(ValueError):
        campaign_trend([])
