"""Ready-to-run jobs: each takes a Spark session and a folder of input tables.

A job reads its inputs from ``tables_dir`` (one Parquet dataset per table,
named after the table) and returns its result as a DataFrame. Jobs that store
data (the campaign store, snapshots, layouts, stream state) write under the
shared folder named by ``spark.checkpoint.dir``, each run in a fresh folder, or
in ``store_dir``, where later jobs find it.

Jobs default to the standard run of ``clearstock.runs``; every job also
accepts ``cfg`` to change any parameter.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearstock.config import CampaignConfig, shift_months
from clearstock.operators import aliases, checks, demand, hierarchy, history, ledger, rates, sales, series, tiers, valuation
from clearstock.plans import backtest, bundles, campaign, clearance, ranking, reports, sales_campaign
from clearstock.runs import (
    BACKDATED_RUN,
    BACKTEST_MONTHS,
    DATA_MONTHS,
    EARLY_YEAR_RUN,
    FORECAST_MONTHS,
    PREVIOUS_RUN,
    RESTATED_MONTHS,
    REVIEW_ITEM,
    REVIEW_PAIR,
    SLICE_MONTHS,
    SLICE_YEAR,
    STANDARD_RUN,
)
from clearstock.sources import loaders, store
from clearstock.sources.paths import fresh_dir
from clearstock.sources.tables import Tables, stream_path, table_path
from clearstock.streaming import cover_alerts as alerts
from clearstock.streaming import ledger_stock

SNAPSHOT_VIEW = "campaign_snapshot"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Campaign and its parts -----------------------------------------------------


def excess_campaign(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The consumption-driven clearance campaign, as stored (20 columns)."""
    return campaign.excess_campaign(_tables(spark, tables_dir), cfg)


def excess_campaign_loaded(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The campaign over freshly loaded fact tables, which hold every movement and document once.

    The production path: the loaders remove re-sent copies once, and the
    campaign then reads the loaded ledger without a de-duplicating shuffle.
    Equal to ``excess_campaign``.
    """
    loaded = loaders.load_inputs(spark, tables_dir, fresh_dir(spark, "loads", "inputs"))
    t = Tables(spark, tables_dir, paths=loaded)
    return campaign.excess_campaign(t, cfg.replace(deduplicate=False))


def excess_campaign_rolling(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = EARLY_YEAR_RUN) -> DataFrame:
    """The campaign early in the year, with a demand window that crosses into last year."""
    return campaign.excess_campaign(_tables(spark, tables_dir), cfg)


def campaign_with_params(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = BACKDATED_RUN) -> DataFrame:
    """The campaign with stock backdated to year end and a six-month divisor; demand stays on today's clock."""
    return campaign.excess_campaign(_tables(spark, tables_dir), cfg)


def excess_campaign_item(
    spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """The campaign row of one item, for checking it by hand."""
    return campaign.excess_campaign_item(_tables(spark, tables_dir), cfg, item_id)


def item_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue item with its product line and group; unknown lines or groups leave NULL names."""
    t = _tables(spark, tables_dir)
    return hierarchy.item_hierarchy(t.products, t.product_lines, t.product_groups)


def item_position(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Per catalogue item: group, stock at the as-of date, average demand and last receipt.

    Missing stock and demand read as zero.
    """
    return campaign.item_position(_tables(spark, tables_dir), cfg).select(
        "item_id", "group_id", "stock", "avg_qty", "last_receipt_at"
    )


def in_scope_items(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Items of the campaign's groups that hold positive stock."""
    return campaign.in_scope_items(_tables(spark, tables_dir), cfg).select("item_id", "group_id", "stock")


def attach_list_price(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Each in-scope item's list price, NULL without one; fails if the price list repeats an item."""
    t = _tables(spark, tables_dir)
    checks.validate_prices(t.prices)
    scope = campaign.in_scope_items(t, cfg).select("item_id")
    return campaign.attach_list_price(scope, t.prices).select("item_id", "net_price")


def projected_demand(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Each in-scope item's demand over 12, 24 and 36 months."""
    scope = campaign.in_scope_items(_tables(spark, tables_dir), cfg)
    return campaign.with_projections(scope, cfg).select(
        "item_id", "avg_qty", *[f"demand_{h}m" for h in cfg.horizons]
    )


def months_of_cover(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Months of cover per in-scope item, demand floored at 0.01."""
    scope = campaign.in_scope_items(_tables(spark, tables_dir), cfg)
    return campaign.with_cover(scope, cfg).select("item_id", "stock", "avg_qty", "cover_months")


def excess_quantity(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Stock beyond twelve months of demand per in-scope item, never negative."""
    scope = campaign.in_scope_items(_tables(spark, tables_dir), cfg)
    return campaign.with_excess_qty(campaign.with_projections(scope, cfg), cfg).select("item_id", "excess_qty")


def excess_value(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The excess of each in-scope item valued at its list price."""
    t = _tables(spark, tables_dir)
    priced = campaign.attach_list_price(campaign.in_scope_items(t, cfg), t.prices)
    return campaign.with_excess(campaign.with_projections(priced, cfg), cfg).select(
        "item_id", "net_price", "excess_qty", "excess_value"
    )


def assign_tier(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The tier each in-scope item's whole months of cover earn, blank after a recent receipt."""
    t = _tables(spark, tables_dir)
    covered = campaign.with_cover(campaign.in_scope_items(t, cfg), cfg)
    return tiers.assign_tier(covered, tiers.tier_bands(t.tiers, cfg), cfg).select(
        "item_id", "cover_months", "last_receipt_at", "tier_id"
    )


def match_tier_exact(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Items whose unfloored cover lies inside a tier band, with that tier."""
    t = _tables(spark, tables_dir)
    covered = campaign.with_cover(campaign.in_scope_items(t, cfg), cfg)
    return tiers.match_tier_exact(covered, tiers.tier_bands(t.tiers, cfg)).select(
        "item_id", "cover_months", "tier_id"
    )


def tier_bands(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Tier thresholds turned into closed month ranges."""
    return tiers.tier_bands(_tables(spark, tables_dir).tiers, cfg)


def tier_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier names and ids in id order."""
    return tiers.tier_list(_tables(spark, tables_dir).tiers)


def campaign_groups(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The product groups the campaign covers."""
    return hierarchy.campaign_groups(_tables(spark, tables_dir).product_groups, cfg)


def campaign_changes(
    spark: SparkSession,
    tables_dir: str,
    previous: CampaignConfig | None = None,
    cfg: CampaignConfig = STANDARD_RUN,
) -> DataFrame:
    """Items that entered, left or changed tier since the previous monthly review."""
    t = _tables(spark, tables_dir)
    return reports.campaign_changes(campaign.excess_campaign(t, previous or cfg.months_later(-1)), campaign.excess_campaign(t, cfg))


def campaign_version_changes(
    spark: SparkSession,
    tables_dir: str,
    previous: CampaignConfig | None = None,
    cfg: CampaignConfig = STANDARD_RUN,
) -> DataFrame:
    """What changed between the stored campaigns of the previous and the current review.

    Each review stores its campaign in a folder of its own; the report compares what is stored
    there, as a monthly review would, instead of recomputing the previous run.
    """
    stored = _stored_reviews(spark, tables_dir, (previous or cfg.months_later(-1), cfg))
    (_, older), (_, newer) = stored
    return reports.campaign_changes(older, newer)


def campaign_version_trend(
    spark: SparkSession,
    tables_dir: str,
    previous: CampaignConfig | None = None,
    cfg: CampaignConfig = STANDARD_RUN,
) -> DataFrame:
    """Items, stock, excess and its value per group and tier in the stored campaign of every review."""
    return reports.campaign_trend(_stored_reviews(spark, tables_dir, (previous or cfg.months_later(-1), cfg)))


def _stored_reviews(spark: SparkSession, tables_dir: str, runs) -> list[tuple[str, DataFrame]]:
    """Review date and stored campaign of each run, after storing them in one folder per review."""
    t = _tables(spark, tables_dir)
    root = fresh_dir(spark, "stores", "reviews")
    found = []
    for run in runs:
        review = run.as_of_moment.date().isoformat()
        campaign_store = store.CampaignStore(spark, f"{root}/{review}")
        campaign_store.refresh(campaign.campaign_rows(t, run), tiers=t.tiers, prices=t.prices)
        found.append((review, campaign_store.read()))
    return found


def stock_age_profile(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Campaign stock and excess per group by months since the last receipt."""
    return reports.stock_age_profile(campaign.excess_campaign(_tables(spark, tables_dir), cfg), cfg)


def excess_backtest(
    spark: SparkSession, tables_dir: str, months: tuple[date, date] = BACKTEST_MONTHS, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Excess found by past monthly reviews against what the following twelve months consumed."""
    return backtest.excess_backtest(_tables(spark, tables_dir), cfg, *months)


def excess_pareto(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Campaign items ranked by excess value and classed A, B or C by their share of the total."""
    return ranking.excess_pareto(campaign.excess_campaign(_tables(spark, tables_dir), cfg))


def budgeted_campaign(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The items that clear the most value per unit of bonus for a quarter of the full bonus cost."""
    return ranking.budgeted_campaign(campaign.excess_campaign(_tables(spark, tables_dir), cfg))


def clearance_margin(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """What each tiered item's excess would bring at its discounted price, against what it cost."""
    t = _tables(spark, tables_dir)
    costs = valuation.moving_average_ledger(t.movements.where(F.col("warehouse_id") == cfg.warehouse), t.receipt_costs, cfg)
    return clearance.clearance_margin(campaign.excess_campaign(t, cfg), costs, cfg)


def excess_transfers(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """How much of each item's excess other warehouses could use within a year."""
    t = _tables(spark, tables_dir)
    return clearance.excess_transfers(campaign.excess_campaign(t, cfg), t.movements, t.balances, cfg)


def bundle_partners(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """What customers buy together with each excess item, on at least three documents."""
    t = _tables(spark, tables_dir)
    return bundles.bundle_partners(campaign.excess_campaign(t, cfg), t.sales_docs, t.sales_doc_lines, cfg)


# Sales-driven campaign --------------------------------------------------------


def sales_excess_campaign(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The sales-driven variant of the campaign."""
    return sales_campaign.sales_excess_campaign(_tables(spark, tables_dir), cfg)


def exclude_recently_received(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """In-scope items without a non-void purchase receipt since the cutoff.

    Stock and recent receipts come from one ledger scan (``sales_scope``); the
    result equals the anti join of the in-scope items with the recently
    received ones.
    """
    return sales_campaign.sales_scope(_tables(spark, tables_dir), cfg).select("item_id")


def months_of_cover_unfloored(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Cover from sales demand as the sales-driven campaign computes it."""
    return sales_campaign.sales_cover(_tables(spark, tables_dir), cfg).select(
        "item_id", "stock", "avg_qty", "cover_months"
    )


# Demand ---------------------------------------------------------------------


def consumption_window(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Consumption rows of the demand window."""
    return demand.consumption_window(_tables(spark, tables_dir).consumption, cfg)


def consumption_slice(spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM) -> DataFrame:
    """The review item's consumption for a year and month range, with a zero amount."""
    return demand.consumption_slice(_tables(spark, tables_dir).consumption, item_id, SLICE_YEAR, *SLICE_MONTHS)


def average_consumption(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Average monthly consumption per item over the demand window."""
    return demand.average_consumption(_tables(spark, tables_dir).consumption, cfg)


def intermittent_demand(
    spark: SparkSession, tables_dir: str, months: tuple[date, date] = FORECAST_MONTHS, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Demand of items that rarely sell, forecast from how much and how often they do at every monthly review."""
    return series.intermittent_demand(_tables(spark, tables_dir).consumption, DATA_MONTHS[0], *months, DATA_MONTHS[1])


def demand_shifts(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """When each item's monthly demand changed most, up to the month before the run."""
    last = shift_months(cfg.run_moment.replace(day=1), -1).date()
    return series.demand_shifts(_tables(spark, tables_dir).consumption, DATA_MONTHS[0], last)


def document_rates(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Amounts of sales lines whose document lacks a rate, at the latest earlier document's rate."""
    t = _tables(spark, tables_dir)
    return rates.document_rates(t.sales_docs, t.sales_doc_lines, cfg)


def item_aliases(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Item ids in sales lines that match no catalogue item, each with the item probably meant."""
    t = _tables(spark, tables_dir)
    return aliases.item_aliases(t.sales_doc_lines, t.products, cfg.deduplicate)


def valid_sales_docs(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Non-void invoices and retail receipts."""
    return sales.valid_sales_docs(_tables(spark, tables_dir).sales_docs, cfg)


def sales_window(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Sales documents issued in the sales window."""
    return sales.sales_window(_tables(spark, tables_dir).sales_docs, cfg)


def sales_detail(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Sales document lines with their headers."""
    t = _tables(spark, tables_dir)
    return sales.sales_detail(t.sales_docs, t.sales_doc_lines, cfg)


def converted_sales_lines(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Each sales line's amount in the report currency, rounded line by line."""
    t = _tables(spark, tables_dir)
    return sales.converted_sales_lines(t.sales_docs, t.sales_doc_lines, cfg)


def monthly_sales(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Sold quantity and converted amount per item and month over the sales window."""
    t = _tables(spark, tables_dir)
    return sales.monthly_sales(t.sales_docs, t.sales_doc_lines, cfg)


def monthly_sales_sorted(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Monthly sales in item and month order."""
    t = _tables(spark, tables_dir)
    return sales.monthly_sales_sorted(t.sales_docs, t.sales_doc_lines, cfg)


def average_sales(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Average monthly sold quantity and amount per item."""
    t = _tables(spark, tables_dir)
    return sales.average_sales(t.sales_docs, t.sales_doc_lines, cfg)


def item_sales_average(
    spark: SparkSession, tables_dir: str, item_ids=REVIEW_PAIR, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Average monthly sales of a few items, from invoices and retail receipts."""
    t = _tables(spark, tables_dir)
    return sales.average_sales(t.sales_docs, t.sales_doc_lines, cfg, item_ids)


def item_sales_average_all_docs(
    spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Average monthly sales of one item over every document type, added as recorded."""
    t = _tables(spark, tables_dir)
    return sales.average_sales(t.sales_docs, t.sales_doc_lines, cfg.replace(doc_types=None), [item_id])


# Ledger ---------------------------------------------------------------------


def posted_movements(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Posted main-warehouse movements up to the as-of date."""
    return ledger.posted_movements(_tables(spark, tables_dir).movements, cfg)


def signed_movements(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Every movement with its signed quantity."""
    return ledger.signed_movements(_tables(spark, tables_dir).movements, cfg)


def stock_as_of(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Main-warehouse stock per item at the as-of date, from the ledger."""
    return ledger.stock_as_of(_tables(spark, tables_dir).movements, cfg)


def current_stock(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Stored main-warehouse balances summed per item."""
    return ledger.current_stock(_tables(spark, tables_dir).balances, cfg)


def balance_lookup(spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM) -> DataFrame:
    """The review item's stored balances in every warehouse."""
    return ledger.balance_lookup(_tables(spark, tables_dir).balances, item_id)


def last_receipt(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Each item's latest main-warehouse purchase or production receipt."""
    return ledger.last_receipt(_tables(spark, tables_dir).movements, cfg)


def item_last_receipt(
    spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """The review item's latest main-warehouse receipt date."""
    return ledger.item_last_receipt(_tables(spark, tables_dir).movements, cfg, item_id)


def recently_received_items(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Items with a non-void purchase receipt since the cutoff, any warehouse."""
    return ledger.recently_received_items(_tables(spark, tables_dir).movements, cfg)


def item_movement_types(
    spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Kinds of movement the item had since the receipt cutoff."""
    t = _tables(spark, tables_dir)
    return ledger.item_movement_types(t.movements, t.movement_types, item_id, cfg.receipt_cutoff)


def valued_ledger_lookup(
    spark: SparkSession, tables_dir: str, item_id: str = REVIEW_ITEM, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """The review item's rows of the valued ledger, every column passed through."""
    t = _tables(spark, tables_dir)
    return ledger.valued_ledger_lookup(ledger.valued_ledger(t.movements, t.prices, cfg, item_id=item_id), item_id)


def valued_ledger(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Store quantity, moving average cost and value after every movement, in item order for quick lookups."""
    t = _tables(spark, tables_dir)
    root = f"{store_dir}/valued_ledger" if store_dir else fresh_dir(spark, "stores", "valued_ledger")
    store.write_table(
        valuation.moving_average_ledger(t.movements, t.receipt_costs, cfg), root, valuation.VALUED_LEDGER
    )
    return store.read_stored(spark, root, valuation.VALUED_LEDGER)


def described_movements(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Every movement with its type name; movements of unknown type drop out."""
    t = _tables(spark, tables_dir)
    return ledger.described_movements(t.movements, t.movement_types, cfg)


def ledger_quality(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Per stored warehouse code, counts of the ledger rows the campaign drops or treats specially."""
    return reports.ledger_quality(_tables(spark, tables_dir), cfg)


def stock_reconciliation(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Items whose stored main-warehouse balance differs from the ledger's stock."""
    t = _tables(spark, tables_dir)
    return ledger.stock_reconciliation(t.movements, t.balances, cfg)


def monthly_stock_positions(
    spark: SparkSession, tables_dir: str, through: datetime | None = None, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Month-end stock history of the main warehouse, through the run's month unless told otherwise."""
    return ledger.monthly_stock_positions(_tables(spark, tables_dir).movements, cfg, through or cfg.run_moment)


def restated_stock(
    spark: SparkSession, tables_dir: str, months: tuple[date, date] = RESTATED_MONTHS, cfg: CampaignConfig = STANDARD_RUN
) -> DataFrame:
    """Main-warehouse stock at every monthly review, as known then and as known now."""
    return history.restated_stock(_tables(spark, tables_dir).movements, cfg, *months)


def stockout_periods(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Every period without stock in the main warehouse."""
    return history.stockout_periods(_tables(spark, tables_dir).movements, cfg)


def stock_receipt_layers(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The inflows each item's stock still consists of, the oldest units leaving first."""
    return ledger.stock_receipt_layers(_tables(spark, tables_dir).movements, cfg)


def campaign_sales_results(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = PREVIOUS_RUN) -> DataFrame:
    """What the items of a campaign sold in the month after its review, against the month before."""
    return reports.campaign_sales_results(_tables(spark, tables_dir), cfg)


def item_demand_comparison(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Per in-scope item: ledger against stored stock, consumption against sales demand."""
    return reports.item_demand_comparison(_tables(spark, tables_dir), cfg)


# Checks -----------------------------------------------------------------------


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated keys in the keyed input tables."""
    t = _tables(spark, tables_dir)
    names = (
        "tiers",
        "prices",
        "products",
        "product_lines",
        "product_groups",
        "movement_types",
        "movements",
        "sales_docs",
        "sales_doc_lines",
    )
    return checks.key_violations({name: t.read(name) for name in names})


def tier_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier rows missing a threshold, name or bonus."""
    return checks.tier_null_violations(_tables(spark, tables_dir).tiers)


def campaign_width_violations(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Campaign values too long or too large for the stored campaign table."""
    t = _tables(spark, tables_dir)
    checks.validate_tier_keys(t.tiers)
    return checks.campaign_width_violations(campaign.campaign_rows(t, cfg, check_tiers=False))


def conform_campaign(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """The computed campaign shaped into the stored columns and scales."""
    return campaign.conform_campaign(campaign.campaign_rows(_tables(spark, tables_dir), cfg))


# Loaders ----------------------------------------------------------------------


def load_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw ledger into a clean table: declared types, empty codes as NULL, copies removed."""
    return loaders.load_movements(spark, table_path(tables_dir, "movements"), fresh_dir(spark, "loads", "movements"))


def load_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load monthly consumption into a typed table, every row kept."""
    return loaders.load_consumption(
        spark, table_path(tables_dir, "consumption"), fresh_dir(spark, "loads", "consumption")
    )


def load_sales_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sales headers into a clean table, one row per document."""
    return loaders.load_sales_docs(spark, table_path(tables_dir, "sales_docs"), fresh_dir(spark, "loads", "sales_docs"))


def load_sales_doc_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sales lines into a clean table, one row per line."""
    return loaders.load_sales_doc_lines(
        spark, table_path(tables_dir, "sales_doc_lines"), fresh_dir(spark, "loads", "sales_doc_lines")
    )


# Stored campaign ----------------------------------------------------------------


def _refreshed_store(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig, store_dir: str | None = None
) -> store.CampaignStore:
    """The campaign store of ``store_dir``, or a new one, after a validated refresh."""
    t = _tables(spark, tables_dir)
    root = f"{store_dir}/campaign" if store_dir else fresh_dir(spark, "stores", "campaign")
    campaign_store = store.CampaignStore(spark, root)
    checks.validate_tiers(t.tiers)
    campaign_store.refresh(campaign.campaign_rows(t, cfg, check_tiers=False), prices=t.prices)
    return campaign_store


def _stored_campaign(spark: SparkSession, tables_dir: str, cfg: CampaignConfig, store_dir: str | None) -> DataFrame:
    """The rows stored in ``store_dir``, read without any input table; without a folder, those of a new refresh."""
    if store_dir is None:
        return _refreshed_store(spark, tables_dir, cfg).read()
    campaign_store = store.CampaignStore(spark, f"{store_dir}/campaign")
    if not campaign_store.exists():
        raise FileNotFoundError(f"no campaign is stored in {store_dir}; run campaign_refresh there first")
    return campaign_store.read()


def campaign_refresh(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Clear and reload the stored campaign from the inputs, validated; returns the stored rows."""
    return _refreshed_store(spark, tables_dir, cfg, store_dir).read()


def refresh_and_report(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """The monthly run: store campaign and tiers, then all reports read from what is stored."""
    place = store_dir or fresh_dir(spark, "stores", "monthly")
    _refreshed_store(spark, tables_dir, cfg, place)
    store.create_tier_table(spark, _tables(spark, tables_dir).tiers, f"{place}/tiers")
    return stored_reports(spark, tables_dir, place)


def stored_reports(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """All campaign reports from ``store_dir`` alone, as an earlier monthly run left it."""
    rows = _stored_campaign(spark, tables_dir, STANDARD_RUN, store_dir)
    return reports.all_reports(rows, store.read_tier_table(spark, f"{store_dir}/tiers"), REVIEW_PAIR)


def campaign_load(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Load the computed campaign into an empty store, all or nothing; returns the stored rows."""
    t = _tables(spark, tables_dir)
    campaign_store = store.CampaignStore(spark, fresh_dir(spark, "stores", "campaign"))
    campaign_store.clear()
    campaign_store.load(campaign.campaign_rows(t, cfg))
    return campaign_store.read()


def campaign_lookup(
    spark: SparkSession,
    tables_dir: str,
    item_id: str = REVIEW_ITEM,
    cfg: CampaignConfig = STANDARD_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """The review item's row of the stored campaign, from ``store_dir`` or after a refresh."""
    return reports.campaign_lookup(_stored_campaign(spark, tables_dir, cfg, store_dir), item_id)


def campaign_untiered(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Stored campaign rows without a tier, from ``store_dir`` or after a refresh."""
    return reports.campaign_untiered(_stored_campaign(spark, tables_dir, cfg, store_dir))


def campaign_group_list(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Distinct groups of the stored campaign by id, from ``store_dir`` or after a refresh."""
    return reports.campaign_group_list(_stored_campaign(spark, tables_dir, cfg, store_dir))


def campaign_report(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """The stored campaign without excess value and last receipt date, from ``store_dir`` or after a refresh."""
    return reports.campaign_report(_stored_campaign(spark, tables_dir, cfg, store_dir))


def excess_value_by_group_tier(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Items, stock, excess and value per group and tier of the stored campaign, from ``store_dir`` or after a refresh."""
    return reports.excess_value_by_group_tier(_stored_campaign(spark, tables_dir, cfg, store_dir))


def campaign_clustered_write(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Write the campaign clustered by group, tier, line and item, and read it back."""
    path = fresh_dir(spark, "layouts", "campaign")
    store.write_clustered(campaign.excess_campaign(_tables(spark, tables_dir), cfg), path)
    return store.read_clustered(spark, path)


def campaign_session_table(spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN) -> DataFrame:
    """Freeze the campaign as a session-private view and read it back."""
    rows = campaign.excess_campaign(_tables(spark, tables_dir), cfg)
    return store.freeze_campaign(spark, rows, SNAPSHOT_VIEW)


def tier_table_create(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the stored tier table from the tier rows, after checking them."""
    return store.create_tier_table(spark, _tables(spark, tables_dir).tiers, f"{store_dir}/tiers" if store_dir else fresh_dir(spark, "stores", "tiers"))


# Streaming ----------------------------------------------------------------------


def ledger_stock_stream(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Stream the ledger files into the running-stock table and return the table."""
    work = f"{store_dir}/ledger_stock" if store_dir else fresh_dir(spark, "streams", "ledger_stock")
    table = f"{work}/table"
    ledger_stock.run_ledger_stock_stream(spark, stream_path(tables_dir, "movements"), table, f"{work}/checkpoint", cfg)
    return ledger_stock.read_ledger_stock(spark, table)


def cover_alerts(
    spark: SparkSession, tables_dir: str, cfg: CampaignConfig = STANDARD_RUN, store_dir: str | None = None
) -> DataFrame:
    """Stream the ledger and return one alert for each time an item's cover changed its clearance tier."""
    t = _tables(spark, tables_dir)
    work = f"{store_dir}/cover_alerts" if store_dir else fresh_dir(spark, "streams", "cover_alerts")
    source = stream_path(tables_dir, "movements")
    alerts.run_cover_alerts(spark, source, t.consumption, t.tiers, f"{work}/table", f"{work}/checkpoint", cfg)
    return alerts.read_cover_alerts(spark, f"{work}/table")
