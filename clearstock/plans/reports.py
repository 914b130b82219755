"""Reports over a stored campaign, and cross-checks between demand and stock sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.codes import posted
from clearstock.functions.dates import ts_literal
from clearstock.functions.numbers import dec
from clearstock.operators.ledger import current_stock
from clearstock.operators.sales import average_sales, sales_around
from clearstock.plans.campaign import excess_campaign, in_scope_items
from clearstock.schemas import CAMPAIGN_NAMES
from clearstock.sources.tables import Tables

REPORT_COLUMNS = tuple(c for c in CAMPAIGN_NAMES if c not in ("excess_value", "last_receipt_at"))


def campaign_lookup(campaign: DataFrame, item_id: str) -> DataFrame:
    """The stored row of one item (exact id match)."""
    return campaign.where(F.col("item_id") == F.lit(item_id))


def campaign_untiered(campaign: DataFrame) -> DataFrame:
    """Stored rows that got no tier."""
    return campaign.where(F.col("tier_name").isNull())


def campaign_group_list(campaign: DataFrame) -> DataFrame:
    """Distinct groups present in the campaign, by id with a missing id last."""
    return (
        campaign.select("group_id", "group_name")
        .distinct()
        .orderBy(F.asc_nulls_last("group_id"), F.asc_nulls_last("group_name"))
    )


def campaign_report(campaign: DataFrame) -> DataFrame:
    """Every stored row with all columns but the excess value and the last receipt date."""
    return campaign.select(*REPORT_COLUMNS)


def all_reports(campaign: DataFrame, tiers: DataFrame, items: Iterable[str]) -> DataFrame:
    """Every campaign report in one result: ``lookup`` of the items, ``untiered``, ``groups``, ``tiers`` and ``full``."""

    def rows(report: str, df: DataFrame, name: str, **columns: str) -> DataFrame:
        kinds = {"item_id": "string", "group_id": "int", "tier_id": "int", "excess_qty": "decimal(12,2)"}
        values = {c: F.col(columns[c]) if c in columns else F.lit(None) for c in kinds}
        out = {c: v.cast(kinds[c]).alias(c) for c, v in values.items()}
        return df.select(
            F.lit(report).alias("report"), out["item_id"], out["group_id"], out["tier_id"],
            F.col(name).alias("name"), out["excess_qty"],
        )

    stored = {c: c for c in ("item_id", "group_id", "tier_id", "excess_qty")}
    parts = [
        rows("lookup", campaign.where(F.col("item_id").isin(*items)), "item_name", **stored),
        rows("untiered", campaign_untiered(campaign), "item_name", **stored),
        rows("groups", campaign.select("group_id", "group_name").distinct(), "group_name", group_id="group_id"),
        rows("tiers", tiers, "tier_name", tier_id="tier_id"),
        rows("full", campaign, "item_name", **stored),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def campaign_sales_results(t: Tables, cfg: CampaignConfig) -> DataFrame:
    """Each campaign item's sales in the month after the review, beside the month before and its excess."""
    before, after = (cfg.months_later(m).as_of_moment for m in (-1, 1))
    sold = sales_around(t.sales_docs, t.sales_doc_lines, cfg, before, cfg.as_of_moment, after)
    items = excess_campaign(t, cfg).select("item_id", "tier_id", "excess_qty").join(sold, "item_id", "left")
    zero = dec(0)
    quantity = {c: F.coalesce(c, zero).cast(T.DecimalType(28, 4)) for c in ("sold_qty_before", "sold_qty")}
    return items.select(
        "item_id",
        "tier_id",
        "excess_qty",
        quantity["sold_qty_before"].alias("sold_qty_before"),
        quantity["sold_qty"].alias("sold_qty"),
        F.coalesce("sold_amount", zero).cast(T.DecimalType(38, 2)).alias("sold_amount"),
        F.greatest(F.col("excess_qty") - quantity["sold_qty"], zero).cast(T.DecimalType(28, 4)).alias("excess_left"),
    )


def excess_value_by_group_tier(campaign: DataFrame) -> DataFrame:
    """Items, stock, excess and its value per product group and tier; untiered rows together."""
    return campaign.groupBy("group_id", "tier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.sum("stock").cast(T.DecimalType(22, 2)).alias("stock"),
        F.sum("excess_qty").cast(T.DecimalType(22, 2)).alias("excess_qty"),
        F.sum("excess_value").cast(T.DecimalType(24, 4)).alias("excess_value"),
        F.count_if(F.col("net_price").isNull()).cast("bigint").alias("n_unpriced"),
    )


def item_demand_comparison(t: Tables, cfg: CampaignConfig) -> DataFrame:
    """Per in-scope item: ledger stock against stored balance, consumption against sales demand.

    Items whose sources disagree stand out; every input is aggregated to one row
    per item before the joins.
    """
    scope = in_scope_items(t, cfg).select(
        "item_id", F.col("stock").alias("ledger_stock"), F.col("avg_qty").alias("avg_consumption")
    )
    balance = current_stock(t.balances, cfg).withColumnRenamed("stock", "balance_stock")
    sales = average_sales(t.sales_docs, t.sales_doc_lines, cfg).select(
        "item_id",
        F.col("avg_qty").alias("avg_sales_qty"),
        F.col("avg_amount").alias("avg_sales_amount"),
    )
    zero = dec("0.00")
    return (
        scope.join(balance, "item_id", "left")
        .join(sales, "item_id", "left")
        .select(
            "item_id",
            F.col("ledger_stock").cast(T.DecimalType(28, 4)).alias("ledger_stock"),
            F.col("balance_stock").cast(T.DecimalType(28, 4)).alias("balance_stock"),
            F.coalesce("avg_consumption", zero).cast(T.DecimalType(14, 2)).alias("avg_consumption"),
            F.coalesce("avg_sales_qty", zero).cast(T.DecimalType(14, 2)).alias("avg_sales_qty"),
            F.coalesce("avg_sales_amount", zero).cast(T.DecimalType(14, 2)).alias("avg_sales_amount"),
        )
    )


def campaign_trend(versions: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Items, stock, excess and its value per group and tier for each labelled campaign version.

    One small aggregate per version, stacked; ``review`` is the version's label.
    """
    parts = [excess_value_by_group_tier(rows).select(F.lit(label).alias("review"), "*") for label, rows in versions]
    if not parts:
        raise ValueError("no campaign versions given")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


AGE_BUCKETS = ((0, 5, "0-5 months"), (6, 11, "6-11 months"), (12, 23, "12-23 months"), (24, None, "24+ months"))


def campaign_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How each item's place in the campaign changed between two runs.

    ``change`` is 'entered' or 'left' the campaign, 'tiered' or 'untiered', 'tier
    changed' or 'same tier'. Both runs hold one row per item, so the full outer
    join by item is one-to-one.
    """
    prev = previous.select(
        "item_id",
        F.col("tier_id").alias("previous_tier_id"),
        F.col("excess_qty").alias("previous_excess_qty"),
        F.lit(True).alias("in_previous"),
    )
    cur = current.select("item_id", "tier_id", "excess_qty", F.lit(True).alias("in_current"))
    both = prev.join(cur, "item_id", "full_outer")
    change = (
        F.when(F.col("in_previous").isNull(), F.lit("entered"))
        .when(F.col("in_current").isNull(), F.lit("left"))
        .when(F.col("previous_tier_id").eqNullSafe(F.col("tier_id")), F.lit("same tier"))
        .when(F.col("previous_tier_id").isNull(), F.lit("tiered"))
        .when(F.col("tier_id").isNull(), F.lit("untiered"))
        .otherwise(F.lit("tier changed"))
    )
    zero = dec("0.00")
    return both.select(
        "item_id",
        "previous_tier_id",
        "tier_id",
        "previous_excess_qty",
        "excess_qty",
        (F.coalesce("excess_qty", zero) - F.coalesce("previous_excess_qty", zero))
        .cast(T.DecimalType(13, 2))
        .alias("excess_change"),
        change.alias("change"),
    )


def stock_age_profile(campaign: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Campaign stock and excess per product group and months since the last receipt.

    Whole months from the last receipt to ``as_of``; items never received, and
    items whose last receipt is later than ``as_of``, form buckets of their own.
    """
    months = F.floor(F.months_between(ts_literal(cfg.as_of_moment), F.col("last_receipt_at"), roundOff=False))
    bucket = F.when(F.col("last_receipt_at").isNull(), F.lit("never received")).when(
        months < 0, F.lit("received after as-of date")
    )
    for low, high, label in AGE_BUCKETS:
        cond = months >= low if high is None else months.between(low, high)
        bucket = bucket.when(cond, F.lit(label))
    return (
        campaign.withColumn("age_bucket", bucket)
        .groupBy("group_id", "age_bucket")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_items"),
            F.sum("stock").cast(T.DecimalType(22, 2)).alias("stock"),
            F.sum("excess_qty").cast(T.DecimalType(22, 2)).alias("excess_qty"),
            F.sum("excess_value").cast(T.DecimalType(24, 4)).alias("excess_value"),
        )
    )


LEDGER_VALUE_COLUMNS = (
    "movement_id",
    "warehouse_id",
    "item_id",
    "direction",
    "qty",
    "status",
    "movement_type",
    "moved_at",
    "recorded_at",
)


def ledger_quality(t: Tables, cfg: CampaignConfig) -> DataFrame:
    """Per stored warehouse code, the ledger rows the campaign drops or treats specially.

    ``n_rows`` counts rows as stored, re-sent copies included; every other count
    is of movements (each id once): not posted (void or missing status), no
    direction, no quantity, negative quantity, a movement type or an item the
    lists do not know, and rows recorded after ``as_of`` for movements made on
    or before it (what a review run at that moment could not see). Warehouse
    codes are kept as stored, so 'F0 ' and NULL stand apart from 'F0'.

    Raw rows are grouped by their whole value first, which removes and counts
    copies in one shuffle; movements are then summed per warehouse, item and
    type, partially on the map side so a busy item arrives pre-summed, and only
    those sums meet the item and type lists.
    """
    as_of = ts_literal(cfg.as_of_moment)
    movements = t.movements.groupBy(*LEDGER_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    # A flag that comes out NULL counts as false; a missing status is not posted.
    flags = {
        "n_not_posted": ~F.coalesce(posted(F.col("status"), cfg.void_status), F.lit(False)),
        "n_no_direction": F.col("direction").isNull() | (F.col("direction") == F.lit("")),
        "n_no_qty": F.col("qty").isNull(),
        "n_negative_qty": F.col("qty") < F.lit(0),
        "n_late_for_review": (F.col("moved_at") <= as_of) & (F.col("recorded_at") > as_of),
    }
    per_key = movements.groupBy("warehouse_id", "item_id", "movement_type").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_movements"),
        *[F.count_if(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()],
    )
    items = t.products.select("item_id").distinct().withColumn("known_item", F.lit(True))
    types = t.movement_types.select("movement_type").distinct().withColumn("known_type", F.lit(True))
    joined = per_key.join(items, "item_id", "left").join(types, "movement_type", "left")
    return joined.groupBy("warehouse_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_movements").cast("bigint").alias("n_movements"),
        *[
            F.sum(name).cast("bigint").alias(name)
            for name in ("n_not_posted", "n_no_direction", "n_no_qty", "n_negative_qty")
        ],
        F.sum(F.when(F.col("known_type").isNull(), F.col("n_movements")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("n_unknown_type"),
        F.sum(F.when(F.col("known_item").isNull(), F.col("n_movements")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("n_unknown_item"),
        F.sum("n_late_for_review").cast("bigint").alias("n_late_for_review"),
    )
