"""The consumption-driven clearance campaign.

Per catalogue item in the campaign's product groups that holds stock in the
main warehouse: average monthly demand, months of cover, demand projected over
12, 24 and 36 months, the stock beyond a year of demand and its value at list
price, and the discount tier its cover earns.

The plan aggregates each fact table to one row per item before any join:
the ledger (stock and last receipt from a single scan) and consumption (the
demand window). Every join after that is one-to-one by item, so nothing fans
out and a busy item costs no more than a quiet one. The dimension tables are
broadcast by Spark when their measured size allows; the tier bands are
broadcast explicitly for the range join, which their three-digit key bounds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.numbers import (
    dec,
    excess_quantity,
    months_of_cover,
    projected,
    round_to_scale,
)
from clearstock.operators.demand import average_consumption
from clearstock.operators.hierarchy import item_hierarchy
from clearstock.operators.ledger import ledger_position
from clearstock.operators.tiers import assign_tier, tier_bands
from clearstock.schemas import CAMPAIGN_COLUMNS
from clearstock.sources.tables import Tables

# Order in which the campaign is computed; the stored order differs (the last
# receipt date is stored tenth), so storing matches columns by name.
COMPUTED_ORDER = (
    "item_id",
    "item_name",
    "line_id",
    "line_name",
    "group_id",
    "group_name",
    "stock",
    "avg_qty",
    "net_price",
    "cover_months",
    "demand_12m",
    "demand_24m",
    "demand_36m",
    "excess_qty",
    "excess_value",
    "tier_id",
    "tier_name",
    "discount",
    "bonus",
    "last_receipt_at",
)


def _only(df: DataFrame, items: Iterable[str] | None) -> DataFrame:
    if items is None:
        return df
    return df.where(F.col("item_id").isin(*list(items)))


def item_position(t: Tables, cfg: CampaignConfig, items: Iterable[str] | None = None) -> DataFrame:
    """Every catalogue item with its hierarchy, stock at ``as_of``, average demand and last receipt.

    Missing stock and demand read as zero. ``items`` restricts every input scan to
    the listed items, so the result for one item never depends on the others.
    """
    items = list(items) if items is not None else None
    hierarchy = item_hierarchy(_only(t.products, items), t.product_lines, t.product_groups)
    ledger = ledger_position(_only(t.movements, items), cfg)
    demand = average_consumption(_only(t.consumption, items), cfg)
    return (
        hierarchy.join(ledger, "item_id", "left")
        .join(demand, "item_id", "left")
        .select(
            "item_id",
            "item_name",
            "line_id",
            "line_name",
            "group_id",
            "group_name",
            F.coalesce(F.col("stock"), dec(0)).cast(T.DecimalType(28, 4)).alias("stock"),
            F.coalesce(F.col("avg_qty"), dec("0.00")).cast(T.DecimalType(14, 2)).alias("avg_qty"),
            "last_receipt_at",
        )
    )


def in_scope(position: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Items of the campaign's groups (the line's group) holding positive stock."""
    return position.where(F.col("group_id").isin(*cfg.groups) & (F.col("stock") > 0))


def in_scope_items(t: Tables, cfg: CampaignConfig, items: Iterable[str] | None = None) -> DataFrame:
    return in_scope(item_position(t, cfg, items), cfg)


def unique_prices(prices: DataFrame) -> DataFrame:
    """One price per item; an item listed twice fails the job instead of doubling its row.

    The aggregation is keyed by item, like the join that follows, so it costs no
    extra shuffle.
    """
    return prices.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_prices"), F.max("net_price").alias("net_price")
    ).select(
        "item_id",
        F.when(
            F.col("n_prices") > 1,
            F.raise_error(F.concat(F.lit("prices hold more than one row for item "), F.col("item_id"))),
        )
        .otherwise(F.col("net_price"))
        .cast(T.DecimalType(14, 4))
        .alias("net_price"),
    )


def attach_list_price(scope: DataFrame, prices: DataFrame) -> DataFrame:
    """Each item with its list price; NULL when the price list has none."""
    return scope.join(unique_prices(prices), "item_id", "left")


def with_projections(df: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Demand over each horizon, exact: ``avg_qty * months``; nothing is clamped."""
    return df.select(
        "*",
        *[
            projected(F.col("avg_qty"), h).cast(T.DecimalType(17, 2)).alias(f"demand_{h}m")
            for h in cfg.horizons
        ],
    )


def with_cover(df: DataFrame, cfg: CampaignConfig) -> DataFrame:
    return df.withColumn(
        "cover_months",
        months_of_cover(F.col("stock"), F.col("avg_qty"), cfg.min_demand).cast(T.DecimalType(18, 2)),
    )


def with_excess_qty(df: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Stock beyond the first horizon's demand, never negative."""
    first = f"demand_{cfg.horizons[0]}m"
    excess = excess_quantity(F.col("stock"), F.col(first)).cast(T.DecimalType(28, 4))
    return df.withColumn("excess_qty", excess)


def with_excess_value(df: DataFrame) -> DataFrame:
    """The excess valued at list price, exactly; NULL without a price."""
    return df.withColumn(
        "excess_value",
        (F.col("net_price") * F.col("excess_qty").cast(T.DecimalType(23, 4))).cast(T.DecimalType(38, 8)),
    )


def with_excess(df: DataFrame, cfg: CampaignConfig) -> DataFrame:
    return with_excess_value(with_excess_qty(df, cfg))


def campaign_rows(
    t: Tables, cfg: CampaignConfig, items: Iterable[str] | None = None, check_tiers: bool = True
) -> DataFrame:
    """The campaign before rounding to stored scales, in computed column order.

    With ``check_tiers`` False the caller has checked the tier table already.
    """
    items = list(items) if items is not None else None
    scope = in_scope_items(t, cfg, items)
    priced = attach_list_price(scope, _only(t.prices, items))
    measured = with_excess(with_cover(with_projections(priced, cfg), cfg), cfg)
    tiered = assign_tier(measured, tier_bands(t.tiers, cfg, check_tiers), cfg)
    return tiered.select(*COMPUTED_ORDER)


def conform_campaign(rows: DataFrame) -> DataFrame:
    """The 20 stored columns, by name and in stored order, rounded to stored scales.

    Rounding is half away from zero; a value too large for its column fails the
    job instead of turning into NULL.
    """
    return rows.select(
        *[round_to_scale(F.col(name), dtype, name).alias(name) for name, dtype, _ in CAMPAIGN_COLUMNS]
    )


def excess_campaign(t: Tables, cfg: CampaignConfig, items: Iterable[str] | None = None) -> DataFrame:
    """The campaign as stored: one row per in-scope item, 20 columns."""
    return conform_campaign(campaign_rows(t, cfg, items))


def excess_campaign_item(t: Tables, cfg: CampaignConfig, item_id: str) -> DataFrame:
    """The campaign row of one item, computed from that item's rows only; none if out of scope."""
    return excess_campaign(t, cfg, [item_id])
