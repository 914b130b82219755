"""The sales-driven variant of the clearance campaign.

It differs from the consumption campaign on purpose, in six ways:

* demand is the average of sold quantities (and amounts) over the previous
  ``avg_months`` calendar months, which may cross a year;
* items with a non-void purchase receipt since the cutoff, in any warehouse,
  are removed rather than left without a tier;
* only a missing average becomes the 0.01 floor: an average of exactly zero is
  an error and a negative one gives negative cover;
* the tier is the band holding the unfloored cover, and items that fall
  between two bands are dropped;
* the group-name column carries the product line's name;
* there is no price or value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.numbers import dec, excess_quantity, months_of_cover_unfloored, projected
from clearstock.operators.hierarchy import item_hierarchy
from clearstock.operators.ledger import recently_received_items, stock_and_recent_receipt
from clearstock.operators.sales import average_sales
from clearstock.operators.tiers import match_tier_exact, tier_bands
from clearstock.sources.tables import Tables

SALES_CAMPAIGN_COLUMNS = (
    "item_id",
    "item_name",
    "line_id",
    "line_name",
    "group_id",
    "group_name",
    "stock",
    "avg_qty",
    "avg_amount",
    "cover_months",
    "demand_12m",
    "excess_qty",
    "tier_name",
    "discount",
    "bonus",
)


def exclude_recently_received(scope: DataFrame, t: Tables, cfg: CampaignConfig) -> DataFrame:
    """Drop items with a non-void blocking receipt since the cutoff (a NOT EXISTS)."""
    return scope.join(recently_received_items(t.movements, cfg), "item_id", "left_anti")


def sales_scope(t: Tables, cfg: CampaignConfig) -> DataFrame:
    """Catalogue items of the campaign's groups with positive stock and no recent blocking receipt.

    Stock and the recent-receipt test come out of one pass and one
    de-duplicating shuffle of the ledger instead of two scans.
    """
    hierarchy = item_hierarchy(t.products, t.product_lines, t.product_groups)
    position = stock_and_recent_receipt(t.movements, cfg).where(
        (F.col("stock") > 0) & ~F.col("recently_received")
    )
    return hierarchy.join(position.select("item_id", "stock"), "item_id", "inner").where(
        F.col("group_id").isin(*cfg.groups)
    )


def sales_cover(t: Tables, cfg: CampaignConfig) -> DataFrame:
    """Items still in scope with stock, sales averages (NULL without sales) and cover.

    Cover divides by the joined average before missing averages are filled in.
    """
    scope = sales_scope(t, cfg)
    averages = average_sales(t.sales_docs, t.sales_doc_lines, cfg)
    return scope.join(averages, "item_id", "left").withColumn(
        "cover_months",
        months_of_cover_unfloored(F.col("stock"), F.col("avg_qty"), cfg.min_demand).cast(T.DecimalType(18, 2)),
    )


def sales_excess_campaign(t: Tables, cfg: CampaignConfig) -> DataFrame:
    """The sales-driven campaign: one row per remaining item whose cover lies in a tier band."""
    first = cfg.horizons[0]
    rows = sales_cover(t, cfg).select(
        "item_id",
        "item_name",
        "line_id",
        "line_name",
        "group_id",
        F.col("line_name").alias("group_name"),
        F.col("stock").cast(T.DecimalType(18, 4)).alias("stock"),
        F.coalesce("avg_qty", dec("0.00")).cast(T.DecimalType(14, 2)).alias("avg_qty"),
        F.coalesce("avg_amount", dec("0.00")).cast(T.DecimalType(14, 2)).alias("avg_amount"),
        "cover_months",
    )
    rows = rows.withColumn(
        "demand_12m", projected(F.col("avg_qty"), first).cast(T.DecimalType(16, 2))
    ).withColumn(
        "excess_qty", excess_quantity(F.col("stock"), F.col("demand_12m")).cast(T.DecimalType(18, 4))
    )
    return match_tier_exact(rows, tier_bands(t.tiers, cfg)).select(*SALES_CAMPAIGN_COLUMNS)
