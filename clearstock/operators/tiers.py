"""Clearance tiers: bands of months of cover and the range joins that use them.

The tier table is keyed by a unique three-digit id, so a valid one holds at most
1,999 rows; that bound is what lets the bands be broadcast to every task of a
range join. ``tier_bands`` checks the tier table first (one small Spark job), so
an invalid or oversized table is refused rather than broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearstock.config import CampaignConfig
from clearstock.functions.dates import ts_literal
from clearstock.operators.checks import validate_tiers

BAND_COLUMNS = ("tier_id", "tier_name", "min_months", "discount", "bonus", "band_from", "band_to")


def tier_bands(tiers: DataFrame, cfg: CampaignConfig, validate: bool = True) -> DataFrame:
    """Thresholds as closed ranges: from each threshold to one less than the next.

    Ordered by threshold and then id; the last band ends at ``open_band_end``.
    With equal thresholds every tier but the highest id gets an empty band, so the
    highest id wins. Unless ``validate`` is False, the tier rows are checked first
    (unique non-NULL three-digit ids, required values, widths).
    """
    if validate:
        validate_tiers(tiers)
    order = Window.orderBy(F.col("min_months"), F.col("tier_id"))
    return tiers.select(
        "tier_id",
        "tier_name",
        "min_months",
        "discount",
        "bonus",
        F.col("min_months").alias("band_from"),
        F.lead(F.col("min_months") - 1, 1, cfg.open_band_end).over(order).cast("int").alias("band_to"),
    )


def _eligible(receipt_at: Column, cfg: CampaignConfig) -> Column:
    return receipt_at.isNull() | (receipt_at < ts_literal(cfg.receipt_cutoff))


def assign_tier(
    position: DataFrame,
    bands: DataFrame,
    cfg: CampaignConfig,
    cover: str = "cover_months",
    receipt_at: str = "last_receipt_at",
) -> DataFrame:
    """Left range join on whole months of cover, with the recency test in the join.

    A recent receipt blanks the tier and keeps the row, as does cover below the
    first band or past the last.
    """
    b = F.broadcast(bands.select(*BAND_COLUMNS).alias("band"))
    whole = F.floor(F.col(cover))
    cond = whole.between(F.col("band.band_from"), F.col("band.band_to")) & _eligible(F.col(receipt_at), cfg)
    return position.join(b, cond, "left").drop("band_from", "band_to", "min_months")


def match_tier_exact(
    position: DataFrame, bands: DataFrame, cover: str = "cover_months"
) -> DataFrame:
    """Inner range join on unfloored cover: items between two bands drop out."""
    b = F.broadcast(bands.select(*BAND_COLUMNS).alias("band"))
    cond = F.col(cover).between(F.col("band.band_from"), F.col("band.band_to"))
    return position.join(b, cond, "inner").drop("band_from", "band_to", "min_months")


def tier_list(tiers: DataFrame) -> DataFrame:
    """Tier names and ids in id order."""
    return tiers.select("tier_name", "tier_id").orderBy(F.asc_nulls_last("tier_id"))
