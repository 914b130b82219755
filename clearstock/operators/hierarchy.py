"""The catalogue hierarchy: item, product line, product group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearstock.config import CampaignConfig


def item_hierarchy(products: DataFrame, product_lines: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Every item with its line and group; an unknown line or group leaves NULL names.

    The lines and groups are small dimension tables; Spark broadcasts them when
    their measured size allows and shuffles otherwise.
    """
    lines = product_lines.select("line_id", "line_name", "group_id")
    groups = product_groups.select("group_id", "group_name")
    return (
        products.select("item_id", "item_name", "line_id")
        .join(lines, "line_id", "left")
        .join(groups, "group_id", "left")
        .select("item_id", "item_name", "line_id", "line_name", "group_id", "group_name")
    )


def campaign_groups(product_groups: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """The product groups the campaign covers; a listed group without a row gives none."""
    return product_groups.where(F.col("group_id").isin(*cfg.groups)).select("group_id", "group_name")
