"""What clearing a campaign's excess would bring, and what other warehouses could use instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig, shift_months
from clearstock.functions.codes import posted
from clearstock.functions.dates import ts_literal
from clearstock.functions.numbers import dec, signed_quantity
from clearstock.operators.ledger import distinct_movements

QTY = T.DecimalType(28, 4)
#: Movement types by which stock is used up.
ISSUES = ("21", "22")


def clearance_margin(campaign: DataFrame, valued_ledger: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Proceeds of each tiered item's excess at its discounted price, against what those units cost.

    The cost is the moving average after the item's last movement in the warehouse up to
    ``as_of``. A missing discount is none; a missing price or cost leaves what depends on it NULL.
    """
    costs = (
        valued_ledger.where((F.col("warehouse_id") == F.lit(cfg.warehouse)) & (F.col("moved_at") <= ts_literal(cfg.as_of_moment)))
        .groupBy("item_id")
        .agg(F.max_by("average_cost", F.struct("moved_at", "movement_id")).cast("double").alias("average_cost"))
    )
    excess = F.col("excess_qty").cast("double")
    discount = F.coalesce("discount", F.lit(0)) / 100
    return (
        campaign.where("tier_id IS NOT NULL AND excess_qty > 0")
        .join(costs, "item_id", "left")
        .withColumn("proceeds", excess * F.col("net_price").cast("double") * (1 - discount))
        .withColumn("cost_value", excess * F.col("average_cost"))
        .select(
            "item_id", "tier_id", "excess_qty", "proceeds", "average_cost", "cost_value",
            (F.col("proceeds") - F.col("cost_value")).alias("margin"),
        )
    )


def excess_transfers(campaign: DataFrame, movements: DataFrame, balances: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """How much of each item's excess other warehouses could use within a year, and what to send them.

    A warehouse needs what it issued of the item in the year before ``as_of``, less what it has.
    An item's excess goes to the largest need first, ties by warehouse, until it is used up.
    """
    as_of = cfg.as_of_moment
    excess = campaign.where("excess_qty > 0").select("item_id", "excess_qty")
    receivers = balances.where((F.col("warehouse_id") != F.lit(cfg.warehouse)) & (F.col("warehouse_id") != F.lit("")))
    rows = distinct_movements(
        movements.where(posted(F.col("status"), cfg.void_status) & (F.col("moved_at") <= ts_literal(as_of))),
        ("movement_id", "item_id", "warehouse_id", "direction", "qty", "movement_type", "moved_at"),
        cfg.deduplicate,
    )
    used = (
        (F.col("direction") == F.lit(cfg.outbound))
        & F.col("movement_type").isin(*ISSUES)
        & (F.col("moved_at") > ts_literal(shift_months(as_of, -12)))
    )
    zero = dec(0).cast(QTY)
    needs = (
        rows.groupBy("item_id", "warehouse_id")
        .agg(
            F.coalesce(F.sum(F.when(used, F.col("qty"))), zero).cast(QTY).alias("year_use"),
            F.coalesce(F.sum(signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound)), zero).cast(QTY).alias("stock"),
        )
        .withColumn("need_qty", (F.col("year_use") - F.greatest("stock", zero)).cast(QTY))
        .where("need_qty > 0")
        .join(receivers.select("warehouse_id").distinct(), "warehouse_id", "left_semi")
    )
    # An item has one row per warehouse at most.
    before = Window.partitionBy("item_id").orderBy(F.desc("need_qty"), "warehouse_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("excess_qty") - F.coalesce(F.sum("need_qty").over(before), zero)
    return needs.join(excess, "item_id").select(
        "item_id", "warehouse_id", "year_use", "need_qty", F.greatest(F.least("need_qty", left), zero).cast(QTY).alias("send_qty")
    )
