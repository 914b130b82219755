"""Rankings of the whole campaign with running totals, without sorting it in one task.

Items are range-partitioned by rank and sorted once. Each partition's total is carried to
the partitions behind it, and running sums are taken inside partitions only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.functions.numbers import dec
from clearstock.sources.paths import ensure_checkpoint_dir

SUM = T.DecimalType(38, 4)


def running_totals(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` (from 1), ``running`` (the value of the row and all before it) and ``total``.

    ``order`` must tell all rows apart. The sorted rows are kept in the checkpoint folder, so
    that every later step sees the same partitions.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33))
        .checkpoint()
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per partition.
    parts = (
        placed.groupBy("part")
        .agg(F.sum(value).cast(SUM).alias("part_sum"), F.count(F.lit(1)).alias("n"), F.min("place").alias("begin"))
        .select(
            "part",
            "begin",
            F.coalesce(F.sum("part_sum").over(before), dec(0)).cast(SUM).alias("sum_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
            F.sum("part_sum").over(everything).cast(SUM).alias("total"),
        )
    )
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("inside", F.sum(value).over(within))
        .join(parts, "part")
        .withColumn("position", F.col("place") - F.col("begin") + F.col("n_before") + 1)
        .withColumn("running", (F.col("inside") + F.col("sum_before")).cast(SUM))
        .drop("part", "place", "begin", "inside", "sum_before", "n_before")
    )


def excess_pareto(campaign: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Campaign items ranked by excess value, with the class their place in the total earns.

    Class A as long as the items ranked above hold less than ``a_share`` percent of the total,
    then B up to ``b_share`` percent, then C. Items without a value are left out.
    """
    valued = campaign.where("excess_value > 0").select("item_id", "excess_value")
    ranked = running_totals(valued, [F.desc("excess_value"), F.asc("item_id")], "excess_value")
    above = (F.col("running") - F.col("excess_value")).cast(T.DecimalType(34, 4)) * 100
    total = F.col("total").cast(T.DecimalType(34, 4))
    return ranked.select(
        "item_id",
        "excess_value",
        F.col("position").alias("value_rank"),
        F.col("running").alias("running_value"),
        (F.col("running").cast("double") / F.col("total").cast("double")).alias("running_share"),
        F.when(above < total * a_share, "A").when(above < total * b_share, "B").otherwise("C").alias("abc_class"),
    )


def budgeted_campaign(campaign: DataFrame, budget: Decimal | None = None, parts: int = 4) -> DataFrame:
    """The campaign items that clear the most value per unit of bonus within a budget.

    Clearing an item costs its bonus for every excess unit. Items are taken by list price per
    unit of bonus, highest first and those without bonus before all others, until the next one
    would exceed ``budget``; cheaper ones behind it do not fill the gap. Without a budget it is
    one of ``parts`` equal parts of what clearing everything costs.
    """
    bonus = F.greatest(F.col("bonus"), dec(0))
    # More digits than two different ratios can share.
    ratio = F.when(bonus > 0, F.col("net_price").cast(T.DecimalType(24, 14)) / bonus.cast(T.DecimalType(6, 2)))
    candidates = campaign.where("tier_id IS NOT NULL AND excess_value > 0").select(
        "item_id", "tier_id", "excess_qty", "excess_value", (bonus * F.col("excess_qty")).cast(T.DecimalType(28, 4)).alias("cost"), ratio.alias("ratio")
    )
    ranked = running_totals(candidates, [F.desc_nulls_first("ratio"), F.asc("item_id")], "cost")
    running = F.col("running").cast(T.DecimalType(36, 4))
    within = running * parts <= F.col("total") if budget is None else running <= F.lit(budget)
    return ranked.where(within).select(
        "item_id", "tier_id", "excess_qty", "excess_value", "cost", F.col("running").alias("running_cost")
    )
