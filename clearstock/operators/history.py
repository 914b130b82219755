"""Stock over time: what was known at past reviews, and periods without stock.

Running sums are split by time, so that an item with a large part of the ledger is spread
over many tasks: totals per month or day are carried forward first, and only movements
within one day are put in order.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.codes import posted
from clearstock.functions.dates import ts_literal
from clearstock.functions.numbers import dec, signed_quantity
from clearstock.operators.ledger import distinct_movements, posted_movements
from clearstock.operators.series import month_number, month_start

QTY = T.DecimalType(28, 4)


def restated_stock(movements: DataFrame, cfg: CampaignConfig, first: date, last: date) -> DataFrame:
    """Stock at monthly reviews as it was known then, and as it is known now.

    Reviews take place at 00:00 on the first of every month from ``first`` to ``last``. A movement
    counts from the review after it was made (``stock_now``), and from the review after it was
    recorded too (``stock_then``); in between it is late (``n_late``). One row per review and
    item that had moved by then, whenever that was recorded.
    """
    low, high = month_number(first), month_number(last)

    def review_after(column: str):
        moment = F.col(column)
        month = F.year(moment) * 12 + F.month(moment) - 1
        within = (moment > F.trunc(moment, "month").cast("timestamp_ntz")).cast("int")
        return F.greatest(month + within, F.lit(low))

    rows = distinct_movements(
        movements.where(
            (F.col("warehouse_id") == F.lit(cfg.warehouse))
            & posted(F.col("status"), cfg.void_status)
            & (F.col("moved_at") <= ts_literal(datetime(last.year, last.month, 1)))
        ),
        ("movement_id", "item_id", "direction", "qty", "moved_at", "recorded_at"),
        cfg.deduplicate,
    ).select(
        "item_id",
        F.coalesce(signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound), dec(0)).cast(QTY).alias("qty"),
        review_after("moved_at").alias("moved"),
        F.greatest(review_after("recorded_at"), review_after("moved_at")).alias("recorded"),
    )
    # Two running sums over reviews: one by the month moved, one by the month recorded.
    totals = rows.groupBy("item_id", "moved", "recorded").agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    made = F.struct(F.col("moved").alias("review"), F.col("qty").alias("now"), dec(0).cast(QTY).alias("then"), F.col("n").alias("late"))
    known = F.struct(F.col("recorded").alias("review"), dec(0).cast(QTY).alias("now"), F.col("qty").alias("then"), (zero - F.col("n")).alias("late"))
    changes = (
        totals.select("item_id", F.explode(F.array(made, known)).alias("change"))
        .select("item_id", "change.*")
        .where(F.col("review") <= high)
        .groupBy("item_id", "review")
        .agg(*[F.sum(c).alias(c) for c in ("now", "then", "late")])
    )
    by_item = Window.partitionBy("item_id").orderBy("review")
    upto = by_item.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.select(
            "item_id",
            *[F.sum(c).over(upto).alias(c) for c in ("now", "then", "late")],
            "review",
            F.coalesce(F.lead("review").over(by_item) - 1, F.lit(high)).alias("until"),
        )
        .withColumn("review", F.explode(F.sequence("review", "until")))
        .select(
            month_start(F.col("review")).alias("review_date"),
            "item_id",
            F.col("then").cast(QTY).alias("stock_then"),
            F.col("now").cast(QTY).alias("stock_now"),
            F.col("late").alias("n_late"),
        )
    )


def stockout_periods(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Every period in which an item had no stock in the warehouse, up to ``as_of``.

    Movements at the same instant act together. A period starts where stock is 0 or less for the
    first time, or again after stock above 0, and ends at the next instant with stock above 0;
    ``ended_at`` is NULL while it lasts. ``days`` counts full days, to ``as_of`` if it lasts.
    """
    change = F.coalesce(signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound), dec(0))
    # Dealt once by item and day, changes stay there: only totals of days and parts of periods move on. Rows without an
    # item or day are in no period; left out here, they spare the join below a shuffle for a filter of its own.
    day = F.to_date("at")
    changes = (
        posted_movements(movements, cfg)
        .select("item_id", F.col("moved_at").alias("at"), change.alias("change"))
        .where(F.col("item_id").isNotNull() & day.isNotNull())
        .repartition("item_id", day)
        .withColumn("day", day)
    )
    earlier_days = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        changes.groupBy("item_id", "day")
        .agg(F.sum("change").alias("change"))
        .select("item_id", "day", F.sum("change").over(earlier_days).alias("opening"))
    )
    # Up to and including the instant, so that all movements of one instant have the same stock.
    within = Window.partitionBy("item_id", "day").orderBy("at")
    stock, at = F.col("stock"), F.col("at")
    was_out = F.coalesce(F.col("before") <= 0, F.lit(False))
    carried = F.coalesce("opening", dec(0))
    parts = (
        changes.select("item_id", "day", "at", F.sum("change").over(within).alias("moved"))
        .withColumn("moved_before", F.lag("moved").over(within))
        .join(opening, ["item_id", "day"])
        .withColumn("stock", (carried + F.col("moved")).cast(QTY))
        .withColumn("before", F.coalesce(carried + F.col("moved_before"), "opening"))
        .where((stock <= 0) | was_out)
        .select(
            "item_id",
            "day",
            F.when(stock <= 0, stock).alias("out_stock"),
            F.when(stock > 0, at).alias("ended_at"),
            F.max(F.when((stock <= 0) & ~was_out, at)).over(within).alias("started_at"),
        )
        .groupBy("item_id", "day", "started_at")
        .agg(F.min("ended_at").alias("ended_at"), F.min("out_stock").alias("lowest_stock"))
    )
    # Parts that start and end on their day are whole periods. Of the others a day has two at most, the first without a
    # start; an item's follow each other, and each belongs to the latest start.
    whole = F.when(F.col("ended_at").isNotNull(), F.col("started_at"))
    upto = Window.partitionBy("item_id", "whole").orderBy("day", "started_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = F.coalesce("ended_at", ts_literal(cfg.as_of_moment))
    return (
        parts.withColumn("whole", whole)
        .withColumn("started_at", F.max("started_at").over(upto))
        .groupBy("item_id", "whole", "started_at")
        .agg(F.min("ended_at").alias("ended_at"), F.min("lowest_stock").alias("lowest_stock"))
        .select("item_id", "started_at", "ended_at", F.timestamp_diff("DAY", "started_at", ended).cast("int").alias("days"), "lowest_stock")
    )
