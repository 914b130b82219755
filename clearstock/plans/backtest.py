"""Past campaigns held against what happened afterwards.

Ledger and consumption are summed per item and month once. A monthly total then goes to
every review it counts for, so the work does not repeat per review.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.codes import posted
from clearstock.functions.dates import ts_literal
from clearstock.functions.numbers import dec, excess_quantity, projected, signed_quantity
from clearstock.operators.demand import fixed_average
from clearstock.operators.hierarchy import item_hierarchy
from clearstock.operators.ledger import distinct_movements
from clearstock.sources.tables import Tables

QTY = T.DecimalType(28, 4)


def _month(moment: date) -> int:
    return moment.year * 12 + moment.month - 1


def _reviews(first: Column, last: Column) -> Column:
    """One row per review month from ``first`` to ``last``; none if they are reversed."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def excess_backtest(
    t: Tables, cfg: CampaignConfig, first: date, last: date, forecast: DataFrame | None = None
) -> DataFrame:
    """Projected demand and excess of monthly reviews against the following year's consumption.

    Reviews take place at 00:00 on the first day of each month from ``first`` to ``last``.
    Returns one row per review and item then in scope. ``overstated_qty`` is positive where
    the campaign would have cleared stock that was needed later. ``forecast`` gives another
    projection to test instead of the fixed average: ``forecast_12m`` per ``review_date`` and
    item, none for items without demand.
    """
    low, high = _month(first), _month(last)
    horizon = cfg.horizons[0]
    scope = item_hierarchy(t.products, t.product_lines, t.product_groups).where(F.col("group_id").isin(*cfg.groups))

    moved = F.year("moved_at") * 12 + F.month("moved_at") - 1
    after_review = (F.col("moved_at") > F.trunc("moved_at", "month").cast("timestamp_ntz")).cast("int")
    signed = signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound)
    movements = t.movements.where(
        (F.col("warehouse_id") == F.lit(cfg.warehouse))
        & posted(F.col("status"), cfg.void_status)
        & (F.col("moved_at") <= ts_literal(datetime(last.year, last.month, 1)))
    )
    stock = (
        distinct_movements(movements, ("movement_id", "item_id", "direction", "qty", "moved_at"), cfg.deduplicate)
        .groupBy("item_id", F.greatest(moved + after_review, F.lit(low)).alias("since"))
        .agg(F.sum(signed).alias("change"))
        .join(scope.select("item_id"), "item_id")
        .select("item_id", "change", _reviews(F.col("since"), F.lit(high)).alias("review"))
        .groupBy("item_id", "review")
        .agg(F.sum("change").cast(QTY).alias("stock"))
        .where("stock > 0")
    )

    used = F.col("year") * 12 + F.col("month") - 1
    past = F.col("month_used") < F.col("review")
    consumed = (
        t.consumption.where(F.col("year").between((low - cfg.lookback_months) // 12, (high + horizon) // 12))
        .where("month IS NOT NULL")
        .groupBy("item_id", used.alias("month_used"))
        .agg(F.sum("qty").alias("qty"))
        .select(
            "item_id",
            "month_used",
            "qty",
            _reviews(
                F.greatest(F.col("month_used") - (horizon - 1), F.lit(low)),
                F.least(F.col("month_used") + cfg.lookback_months, F.lit(high)),
            ).alias("review"),
        )
        .groupBy("item_id", "review")
        .agg(F.sum(F.when(past, F.col("qty"))).alias("before"), F.sum(F.when(~past, F.col("qty"))).alias("after"))
    )

    if forecast is not None:
        number = F.year("review_date") * 12 + F.month("review_date") - 1
        consumed = consumed.join(
            forecast.select("item_id", number.alias("review"), "forecast_12m"), ["item_id", "review"], "full_outer"
        )
    demand = projected(fixed_average(F.col("before"), cfg.avg_months), horizon).cast(T.DecimalType(17, 2))
    if forecast is not None:
        demand = F.coalesce(F.round("forecast_12m", 2), F.lit(0.0)).cast(T.DecimalType(17, 2))
    measured = (
        stock.join(consumed, ["item_id", "review"], "left")
        .withColumn("demand_12m", demand)
        .withColumn("actual_12m", F.coalesce("after", dec(0)).cast(QTY))
        .withColumn("excess_qty", excess_quantity(F.col("stock"), F.col("demand_12m")).cast(QTY))
        .withColumn("actual_excess", excess_quantity(F.col("stock"), F.col("actual_12m")).cast(QTY))
    )
    return measured.select(
        F.make_date(F.floor(F.col("review") / 12).cast("int"), F.col("review") % 12 + 1, F.lit(1)).alias("review_date"),
        "item_id",
        "stock",
        "demand_12m",
        "excess_qty",
        "actual_12m",
        "actual_excess",
        (F.col("excess_qty") - F.col("actual_excess")).cast(T.DecimalType(29, 4)).alias("overstated_qty"),
    )
