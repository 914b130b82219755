"""Consumption-driven demand: the demand window and the monthly average.

Consumption has no key: several rows for one item and month, exact repeats
included, are separate consumptions and all count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig


def consumption_window(consumption: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Consumption rows of the demand window.

    By default the window keeps the run date's year and moves only the month
    numbers (see ``CampaignConfig.consumption_months``). With ``rolling_window``
    it spans the previous months across a year boundary; the redundant year
    bounds keep the filter pushed down to the scan.
    """
    if cfg.rolling_window:
        first, last = cfg.rolling_months()
        index = F.col("year") * 12 + F.col("month") - 1
        cond = (
            F.col("year").between(first // 12, last // 12)
            & F.col("month").isNotNull()
            & index.between(first, last)
        )
    else:
        year, first_month, last_month = cfg.consumption_months()
        cond = (F.col("year") == F.lit(year)) & F.col("month").between(first_month, last_month)
    return consumption.where(cond).select("item_id", "year", "month", "qty")


def consumption_slice(
    consumption: DataFrame, item_id: str, year: int, first_month: int, last_month: int
) -> DataFrame:
    """One item's consumption for one year and an inclusive month range, with a zero amount."""
    return consumption.where(
        (F.col("item_id") == F.lit(item_id))
        & (F.col("year") == F.lit(year))
        & F.col("month").between(first_month, last_month)
    ).select("item_id", "qty", F.lit(0).alias("amount"))


def fixed_average(total, months: int):
    """round(total / months, 2), 0 when there is no total.

    The divisor is the fixed number of months, not the months that have data.
    """
    quotient = total.cast(T.DecimalType(28, 4)) / F.lit(Decimal(months))
    return F.coalesce(F.round(quotient, 2), F.lit(Decimal("0.00"))).cast(T.DecimalType(14, 2))


def average_consumption(consumption: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Average monthly consumption per item over the demand window, divided by ``avg_months``."""
    return (
        consumption_window(consumption, cfg)
        .groupBy("item_id")
        .agg(fixed_average(F.sum("qty"), cfg.avg_months).alias("avg_qty"))
    )
