"""Monthly demand series per item: forecasts for items that rarely sell, and shifts of demand.

Consumption is summed per item and month before items are gathered, so an item has one
entry per calendar month at most, however many rows it has. Everything after that works on
these short series inside one row.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.operators.demand import fixed_average

QTY = T.DecimalType(28, 4)
#: How far each new hit moves an item's usual size and interval.
SMOOTHING = 0.1


def month_number(moment: date) -> int:
    """Months since year 0."""
    return moment.year * 12 + moment.month - 1


def month_start(number: Column) -> Column:
    """The first day of a month given by its number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def monthly_series(consumption: DataFrame, first: date) -> DataFrame:
    """Per item, ``months``: pairs of month number and summed demand in order, from ``first`` on.

    Repeated rows all count. Rows without a month from 1 to 12 or without a quantity are left out.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    return (
        consumption.where((F.col("year") >= first.year) & F.col("month").between(1, 12) & F.col("qty").isNotNull())
        .where(number >= month_number(first))
        .groupBy("item_id", number.alias("month"))
        .agg(F.sum("qty").cast(QTY).alias("qty"))
        .groupBy("item_id")
        .agg(F.array_sort(F.collect_list(F.struct("month", "qty"))).alias("months"))
    )


def _demand(months: Column, since: Column, until: Column) -> Column:
    """Summed demand from month ``since`` until before month ``until``."""
    inside = F.filter(months, lambda m: (m["month"] >= since) & (m["month"] < until))
    return F.aggregate(inside, F.lit(Decimal(0)).cast(QTY), lambda total, m: (total + m["qty"]).cast(QTY))


def _smoothed(months: Column, before_first: int) -> Column:
    """Size and interval of demand after each month with demand, by exponential smoothing.

    The first hit sets both: its demand, and its months since ``before_first``. Each later one
    moves them a tenth of the way to its own demand and to the months since the hit before it.
    """
    state = "array<struct<month:int,size:double,interval:double>>"

    def after(done: Column, hit: Column) -> Column:
        last = F.get(done, F.size(done) - 1)  # NULL before the first hit
        size, gap = hit["qty"].cast("double"), (hit["month"] - F.coalesce(last["month"], F.lit(before_first))).cast("double")
        following = F.struct(
            hit["month"].cast("int").alias("month"),
            F.coalesce(last["size"] + SMOOTHING * (size - last["size"]), size).alias("size"),
            F.coalesce(last["interval"] + SMOOTHING * (gap - last["interval"]), gap).alias("interval"),
        )
        return F.concat(done, F.array(following))

    return F.aggregate(F.filter(months, lambda m: m["qty"] > 0), F.array().cast(state), after)


def intermittent_demand(consumption: DataFrame, start: date, first: date, last: date, data_end: date) -> DataFrame:
    """Demand forecast of each item at monthly reviews, from how much and how often it sells.

    Reviews take place on the first of every month from ``first`` to ``last`` and see the months
    from ``start`` until then. One row per review and item that had demand before it:
    ``forecast_12m`` from the smoothed size and interval of its months with demand,
    ``fixed_12m`` from the average of the last four months, and ``actual_12m``, what the
    following twelve months really took; NULL if they reach beyond ``data_end``.
    """
    review = F.col("review")
    known = F.element_at(F.filter("states", lambda s: s["month"] < review), -1)  # never empty, see ``earliest``
    before = _demand(F.col("months"), review - 4, review)
    return (
        monthly_series(consumption, start)
        .withColumn("states", _smoothed(F.col("months"), month_number(start) - 1))
        .where(F.size("states") > 0)
        .withColumn("earliest", F.greatest(F.get("states", F.lit(0))["month"] + 1, F.lit(month_number(first))))
        .where(F.col("earliest") <= month_number(last))
        .withColumn("review", F.explode(F.sequence("earliest", F.lit(month_number(last)))))
        .withColumn("state", known)
        .select(
            month_start(review).alias("review_date"),
            "item_id",
            "state.size",
            "state.interval",
            (12 * F.col("state.size") / F.col("state.interval")).alias("forecast_12m"),
            (12 * fixed_average(before, 4)).cast(T.DecimalType(28, 2)).alias("fixed_12m"),
            F.when(review + 12 <= month_number(data_end) + 1, _demand(F.col("months"), review, review + 12)).alias("actual_12m"),
        )
    )


def demand_shifts(consumption: DataFrame, first: date, last: date) -> DataFrame:
    """When each item's monthly demand changed most, and by how much.

    Months from ``first`` to ``last`` are cut in two where demand up to then is furthest from what
    an even demand would have given; of equal cuts the earliest counts. Distances compare
    exactly. Items whose months are all equal have no shift and are left out.
    """
    low, n = month_number(first), month_number(last) - month_number(first) + 1
    total = _demand(F.col("months"), F.lit(low), F.lit(low + n))

    def cut(k: Column) -> Column:
        before = _demand(F.col("months"), F.lit(low), k + low)
        # n times the distance: whole multiples instead of a rounded mean.
        distance = F.abs(before * n - F.col("total") * k).cast(T.DecimalType(38, 4))
        return F.struct(distance.alias("distance"), (-k).alias("earlier"), before.alias("before"))

    k = -F.col("best.earlier")
    before = F.col("best.before").cast("double") / k
    after = (F.col("total") - F.col("best.before")).cast("double") / (n - k)
    return (
        monthly_series(consumption, first)
        .withColumn("total", total)
        .withColumn("best", F.array_max(F.transform(F.sequence(F.lit(1), F.lit(n - 1)), cut)))
        .where("best.distance > 0")
        .select(
            "item_id",
            month_start(k + low).alias("shift_month"),
            before.alias("avg_before"),
            after.alias("avg_after"),
            (after - before).alias("shift"),
        )
    )
