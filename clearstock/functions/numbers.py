"""Exact decimal arithmetic of the campaign.

All quantities and money are decimals; nothing passes through floating point.
``F.round`` on a decimal rounds half away from zero, which is the rounding the
campaign uses throughout. Operands are narrowed before a division so that Spark
keeps enough fractional digits for the rounding to be exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dec(value) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def signed_quantity(direction: Column, qty: Column, outbound: str = "S") -> Column:
    """Outflows negative; any other direction, missing included, counts as inflow."""
    return F.when(direction == F.lit(outbound), -qty).otherwise(qty)


def fits_width(value: Column, width: tuple[int, int] | int) -> Column:
    """True when a non-NULL value fits a stored column.

    A string width is a length in characters. A number width is the precision and
    scale of the stored decimal: the value, rounded half away from zero to the
    scale, may have at most ``precision - scale`` integer digits.
    """
    if isinstance(width, tuple):
        precision, scale = width
        rounded = F.round(value, scale)
        limit = dec(Decimal(10) ** (precision - scale))
        return value.isNull() | (F.abs(rounded) < limit)
    if width <= 0:
        return F.lit(True)
    return value.isNull() | (F.char_length(value) <= F.lit(width))


def round_to_scale(value: Column, dtype: T.DataType, name: str) -> Column:
    """Round half away from zero to ``dtype`` and fail, never NULL, on overflow."""
    if isinstance(dtype, T.DecimalType):
        width = (dtype.precision, dtype.scale)
    elif isinstance(dtype, T.IntegerType):
        width = (10, 0)
    else:
        return value.cast(dtype)
    rounded = F.round(value, width[1]) if isinstance(dtype, T.DecimalType) else F.round(value, 0)
    return F.when(fits_width(value, width), rounded.cast(dtype)).otherwise(
        F.raise_error(F.concat(F.lit(f"value too large for column {name}: "), value.cast("string")))
    )


def projected(avg_qty: Column, months: int) -> Column:
    """Demand over ``months`` months; a missing average counts as no demand."""
    return F.coalesce(avg_qty, dec(0)) * F.lit(Decimal(months))


def months_of_cover(stock: Column, avg_qty: Column, min_demand: Decimal) -> Column:
    """round(stock / max(avg_qty, min_demand), 2).

    Missing, zero and negative demand all divide by ``min_demand``, so an item
    without demand gets a large but finite cover.
    """
    floor = F.lit(min_demand)
    divisor = F.greatest(F.coalesce(avg_qty, floor), floor)
    return F.round(stock.cast(T.DecimalType(20, 4)) / divisor.cast(T.DecimalType(14, 2)), 2)


def months_of_cover_unfloored(stock: Column, avg_qty: Column, min_demand: Decimal) -> Column:
    """round(stock / avg_qty, 2), where only a missing average becomes ``min_demand``.

    A zero average is an error and a negative one gives negative cover.
    """
    divisor = F.coalesce(avg_qty, F.lit(min_demand)).cast(T.DecimalType(14, 2))
    ratio = F.round(stock.cast(T.DecimalType(20, 4)) / divisor, 2)
    return F.when(divisor == dec(0), F.raise_error(F.lit("months of cover: average demand is zero"))).otherwise(ratio)


def excess_quantity(stock: Column, demand: Column) -> Column:
    """Stock above the projected demand, never negative."""
    return F.greatest(stock - demand, dec(0))


def convert_currency(
    amount: Column, currency: Column, fx_rate: Column, target: str, local: str
) -> Column:
    """Express an amount in ``target``, rounded to 2 places line by line.

    Same currency: unchanged. Local currency: divided by the rate. Anything else,
    a missing currency included: multiplied by the rate. A zero rate on a
    converted line is an error rather than a silent NULL.
    """
    converted = (
        F.when(currency == F.lit(target), amount)
        .when(
            fx_rate == dec(0), F.raise_error(F.lit("currency conversion: exchange rate is zero"))
        )
        .when(currency == F.lit(local), amount / fx_rate)
        .otherwise(amount * fx_rate)
    )
    return F.round(converted, 2)
