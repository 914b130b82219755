"""Column expressions shared by the operators: codes, exact arithmetic and dates."""

from clearstock.functions.codes import not_void, posted
from clearstock.functions.dates import month_key, ts_literal
from clearstock.functions.numbers import (
    convert_currency,
    excess_quantity,
    fits_width,
    months_of_cover,
    projected,
    round_to_scale,
    signed_quantity,
)

__all__ = [
    "convert_currency",
    "excess_quantity",
    "fits_width",
    "month_key",
    "months_of_cover",
    "not_void",
    "posted",
    "projected",
    "round_to_scale",
    "signed_quantity",
    "ts_literal",
]
