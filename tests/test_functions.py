"""Column functions and configuration: rounding, dates, codes, windows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearstock.config import CampaignConfig
from clearstock.functions.codes import not_void, posted
from clearstock.functions.dates import epoch_micros, month_key, parse_day_first, ts_literal
from clearstock.functions.numbers import (
    convert_currency,
    fits_width,
    months_of_cover,
    months_of_cover_unfloored,
    round_to_scale,
    signed_quantity,
)
from pyspark.sql import types as T


def one(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_rounding_is_half_away_from_zero(spark):
    row = one(
        spark,
        F.round(F.lit(Decimal("1.005")), 2).alias("a"),
        F.round(F.lit(Decimal("-1.005")), 2).alias("b"),
        round_to_scale(F.lit(Decimal("2.345")), T.DecimalType(12, 2), "x").alias("c"),
    )
    assert (row.a, row.b, row.c) == (Decimal("1.01"), Decimal("-1.01"), Decimal("2.35"))


def test_round_to_scale_fails_instead_of_null(spark):
    with pytest.raises(Exception, match="too large for column x"):
        one(spark, round_to_scale(F.lit(Decimal("12345678901.5")), T.DecimalType(12, 2), "x"))


def test_dates(spark):
    row = one(
        spark,
        parse_day_first(F.lit("09/10/2023")).alias("d"),
        month_key(ts_literal(datetime(2024, 2, 29, 23, 0))).alias("m"),
    )
    assert row.d == date(2023, 10, 9) and row.m == "2024-02"


def test_epoch_micros_ignores_the_session_time_zone(spark):
    moment = datetime(2024, 3, 31, 2, 30, 0, 7)  # skipped by clocks in Berlin
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = one(spark, epoch_micros(ts_literal(moment)).alias("t"), epoch_micros(ts_literal(datetime(1969, 12, 31, 23, 59, 59))).alias("before"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.t, row.before) == ((moment - datetime(1970, 1, 1)) // timedelta(microseconds=1), -1_000_000)


def test_codes(spark):
    df = spark.createDataFrame([("1",), ("9",), ("",), (None,)], "status string")
    got = df.select("status", posted(F.col("status"), "9").alias("p"), not_void(F.col("status"), "9").alias("v"))
    rows = {r.status: (bool(r.p), r.v) for r in got.collect()}
    assert rows == {"1": (True, True), "9": (False, False), "": (False, True), None: (False, True)}


def test_signed_quantity(spark):
    df = spark.createDataFrame(
        [("S", Decimal("3")), ("I", Decimal("3")), (None, Decimal("3")), ("", Decimal("3")), ("S", Decimal("-2"))],
        "direction string, qty decimal(18,4)",
    )
    got = [r.s for r in df.select(signed_quantity(F.col("direction"), F.col("qty")).alias("s")).collect()]
    assert got == [Decimal("-3"), Decimal("3"), Decimal("3"), Decimal("3"), Decimal("2")]


def test_currency_conversion(spark):
    df = spark.createDataFrame(
        [
            (Decimal("100"), "D", Decimal("3.7")),
            (Decimal("10"), "S", Decimal("3")),
            (Decimal("10"), None, Decimal("3")),
            (Decimal("10"), "S", None),
            (Decimal("10"), "E", Decimal("1.23456")),
        ],
        "amount decimal(18,4), currency string, fx_rate decimal(12,6)",
    )
    conv = convert_currency(F.col("amount"), F.col("currency"), F.col("fx_rate"), "D", "S")
    got = [r.c for r in df.select(conv.alias("c")).collect()]
    assert got == [Decimal("100"), Decimal("3.33"), Decimal("30"), None, Decimal("12.35")]


def test_cover(spark):
    df = spark.createDataFrame(
        [(Decimal("94"), Decimal("4")), (Decimal("10"), Decimal("-2")), (Decimal("5"), None), (Decimal("5"), Decimal("0"))],
        "stock decimal(28,4), avg decimal(14,2)",
    )
    floored = [r.c for r in df.select(months_of_cover(F.col("stock"), F.col("avg"), Decimal("0.01")).alias("c")).collect()]
    assert floored == [Decimal("23.5"), Decimal("1000"), Decimal("500"), Decimal("500")]
    unfloored = df.where("avg IS NULL OR avg <> 0").select(
        months_of_cover_unfloored(F.col("stock"), F.col("avg"), Decimal("0.01")).alias("c")
    )
    assert [r.c for r in unfloored.collect()] == [Decimal("23.5"), Decimal("-5"), Decimal("500")]


def test_widths(spark):
    row = one(
        spark,
        fits_width(F.lit("abcd"), 4).alias("a"),
        fits_width(F.lit("abcde"), 4).alias("b"),
        fits_width(F.lit("ØØØØ"), 4).alias("c"),
        fits_width(F.lit(Decimal("9999999999.994")), (12, 2)).alias("d"),
        fits_width(F.lit(Decimal("9999999999.995")), (12, 2)).alias("e"),
        fits_width(F.lit(999), (3, 0)).alias("f"),
        fits_width(F.lit(1000), (3, 0)).alias("g"),
    )
    assert tuple(row) == (True, False, True, True, False, True, False)


@pytest.mark.parametrize(
    "run, expected",
    [
        (datetime(2024, 6, 15), (2024, 2, 5)),
        (datetime(2024, 1, 10), (2024, 9, 12)),
        (datetime(2024, 2, 10), (2024, 10, 1)),
        (datetime(2023, 10, 9), (2023, 6, 9)),
    ],
)
def test_same_year_consumption_window(run, expected):
    assert CampaignConfig(run_date=run).consumption_months() == expected


def test_rolling_and_sales_windows():
    cfg = CampaignConfig(run_date=datetime(2024, 3, 10), rolling_window=True)
    assert cfg.rolling_months() == (2023 * 12 + 10, 2024 * 12 + 1)
    assert CampaignConfig(run_date=datetime(2024, 6, 15)).sales_window() == (
        datetime(2024, 2, 1),
        datetime(2024, 5, 31),
    )
    assert CampaignConfig(run_date=datetime(2024, 3, 1), avg_months=6).sales_window() == (
        datetime(2023, 9, 1),
        datetime(2024, 2, 29),
    )


@pytest.mark.parametrize("bad", [0, -1, 2.5, True])
def test_months_must_be_positive_integers(bad):
    with pytest.raises(ValueError):
        CampaignConfig(avg_months=bad)
