"""Write-time checks: keys, required columns and stored widths.

Parquet tables enforce no primary key, NOT NULL or column width, so each check
returns a DataFrame of violations and sinks refuse to write while any exist.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearstock.functions.numbers import fits_width
from clearstock.schemas import CAMPAIGN_COLUMNS, PRIMARY_KEYS, TIER_REQUIRED, TIER_WIDTHS


class ValidationError(ValueError):
    """Raised when rows violate a key, NOT NULL or width rule of their table."""


def _as_text(df: DataFrame, column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def primary_key_violations(df: DataFrame, table: str, keys: Iterable[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part.

    ``key_text`` joins the key values with '|', a NULL written as ''.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | any_null).select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[_as_text(counted, k) for k in keys]).alias("key_text"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
    )


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key violations of every keyed table given, in one result."""
    parts = [
        primary_key_violations(df, name, PRIMARY_KEYS[name])
        for name, df in tables.items()
        if name in PRIMARY_KEYS
    ]
    if not parts:
        raise ValueError("no keyed table given")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def null_violations(df: DataFrame, key: str, required: Iterable[str]) -> DataFrame:
    """One row per row and required column holding NULL: (key, column_name)."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (
        df.select(F.col(key), F.explode(checks).alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def tier_null_violations(tiers: DataFrame) -> DataFrame:
    """Tier rows missing a threshold, name or bonus; a missing discount is allowed."""
    return null_violations(tiers, "tier_id", TIER_REQUIRED)


def width_violations(
    df: DataFrame, key: str, widths: Iterable[tuple[str, tuple[int, int] | int]]
) -> DataFrame:
    """One row per row and column whose value does not fit its stored width."""
    checks = F.array(
        *[F.when(~fits_width(F.col(c), w), F.lit(c)) for c, w in widths if c in df.columns]
    )
    return (
        df.select(F.col(key), F.explode(checks).alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def campaign_width_violations(rows: DataFrame) -> DataFrame:
    """Campaign values too long or too large for the stored campaign table."""
    widths = [(name, w) for name, _, w in CAMPAIGN_COLUMNS if w]
    return width_violations(rows, "item_id", widths)


def tier_width_violations(tiers: DataFrame) -> DataFrame:
    return width_violations(tiers, "tier_id", TIER_WIDTHS)


def raise_on_violations(checks: list[tuple[str, DataFrame]], sample: int = 20) -> None:
    """Run several checks as one Spark job; raise ``ValidationError`` listing what failed.

    Each check is a label and a DataFrame of violations. Only a few examples of
    each are brought to the driver.
    """
    parts = [
        df.select(F.lit(label).alias("check"), F.to_json(F.struct(*df.columns)).alias("detail")).limit(sample)
        for label, df in checks
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found: dict[str, list[str]] = {}
    for row in union.collect():
        found.setdefault(row["check"], []).append(row["detail"])
    if found:
        raise ValidationError("; ".join(f"{label}: {', '.join(details)}" for label, details in found.items()))


def raise_if_any(violations: DataFrame, what: str, sample: int = 20) -> None:
    """Raise ``ValidationError`` listing a few violations, if there are any."""
    raise_on_violations([(what, violations)], sample)


def tier_checks(tiers: DataFrame) -> list[tuple[str, DataFrame]]:
    """Tier rows need a unique non-NULL id, the required values and fitting widths."""
    return [
        ("tier key violations", primary_key_violations(tiers, "tiers", ["tier_id"])),
        ("tier rows missing required values", tier_null_violations(tiers)),
        ("tier values too wide", tier_width_violations(tiers)),
    ]


def price_checks(prices: DataFrame) -> list[tuple[str, DataFrame]]:
    """A price list holds at most one row per item."""
    return [("price key violations", primary_key_violations(prices, "prices", ["item_id"]))]


def validate_tiers(tiers: DataFrame) -> None:
    raise_on_violations(tier_checks(tiers))


def validate_tier_keys(tiers: DataFrame, max_rows: int = 1999) -> None:
    """Check only what a campaign needs to be computed: usable keys and a table small enough to broadcast."""
    raise_on_violations(tier_checks(tiers)[:2])
    if (rows := tiers.count()) > max_rows:
        raise ValidationError(f"{rows} tiers; at most {max_rows} can be matched")


def validate_prices(prices: DataFrame) -> None:
    raise_on_violations(price_checks(prices))
