"""Write-time checks on deliberately damaged rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from clearstock.operators.checks import (
    ValidationError,
    campaign_width_violations,
    key_violations,
    tier_null_violations,
    validate_tiers,
)
from clearstock.sources.loaders import load_movements
from helpers import data_dir


def test_key_violations_report_duplicates_and_nulls(spark):
    # Invented, damaged document headers: a repeated key and keys with NULL parts.
    docs = spark.createDataFrame(
        [
            ("01", "F001", 1, None, "1", "S", None),
            ("01", "F001", 1, None, "1", "S", None),
            ("01", None, 2, None, "1", "S", None),
            (None, None, None, None, "1", "S", None),
            ("03", "F001", 1, None, "1", "S", None),
        ],
        "doc_type string, series string, doc_no bigint, issued_at timestamp_ntz, status string, currency string, "
        "fx_rate decimal(12,6)",
    )
    got = {(r.key_text, r.n_rows, r.problem) for r in key_violations({"sales_docs": docs}).collect()}
    assert got == {("01|F001|1", 2, "duplicate"), ("01||2", 1, "null"), ("||", 1, "null")}


def test_tier_checks(spark):
    tiers = spark.createDataFrame(
        [(1, 12, "Slow", 10, Decimal("1")), (2, None, None, None, None), (None, 24, "", None, Decimal("1"))],
        "tier_id int, min_months int, tier_name string, discount int, bonus decimal(6,2)",
    )
    got = {(r.tier_id, r.column_name) for r in tier_null_violations(tiers).collect()}
    assert got == {(2, "min_months"), (2, "tier_name"), (2, "bonus")}
    with pytest.raises(ValidationError) as err:
        validate_tiers(tiers)
    assert "tier key violations" in str(err.value) and "missing required values" in str(err.value)


def test_campaign_width_violations(spark):
    rows = spark.createDataFrame(
        [("A" * 31, "x" * 101, "L1", None, 1, None, Decimal("1"), None, Decimal("12345678901"))],
        "item_id string, item_name string, line_id string, line_name string, group_id int, group_name string, "
        "stock decimal(28,4), tier_name string, excess_value decimal(38,8)",
    )
    got = {r.column_name for r in campaign_width_violations(rows).collect()}
    assert got == {"item_id", "item_name", "excess_value"}


def test_loading_the_ledger_twice_gives_the_same_table(spark, scratch):
    source = str(data_dir() / "odd" / "movements.parquet")
    first = sorted(tuple(r) for r in load_movements(spark, source, scratch + "/ledger").collect())
    second = sorted(tuple(r) for r in load_movements(spark, source, scratch + "/ledger_again").collect())
    assert first == second
    with pytest.raises(Exception, match="already exists"):
        load_movements(spark, source, scratch + "/ledger")
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
