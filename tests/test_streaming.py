"""The running-stock stream: batches, re-sent and late rows, restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from clearstock.config import CampaignConfig
from clearstock.schemas import MOVEMENTS
from clearstock.sources.paths import next_folder
from clearstock.streaming.ledger_stock import (
    STOCK_SCHEMA,
    read_ledger_stock,
    run_ledger_stock_stream,
    running_stock,
)
from helpers import data_dir, same_rows

CFG = CampaignConfig()


def _row(mid, item, wh, direction, qty, status, moved, recorded=None):
    moved_at = datetime.fromisoformat(moved)
    return (
        mid,
        item,
        wh,
        direction,
        None if qty is None else Decimal(qty),
        status,
        "12",
        moved_at,
        recorded or moved_at + timedelta(hours=1),
        None,
    )


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, MOVEMENTS).coalesce(1).write.parquet(f"{folder}/{name}")


def test_batches_resent_late_rows_and_restart(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    # Invented ledger rows: a re-sent copy, a void row, an empty status, a NULL
    # warehouse, an outflow, a NULL quantity and a row arriving a year late.
    first = [
        _row(1, "A", "F0", "I", "10", "1", "2024-01-01"),
        _row(2, "A", "F0", "S", "3", "1", "2024-01-02"),
        _row(3, "A", "F0", "I", "100", "9", "2024-01-03"),
        _row(4, "B", None, "I", "7", "1", "2024-01-04"),
        _row(5, "B", "F0 ", "", "2", "1", "2024-01-05"),
        _row(6, "C", "F0", "I", "5", "", "2024-01-06"),
    ]
    _write_batch(spark, source, "b1", first)
    run_ledger_stock_stream(spark, source, table, checkpoint, CFG)
    second = [
        _row(1, "A", "F0", "I", "10", "1", "2024-01-01"),
        _row(7, "A", "F0", "I", None, "1", "2024-02-01"),
        _row(8, "A", "F0", "I", "1", "1", "2023-01-01", recorded=datetime(2024, 3, 1)),
    ]
    _write_batch(spark, source, "b2", second)
    # A restart: the same paths, a new query; only the new file is read.
    run_ledger_stock_stream(spark, source, table, checkpoint, CFG)
    run_ledger_stock_stream(spark, source, table, checkpoint, CFG)
    got = [tuple(r) for r in read_ledger_stock(spark, table).collect()]
    expected = [
        ("A", "F0", Decimal("8"), 4, datetime(2024, 2, 1)),
        ("B", None, Decimal("7"), 1, datetime(2024, 1, 4)),
        ("B", "F0 ", Decimal("2"), 1, datetime(2024, 1, 5)),
    ]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_stream_equals_batch_on_odd_tables(spark, scratch):
    odd = str(data_dir() / "odd" / "movements.parquet")
    ledger = spark.read.schema(MOVEMENTS).parquet(odd)
    # Split the ledger into arrival files by recorded_at month and stream them one by one.
    months = ledger.selectExpr("date_format(recorded_at, 'yyyy-MM') AS m").distinct().orderBy("m").collect()
    for i, row in enumerate(months[:6]):
        ledger.where(f"date_format(recorded_at, 'yyyy-MM') = '{row.m}'").write.parquet(f"{scratch}/in/{i:03d}")
    ledger.where(
        "date_format(recorded_at, 'yyyy-MM') > '{}'".format(months[5].m)
    ).write.parquet(f"{scratch}/in/999")
    run_ledger_stock_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c", CFG, max_files_per_trigger=2)
    streamed = [tuple(r) for r in read_ledger_stock(spark, f"{scratch}/t").collect()]
    batch = [tuple(r) for r in running_stock(ledger, CFG).collect()]
    ok, why = same_rows(streamed, batch)
    assert ok, why


def test_attempt_cut_short_is_never_read(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    _write_batch(spark, source, "b1", [_row(1, "A", "F0", "I", "10", "1", "2024-01-01")])
    run_ledger_stock_stream(spark, source, table, checkpoint, CFG)
    # Made up for the test: partial output of attempts that failed before their end, for the
    # same batch and for one that was never finished.
    bogus = spark.createDataFrame([("A", "F0", Decimal("999"), 99, datetime(2030, 1, 1))], STOCK_SCHEMA)
    for batch in (0, 7):
        partial = next_folder(spark, f"{table}/batch_id={batch}")
        bogus.write.parquet(partial)
        (Path(partial) / "_SUCCESS").rename(Path(partial) / "_unfinished")
    got = [tuple(r) for r in read_ledger_stock(spark, table).collect()]
    assert got == [("A", "F0", Decimal("10.0000"), 1, datetime(2024, 1, 1))]
