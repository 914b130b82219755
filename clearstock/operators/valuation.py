"""The valued ledger: quantity, moving average cost and value after every movement.

The average depends on all earlier movements of an item in a warehouse, so the rows
have to be walked in order. To keep a busy item from filling one task, the ledger is
range-partitioned by item, warehouse and time, and an item's ledger may run over many
partitions. Each partition is walked on its own first: as a receipt turns an average
``a`` into ``gain * a + shift``, so does a whole partition. Chaining these few numbers
gives the average with which each partition starts, and a second walk fills in the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.codes import posted
from clearstock.functions.numbers import dec, signed_quantity
from clearstock.operators.ledger import distinct_movements
from clearstock.sources.paths import ensure_checkpoint_dir
from clearstock.sources.tables import blank_to_null

ORDER = ("item_id", "warehouse_id", "moved_at", "movement_id")
#: Quantities are walked as whole numbers of this fraction, so balances stay exact.
UNITS = 10_000


@dataclass
class Position:
    """One item in one warehouse: balance in units, and what became of the average so far."""

    balance: int = 0
    average: float | None = None
    gain: float = 1.0
    shift: float = 0.0

    def move(self, units: int, cost: float | None) -> None:
        before, self.balance = self.balance, self.balance + units
        if units <= 0 or cost is None:
            return
        if before <= 0:
            self.average, self.gain, self.shift = cost, 0.0, cost
            return
        added = units * cost
        self.average = cost if self.average is None else (before * self.average + added) / self.balance
        self.gain = before * self.gain / self.balance
        self.shift = (before * self.shift + added) / self.balance


Key = tuple[int, str, str | None]


def _walk(batch: pa.RecordBatch, at: list, starts: dict[Key, Position]) -> Iterator[tuple[Key, Position]]:
    """The position after each row; ``at`` holds the current key and position between batches."""
    names = ("block", "item_id", "warehouse_id", "units", "unit_cost")
    for block, item, warehouse, units, cost in zip(*(batch.column(n).to_pylist() for n in names)):
        key = (block, item, warehouse)
        if key != at[0]:
            start = starts.get(key, Position())
            at[:] = [key, Position(start.balance, start.average)]
        at[1].move(units, cost)
        yield key, at[1]


def _starts(rows: DataFrame) -> dict[Key, Position]:
    """Where ledgers that run over several partitions stand at the start of each.

    Partitions are ranges, so each shares at most two ledgers with its neighbours: the
    result is bounded by the number of partitions.
    """
    ledger = Window.partitionBy("item_id", "warehouse_id")
    before = ledger.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        rows.groupBy("block", "item_id", "warehouse_id")
        .agg(F.sum(F.col("units").cast("decimal(38,0)")).alias("units"))
        .withColumn("parts", F.count(F.lit(1)).over(ledger))
        .withColumn("balance", F.coalesce(F.sum("units").over(before), F.lit(0)))
        .where("parts > 1")
        .collect()
    )
    starts = {(r["block"], r["item_id"], r["warehouse_id"]): Position(int(r["balance"])) for r in shared}
    if not starts:
        return starts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ends = [None, None], {}
        for batch in batches:
            ends.update((key, position) for key, position in _walk(batch, at, starts) if key in starts)
        found = [
            {"block": b, "item_id": i, "warehouse_id": w, "fresh": p.average, "gain": p.gain, "shift": p.shift}
            for (b, i, w), p in ends.items()
        ]
        yield pa.RecordBatch.from_pylist(found, schema=ENDS)

    ends = rows.mapInArrow(run, "block int, item_id string, warehouse_id string, fresh double, gain double, shift double")
    last: dict[tuple, float | None] = {}
    for end in sorted(ends.collect(), key=lambda r: r["block"]):
        ledger_key = (end["item_id"], end["warehouse_id"])
        average = last.get(ledger_key)
        starts[(end["block"], *ledger_key)].average = average
        last[ledger_key] = end["fresh"] if average is None else end["gain"] * average + end["shift"]
    return starts


ENDS = pa.schema(
    [
        ("block", pa.int32()),
        ("item_id", pa.string()),
        ("warehouse_id", pa.string()),
        ("fresh", pa.float64()),
        ("gain", pa.float64()),
        ("shift", pa.float64()),
    ]
)


def moving_average_ledger(movements: DataFrame, receipt_costs: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Every posted movement with the balance, average cost and value that it leaves.

    Each item and warehouse, none included, has its own ledger in the order of
    ``moved_at`` and ``movement_id``. A missing quantity moves nothing. Only an inflow
    with a known unit cost changes the average: it starts anew from an empty or negative
    balance and is weighted by quantity otherwise. Rows come in ledger order.
    """
    signed = F.coalesce(signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound), dec(0))
    columns = ("movement_id", "item_id", "warehouse_id", "direction", "qty", "moved_at")
    costs = receipt_costs.groupBy("movement_id").agg(F.max("unit_cost").cast("double").alias("unit_cost"))
    rows = (
        distinct_movements(movements.where(posted(F.col("status"), cfg.void_status)), columns, cfg.deduplicate)
        .join(costs, "movement_id", "left")
        .select(
            "movement_id",
            "item_id",
            blank_to_null("warehouse_id").alias("warehouse_id"),
            "moved_at",
            signed.cast(T.DecimalType(18, 4)).alias("signed_qty"),
            "unit_cost",
        )
        .repartitionByRange(*ORDER)
        .sortWithinPartitions(*ORDER)
        .withColumn("units", (F.col("signed_qty") * UNITS).cast("long"))
        .withColumn("block", F.spark_partition_id())
    )
    ensure_checkpoint_dir(movements.sparkSession)
    rows = rows.checkpoint()
    starts = _starts(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = [None, None]
        for batch in batches:
            after = [(p.balance, p.average) for _, p in _walk(batch, at, starts)]
            balances = pa.array([Decimal(b).scaleb(-4) for b, _ in after], pa.decimal128(28, 4))
            averages = pa.array([a for _, a in after], pa.float64())
            values = pa.array([None if a is None else b / UNITS * a for b, a in after], pa.float64())
            kept = ["movement_id", "item_id", "warehouse_id", "moved_at", "signed_qty"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), balances, averages, values],
                names=[*kept, "balance_qty", "average_cost", "balance_value"],
            )

    return rows.mapInArrow(run, VALUED_LEDGER)


VALUED_LEDGER = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("moved_at", T.TimestampNTZType()),
        T.StructField("signed_qty", T.DecimalType(18, 4)),
        T.StructField("balance_qty", T.DecimalType(28, 4)),
        T.StructField("average_cost", T.DoubleType()),
        T.StructField("balance_value", T.DoubleType()),
    ]
)
