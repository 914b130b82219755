"""Alerts from the arriving ledger: an item's months of cover moved into another clearance tier.

Ledger files are read as a stream. Spark's state store keeps the movement ids that have been
counted, so a re-sent row counts once, and each item's stock and tier between batches. Alerts
go to a table that Spark's file sink writes: the checkpoint and the sink's own log together
make a restart go on where the last run stopped, without losing or repeating an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from clearstock.config import CampaignConfig
from clearstock.functions.codes import posted
from clearstock.functions.dates import epoch_micros
from clearstock.functions.numbers import dec, signed_quantity
from clearstock.operators.demand import average_consumption
from clearstock.operators.tiers import tier_bands
from clearstock.schemas import MOVEMENTS
from clearstock.streaming.ledger_stock import DEFAULT_FILES_PER_BATCH, state_settings

#: Quantities travel as whole ten-thousandths and averages and cover as whole hundredths, so nothing is rounded twice.
FOUND = (
    "movement_id long, item_id string, recorded_at timestamp_ntz, stock_units long, cover_hundredths long,"
    " tier_before int, tier_after int"
)
NO_TIER = -1
#: How numpy stores a missing time.
NO_TIME = int(np.iinfo(np.int64).min)
#: Items are followed in this many groups: calling Python for every single item costs far more than its rows do.
#: A checkpoint keeps its groups, so this number must not change between runs.
ITEM_GROUPS = 1024
#: Lets rows that are dealt by item group be joined by group and item where they are, instead of being dealt anew.
JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
ALERTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("stock", T.DecimalType(28, 4)),
        T.StructField("cover_months", T.DecimalType(28, 2)),
        T.StructField("tier_before", T.IntegerType()),
        T.StructField("tier_after", T.IntegerType()),
    ]
)


def _tier_watch(bands: list[tuple[int, int, int]]) -> StatefulProcessor:
    """Follows the stock of a group's items; ``bands`` has first month, last month and tier, in order."""
    starts, ends, ids = (np.array(column, np.int64) for column in zip(*bands)) if bands else (np.zeros(0, np.int64),) * 3

    # Defined here so that it travels to the workers with its values.
    class TierWatch(StatefulProcessor):
        def init(self, handle) -> None:
            self.state = handle.getValueState("positions", "items array<string>, stocks array<long>, tiers array<int>")

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            arrived = pd.concat(list(rows), ignore_index=True)
            items, stocks, tiers = map(list, self.state.get()) if self.state.exists() else ([], [], [])
            known = {item: place for place, item in enumerate(items)}
            # Spark hands over rows one by one, which takes far longer for times than for numbers.
            arrived["recorded_at"] = arrived["recorded_at"].to_numpy().astype("datetime64[us]")
            item, names = pd.factorize(arrived["item_id"], use_na_sentinel=False)
            names = [None if pd.isna(name) else name for name in names]
            for name in names:
                if name not in known:
                    known[name] = len(items)
                    items.append(name)
                    stocks.append(0)
                    tiers.append(NO_TIER)
            places = np.array([known[name] for name in names])
            stocks, tiers = np.array(stocks, np.int64), np.array(tiers, np.int64)

            # Each item's rows in a row, in the order in which they were recorded.
            order = np.lexsort([arrived["movement_id"], arrived["recorded_at"], item])
            arrived, item = arrived.iloc[order], item[order]
            first = np.flatnonzero(np.diff(item, prepend=-1))
            last = np.append(first[1:], len(item)) - 1
            change = arrived["change"].to_numpy(np.int64)
            total = change.cumsum()
            level = total + (stocks[places] - total[first] + change[first])[item]
            average = arrived["average"].to_numpy(np.int64)
            # Rounded half away from zero.
            cover = np.sign(level) * ((2 * np.abs(level) + average) // (2 * average))
            after = np.full(len(level), NO_TIER, np.int64)
            if len(starts):
                months = cover // 100
                at = np.searchsorted(starts, months, "right") - 1
                inside = (at >= 0) & (months <= ends[at])
                after[inside] = ids[at[inside]]
            before = np.roll(after, 1)
            before[first] = tiers[places]
            stocks[places], tiers[places] = level[last], after[last]
            self.state.update((items, stocks.tolist(), tiers.tolist()))
            moved = before != after
            yield pd.DataFrame(
                {
                    "movement_id": arrived["movement_id"].to_numpy()[moved],
                    "item_id": arrived["item_id"].to_numpy()[moved],
                    "recorded_at": arrived["recorded_at"].to_numpy()[moved],
                    "stock_units": level[moved],
                    "cover_hundredths": cover[moved],
                    "tier_before": before[moved].astype(np.int32),
                    "tier_after": after[moved].astype(np.int32),
                }
            )

        def close(self) -> None:
            pass

    return TierWatch()


def tier_alerts(ledger: DataFrame, consumption: DataFrame, tiers: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """One row per counted movement after which its item is in another tier than before.

    ``ledger`` is a stream of raw ledger rows that arrive in the order they were recorded. An item
    has no tier before its first movement, nor where its cover lies in no band. Demand is the
    average of the run's window, at least ``cfg.min_demand``.
    """
    bands = tier_bands(tiers, cfg).where("band_from <= band_to").orderBy("band_from")
    watch = _tier_watch([(r["band_from"], r["band_to"], r["tier_id"]) for r in bands.collect()])
    change = F.coalesce(signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound), dec(0))
    average = F.greatest(F.coalesce("avg_qty", F.lit(cfg.min_demand)), F.lit(cfg.min_demand))
    group = F.pmod(F.xxhash64("item_id"), F.lit(ITEM_GROUPS)).alias("item_group")
    recorded = F.coalesce(epoch_micros(F.col("recorded_at")), F.lit(NO_TIME)).alias("recorded_at")
    # Dealt by group already here, joined rows stay where the state of their group is.
    demand = average_consumption(consumption, cfg).select(group, "item_id", "avg_qty").repartition("item_group")
    counted = (
        ledger.where((F.col("warehouse_id") == F.lit(cfg.warehouse)) & posted(F.col("status"), cfg.void_status))
        .select("movement_id", "item_id", "recorded_at", (change * 10_000).cast("long").alias("change"))
        .dropDuplicates(["movement_id"])
        .select(group, "*")
        .repartition("item_group")
        .join(demand, ["item_group", "item_id"], "left")
        .select("item_group", "movement_id", "item_id", recorded, "change", (average * 100).cast("long").alias("average"))
    )
    found = counted.groupBy("item_group").transformWithStateInPandas(
        statefulProcessor=watch, outputStructType=FOUND, outputMode="Append", timeMode="None"
    )
    return found.select(
        "movement_id",
        "item_id",
        "recorded_at",
        (F.col("stock_units").cast(T.DecimalType(22, 0)) * dec("0.0001")).cast(T.DecimalType(28, 4)).alias("stock"),
        (F.col("cover_hundredths").cast(T.DecimalType(22, 0)) * dec("0.01")).cast(T.DecimalType(28, 2)).alias("cover_months"),
        *[F.nullif(F.col(c), F.lit(NO_TIER)).alias(c) for c in ("tier_before", "tier_after")],
    )


def run_cover_alerts(
    spark: SparkSession,
    source: str,
    consumption: DataFrame,
    tiers: DataFrame,
    table_path: str,
    checkpoint_path: str,
    cfg: CampaignConfig,
    max_files_per_trigger: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Process every ledger file that arrived under ``source`` since the last call, and stop."""
    ledger = (
        spark.readStream.schema(MOVEMENTS)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(source)
    )
    with state_settings(spark, JOIN_IN_PLACE):
        query = (
            tier_alerts(ledger, consumption, tiers, cfg)
            .writeStream.format("parquet")
            .option("path", table_path)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_cover_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERTS).parquet(table_path)
