"""Stored result tables: the campaign, the tier table and session snapshots.

A stored table is a folder with one sub-folder per write. Each write goes to a new
sub-folder as a plain Parquet dataset, after its rows were checked, and readers take the
newest one that Spark has marked complete with its ``_SUCCESS`` file. A failed or stopped
load or refresh therefore leaves the previous rows exactly as they were. Earlier writes
stay until someone removes them.

Campaign folders are laid out for reads by group, tier, line and item: partitioned by
group and sorted within files, so a report on one group reads one folder and Parquet
statistics skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.operators.checks import (
    ValidationError,
    campaign_width_violations,
    price_checks,
    primary_key_violations,
    raise_if_any,
    raise_on_violations,
    tier_checks,
    validate_tiers,
)
from clearstock.plans.campaign import conform_campaign
from clearstock.schemas import CAMPAIGN, CAMPAIGN_NAMES, TIERS
from clearstock.sources.paths import complete_folders, ensure_checkpoint_dir, next_folder

CLUSTER_ORDER = ("group_id", "tier_id", "line_id", "item_id")


def write_layout(campaign: DataFrame, path: str) -> None:
    """Write campaign rows to a new folder, partitioned by group and ordered by tier, line and item.

    Range partitioning on the full sort key spreads even a group holding most
    items over several tasks, and gives each task a contiguous key range, so it
    writes few, sorted files.
    """
    (
        campaign.repartitionByRange(*CLUSTER_ORDER)
        .sortWithinPartitions(*CLUSTER_ORDER)
        .write.partitionBy("group_id")
        .parquet(path)
    )


def write_table(rows: DataFrame, root: str, schema: T.StructType) -> None:
    """Replace the stored rows; readers see the new ones once they are written completely."""
    rows.select(*schema.fieldNames()).write.parquet(next_folder(rows.sparkSession, root))


def read_stored(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that were stored last; none if nothing was."""
    folders = complete_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1]).select(*schema.fieldNames())


def write_clustered(campaign: DataFrame, root: str) -> None:
    """Write the campaign clustered, replacing what an earlier call stored in ``root``."""
    write_layout(campaign.select(*CAMPAIGN_NAMES), next_folder(campaign.sparkSession, root))


def read_clustered(spark: SparkSession, root: str) -> DataFrame:
    """The campaign that ``write_clustered`` stored last."""
    return read_stored(spark, root, CAMPAIGN)


class CampaignStore:
    """The stored campaign: clear, load (append) and refresh, all or nothing. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return bool(complete_folders(self.spark, self.root))

    def read(self) -> DataFrame:
        return read_clustered(self.spark, self.root)

    def clear(self) -> None:
        """Remove every row; the table stays."""
        write_clustered(self.spark.createDataFrame([], CAMPAIGN), self.root)

    def _prepared(self, rows: DataFrame) -> DataFrame:
        """Freeze computed rows once, check keys and widths, and shape them for storing."""
        ensure_checkpoint_dir(self.spark)
        frozen = rows.checkpoint(eager=True)
        raise_on_violations(
            [
                ("campaign key violations", primary_key_violations(frozen, "campaign", ["item_id"])),
                ("campaign values too wide", campaign_width_violations(frozen)),
            ]
        )
        return conform_campaign(frozen)

    def load(self, rows: DataFrame) -> None:
        """Add computed campaign rows to the stored ones; fail without change if any item is stored already."""
        conformed = self._prepared(rows)
        stored = self.read()
        raise_if_any(
            conformed.select("item_id").join(stored.select("item_id"), "item_id", "left_semi"), "items already stored"
        )
        write_clustered(stored.unionByName(conformed), self.root)

    def refresh(self, rows: DataFrame, tiers: DataFrame | None = None, prices: DataFrame | None = None) -> None:
        """Replace the stored rows with freshly computed ones, after validating inputs and rows."""
        inputs = (tier_checks(tiers) if tiers is not None else []) + (
            price_checks(prices) if prices is not None else []
        )
        if inputs:
            raise_on_violations(inputs)
        write_clustered(self._prepared(rows), self.root)


def create_tier_table(spark: SparkSession, tiers: DataFrame, root: str) -> DataFrame:
    """Create or replace the stored tier table from tier rows, after checking them.

    Fails, leaving any previous tier table unchanged, on a NULL or repeated id,
    a missing threshold, name or bonus, or a value too wide for its column.
    """
    validate_tiers(tiers)
    write_table(tiers.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TIERS.fields]), root, TIERS)
    return read_tier_table(spark, root)


def read_tier_table(spark: SparkSession, root: str) -> DataFrame:
    """The tier rows that ``create_tier_table`` stored last."""
    return read_stored(spark, root, TIERS)


def freeze_campaign(spark: SparkSession, campaign: DataFrame, name: str) -> DataFrame:
    """Materialize a campaign once and register it under a session-private name.

    The rows are checkpointed to the shared checkpoint folder, so repeated
    reports read the same rows without recomputing, later input changes do not
    leak in, and a lost executor does not lose them. Other sessions do not see
    the name.
    """
    ensure_checkpoint_dir(spark)
    frozen = campaign.checkpoint(eager=True)
    frozen.createOrReplaceTempView(name)
    return spark.table(name)


def drop_campaign_snapshot(spark: SparkSession, name: str) -> bool:
    return spark.catalog.dropTempView(name)


__all__ = [
    "CampaignStore",
    "ValidationError",
    "create_tier_table",
    "drop_campaign_snapshot",
    "freeze_campaign",
    "read_clustered",
    "read_stored",
    "read_tier_table",
    "write_clustered",
    "write_table",
]
