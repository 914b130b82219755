"""Running stock per item and warehouse, kept up to date from the arriving ledger.

Ledger files are read as a stream. Each counted movement (status neither void
nor missing) is de-duplicated on its movement id by Spark's state store, so a
re-sent row counts once however late it is re-sent, and then added to running
totals per (item, warehouse), also held in the state store. There is no
watermark: a late row counts however late it is, so the id state is kept for
good; use the RocksDB state store provider so that it lives on disk rather
than in executor memory.

Each micro-batch writes the totals that changed to a new folder of its own. Readers take
the newest complete folder of each batch and, per key, the row of the newest batch. An
attempt cut short by a failure is never complete, and nothing is overwritten. The
checkpoint records which files and batches are done, so a restart neither loses nor
repeats rows (a replayed batch computes the same rows from the same offsets and state).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import DEFAULT_CONFIG, CampaignConfig
from clearstock.functions.codes import posted
from clearstock.functions.numbers import signed_quantity
from clearstock.schemas import MOVEMENTS
from clearstock.sources.paths import complete_folders, next_folder, subfolders
from clearstock.sources.tables import blank_to_null

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_ROW_TRACKING_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("stock", T.DecimalType(28, 4)),
        T.StructField("n_movements", T.LongType()),
        T.StructField("last_moved_at", T.TimestampNTZType()),
    ]
)
KEY = ("item_id", "warehouse_id")


@contextmanager
def state_settings(spark: SparkSession, more: dict[str, str] | None = None) -> Iterator[None]:
    """Start a stream inside with its state in RocksDB, unless the session chose a provider.

    The id state grows with the ledger, so it belongs on local disk, not on the heap. Not
    tracking the total row count spares RocksDB a lookup before every write (a sixth of a
    first load's time). ``more`` holds further settings of the stream, for keys that the session left alone.
    """
    chosen = {key: value for key, value in (more or {}).items() if spark.conf.get(key, None) is None}
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        chosen[STATE_PROVIDER_KEY] = ROCKSDB_PROVIDER
        if spark.conf.get(ROCKSDB_ROW_TRACKING_KEY, None) is None:
            chosen[ROCKSDB_ROW_TRACKING_KEY] = "false"
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


def running_stock(ledger: DataFrame, cfg: CampaignConfig = DEFAULT_CONFIG) -> DataFrame:
    """Totals per (item, warehouse) over counted movements, each movement id once.

    Works on a batch or a streaming DataFrame of raw ledger rows.
    """
    counted = ledger.where(posted(F.col("status"), cfg.void_status)).select(
        "movement_id",
        "item_id",
        blank_to_null("warehouse_id").alias("warehouse_id"),
        signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound).alias("signed_qty"),
        "moved_at",
    )
    unique = counted.dropDuplicates(["movement_id"])
    return unique.groupBy(*KEY).agg(
        F.sum("signed_qty").cast(T.DecimalType(28, 4)).alias("stock"),
        F.count(F.lit(1)).cast("bigint").alias("n_movements"),
        F.max("moved_at").alias("last_moved_at"),
    )


# Files read per micro-batch unless the caller says otherwise.
DEFAULT_FILES_PER_BATCH = 1024


def _upsert_into(table_path: str):
    def upsert(changed: DataFrame, batch_id: int) -> None:
        place = next_folder(changed.sparkSession, f"{table_path}/batch_id={batch_id}")
        changed.select(*STOCK_SCHEMA.fieldNames()).write.parquet(place)

    return upsert


def run_ledger_stock_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    cfg: CampaignConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Process every ledger file present under ``source`` and stop.

    Call it again, with the same paths, when new files have arrived: only those
    are read. Stopping at any point and calling it again neither loses nor
    repeats rows. Files are taken at most ``max_files_per_trigger`` per
    micro-batch (None for no limit), so a first run over a long ledger proceeds
    in bounded batches and a failure repeats one batch, not the whole history.
    """
    # Arriving files may land in sub-folders (one per delivery); look into them all.
    reader = spark.readStream.schema(MOVEMENTS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = running_stock(reader.parquet(source), cfg)
    with state_settings(spark):
        query = (
            totals.writeStream.outputMode("update")
            .foreachBatch(_upsert_into(table_path))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_ledger_stock(spark: SparkSession, table_path: str) -> DataFrame:
    """The stock table: per (item, warehouse) the totals of the newest batch that changed them."""
    attempts = [complete_folders(spark, batch) for batch in subfolders(spark, table_path)]
    newest = [found[-1] for found in attempts if found]
    if not newest:
        return spark.createDataFrame([], STOCK_SCHEMA)
    schema = T.StructType([*STOCK_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).option("basePath", table_path).parquet(*newest)
    latest = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("stock", "n_movements", "last_moved_at"), F.col("batch_id")).alias("row")
    )
    return latest.select(*KEY, "row.stock", "row.n_movements", "row.last_moved_at")
