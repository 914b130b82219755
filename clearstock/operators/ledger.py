"""Stock ledger operators: posted movements, stock at a date, receipts.

A re-sent ledger batch repeats rows exactly, so a movement counts once. Copies
are removed with ``distinct()`` over the few columns a computation needs: a
hash aggregation whose shuffle is keyed by the movement id (uniform even when
one item holds a third of the ledger), run after the filters so that only the
relevant rows move. Per-item totals then use partial aggregation, so a busy
item reaches its final task as one pre-summed row per partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import DEFAULT_CONFIG, CampaignConfig
from clearstock.functions.codes import not_void, posted
from clearstock.functions.dates import month_key, ts_literal
from clearstock.functions.numbers import dec, signed_quantity
from clearstock.sources.tables import blank_to_null

MOVEMENT_COLUMNS = (
    "movement_id",
    "item_id",
    "warehouse_id",
    "direction",
    "qty",
    "status",
    "movement_type",
    "moved_at",
)


def _posted_filter(cfg: CampaignConfig, until: datetime | None) -> Column:
    cond = (F.col("warehouse_id") == F.lit(cfg.warehouse)) & posted(F.col("status"), cfg.void_status)
    if until is not None:
        cond = cond & (F.col("moved_at") <= ts_literal(until))
    return cond


def _signed(cfg: CampaignConfig) -> Column:
    return signed_quantity(F.col("direction"), F.col("qty"), cfg.outbound)


def distinct_movements(movements: DataFrame, columns=MOVEMENT_COLUMNS, deduplicate: bool = True) -> DataFrame:
    """One row per movement: re-sent copies are equal rows and collapse.

    With ``deduplicate=False`` (a ledger already loaded once per movement) the
    rows pass through and no shuffle is spent.
    """
    rows = movements.select(*columns)
    return rows.distinct() if deduplicate else rows


def posted_movements(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Posted movements of the warehouse up to and including ``as_of``.

    Exact warehouse match ('F0 ' is another code); a NULL or empty status is not
    posted; void rows are dropped.
    """
    rows = distinct_movements(
        movements.where(_posted_filter(cfg, cfg.as_of_moment)), deduplicate=cfg.deduplicate
    )
    return rows.select(
        "movement_id",
        "item_id",
        "warehouse_id",
        blank_to_null("direction").alias("direction"),
        "qty",
        "status",
        "movement_type",
        "moved_at",
    )


def signed_movements(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Every movement with its signed quantity: outflows negative, all else inflow."""
    rows = distinct_movements(
        movements, ("movement_id", "item_id", "warehouse_id", "direction", "qty"), cfg.deduplicate
    )
    return rows.select(
        "movement_id",
        "item_id",
        "warehouse_id",
        _signed(cfg).cast(T.DecimalType(18, 4)).alias("signed_qty"),
    )


def stock_as_of(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Stock per item in the warehouse at ``as_of``, rebuilt from posted movements."""
    rows = distinct_movements(
        movements.where(_posted_filter(cfg, cfg.as_of_moment)),
        ("movement_id", "item_id", "direction", "qty"),
        cfg.deduplicate,
    )
    return rows.groupBy("item_id").agg(F.sum(_signed(cfg)).alias("stock"))


def last_receipt(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Latest replenishment into the warehouse per item.

    Status and date are not looked at: a void receipt, or one after the as-of
    date, still counts. The maximum needs no de-duplication.
    """
    return (
        movements.where(
            (F.col("warehouse_id") == F.lit(cfg.warehouse))
            & F.col("movement_type").isin(*cfg.receipt_types)
        )
        .groupBy("item_id")
        .agg(F.max("moved_at").alias("last_receipt_at"))
    )


def item_last_receipt(movements: DataFrame, cfg: CampaignConfig, item_id: str) -> DataFrame:
    """The last receipt date of one item: one row, or none if it never had one."""
    one = movements.where(F.col("item_id") == F.lit(item_id))
    return last_receipt(one, cfg).select("last_receipt_at")


def ledger_position(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Stock at ``as_of`` and last receipt per item, from a single ledger scan.

    Both share only the warehouse filter: stock counts posted rows up to
    ``as_of``, the last receipt counts receipts of any status and date. One scan
    and one de-duplicating shuffle serve both. ``stock`` is NULL for an item with
    receipts but no posted movement (or only NULL quantities).
    """
    counted = posted(F.col("status"), cfg.void_status) & (
        F.col("moved_at") <= ts_literal(cfg.as_of_moment)
    )
    receipt = F.col("movement_type").isin(*cfg.receipt_types)
    rows = distinct_movements(
        movements.where((F.col("warehouse_id") == F.lit(cfg.warehouse)) & (counted | receipt)),
        (
            F.col("movement_id"),
            F.col("item_id"),
            F.when(counted, _signed(cfg)).alias("signed_qty"),
            F.when(receipt, F.col("moved_at")).alias("receipt_at"),
        ),
        cfg.deduplicate,
    )
    return rows.groupBy("item_id").agg(
        F.sum("signed_qty").cast(T.DecimalType(28, 4)).alias("stock"),
        F.max("receipt_at").alias("last_receipt_at"),
    )


def recently_received_items(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Items with a non-void blocking receipt on or after the cutoff, in any warehouse."""
    return (
        movements.where(
            F.col("movement_type").isin(*cfg.blocking_types)
            & (F.col("moved_at") >= ts_literal(cfg.receipt_cutoff))
            & not_void(F.col("status"), cfg.void_status)
        )
        .select("item_id")
        .distinct()
    )


def stock_and_recent_receipt(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Stock at ``as_of`` in the warehouse, and whether a blocking receipt came since the cutoff.

    The rules of ``stock_as_of`` and ``recently_received_items`` read from one
    ledger scan: each row carries a flag per rule, and rows matching either are
    de-duplicated once (a re-sent copy has the same flags as its original, so
    copies still collapse). ``stock`` is NULL for an item with no counted row;
    ``recently_received`` is true when the item had a blocking receipt in any
    warehouse.
    """
    counted = _posted_filter(cfg, cfg.as_of_moment)
    recent = (
        F.col("movement_type").isin(*cfg.blocking_types)
        & (F.col("moved_at") >= ts_literal(cfg.receipt_cutoff))
        & not_void(F.col("status"), cfg.void_status)
    )
    rows = distinct_movements(
        movements.where(counted | recent),
        (
            F.col("movement_id"),
            F.col("item_id"),
            F.col("direction"),
            F.col("qty"),
            F.coalesce(counted, F.lit(False)).alias("counted"),
            F.coalesce(recent, F.lit(False)).alias("recent"),
        ),
        cfg.deduplicate,
    )
    return rows.groupBy("item_id").agg(
        F.sum(F.when(F.col("counted"), _signed(cfg))).alias("stock"),
        F.bool_or("recent").alias("recently_received"),
    )


def described_movements(
    movements: DataFrame, movement_types: DataFrame, cfg: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every movement with its type name; movements of unknown type drop out."""
    rows = distinct_movements(movements, deduplicate=cfg.deduplicate)
    return rows.join(movement_types, "movement_type", "inner").select(
        "movement_id",
        "item_id",
        blank_to_null("warehouse_id").alias("warehouse_id"),
        blank_to_null("direction").alias("direction"),
        "qty",
        blank_to_null("status").alias("status"),
        "movement_type",
        "movement_type_name",
        "moved_at",
    )


def item_movement_types(
    movements: DataFrame, movement_types: DataFrame, item_id: str, since: datetime
) -> DataFrame:
    """Distinct kinds of movement one item had since a date, void ones included."""
    kinds = (
        movements.where((F.col("item_id") == F.lit(item_id)) & (F.col("moved_at") >= ts_literal(since)))
        .select("movement_type")
        .distinct()
    )
    return kinds.join(movement_types, "movement_type", "inner").select(
        "movement_type", "movement_type_name"
    ).distinct()


def current_stock(balances: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Stored balances of the warehouse summed per item, as the other system reports them."""
    return (
        balances.where(F.col("warehouse_id") == F.lit(cfg.warehouse))
        .groupBy("item_id")
        .agg(F.sum("stock").cast(T.DecimalType(28, 4)).alias("stock"))
    )


def balance_lookup(balances: DataFrame, item_id: str) -> DataFrame:
    """One item's stored balances in every warehouse."""
    return balances.where(F.col("item_id") == F.lit(item_id)).select("item_id", "warehouse_id", "stock")


def stock_reconciliation(movements: DataFrame, balances: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Items whose stored warehouse balance differs from the ledger's stock over all dates."""
    rows = distinct_movements(
        movements.where(_posted_filter(cfg, None)), ("movement_id", "item_id", "direction", "qty"), cfg.deduplicate
    )
    ledger = rows.groupBy("item_id").agg(F.sum(_signed(cfg)).alias("ledger_stock"))
    stored = current_stock(balances, cfg).withColumnRenamed("stock", "balance_stock")
    zero = F.lit(0).cast(T.DecimalType(28, 4))
    both = ledger.join(stored, "item_id", "full_outer").select(
        "item_id",
        F.coalesce("ledger_stock", zero).cast(T.DecimalType(28, 4)).alias("ledger_stock"),
        F.coalesce("balance_stock", zero).cast(T.DecimalType(28, 4)).alias("balance_stock"),
    )
    return both.where(F.col("ledger_stock") != F.col("balance_stock")).withColumn(
        "difference", (F.col("balance_stock") - F.col("ledger_stock")).cast(T.DecimalType(29, 4))
    )


def stock_receipt_layers(movements: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """The inflows that each item's stock still consists of when the oldest units leave first.

    Inflows are summed per item and day first. Days that later inflows already cover
    drop out, and only movements of one day are put in order, so a busy item is spread
    over its days.
    """
    rows = posted_movements(movements, cfg).select(
        "movement_id",
        "item_id",
        blank_to_null("movement_type").alias("movement_type"),
        "moved_at",
        F.to_date("moved_at").alias("day"),
        F.coalesce(_signed(cfg), dec(0)).alias("change"),
    )
    inflow = F.when(F.col("change") > 0, F.col("change")).otherwise(dec(0))
    later_days = Window.partitionBy("item_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.groupBy("item_id", "day")
        .agg(F.sum("change").alias("change"), F.sum(inflow).alias("inflow"))
        .withColumn("stock", F.sum("change").over(Window.partitionBy("item_id")))
        .withColumn("left", F.col("stock") - F.coalesce(F.sum("inflow").over(later_days), dec(0)))
        .where("left > 0 AND inflow > 0")
        .select("item_id", "day", "left")
    )
    order = Window.partitionBy("item_id", "day").orderBy(F.desc("moved_at"), F.desc("movement_id"))
    later = F.coalesce(F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, -1)), dec(0))
    return (
        rows.where("change > 0")
        .join(days, ["item_id", "day"])
        .withColumn("qty_left", F.least("change", F.col("left") - later).cast(T.DecimalType(28, 4)))
        .where("qty_left > 0")
        .select("movement_id", "item_id", "movement_type", "moved_at", "qty_left")
    )


def monthly_stock_positions(movements: DataFrame, cfg: CampaignConfig, through: datetime) -> DataFrame:
    """Month-end stock per item in the warehouse, from its first movement's month through ``through``.

    Movements are summed per item and month first, so the per-item window that
    accumulates them sees at most one row per month however busy the item is.
    Months without movements are filled from the previous month's stock.
    """
    end_index = through.year * 12 + through.month - 1
    after = datetime((end_index + 1) // 12, (end_index + 1) % 12 + 1, 1)
    month_index = F.year("moved_at") * 12 + F.month("moved_at") - 1
    rows = distinct_movements(
        movements.where(_posted_filter(cfg, None) & (F.col("moved_at") < ts_literal(after))),
        ("movement_id", "item_id", "direction", "qty", "moved_at"),
        cfg.deduplicate,
    )
    monthly = (
        rows.groupBy("item_id", month_index.alias("month_index"))
        .agg(F.sum(_signed(cfg)).alias("delta"), F.count(F.lit(1)).alias("n_movements"))
    )
    by_item = Window.partitionBy("item_id").orderBy("month_index")
    running = monthly.select(
        "item_id",
        "month_index",
        "n_movements",
        F.sum("delta").over(by_item.rowsBetween(Window.unboundedPreceding, 0)).alias("stock"),
        F.coalesce(F.lead("month_index").over(by_item) - 1, F.lit(end_index)).alias("until_index"),
    )
    filled = running.select(
        "item_id",
        "stock",
        "n_movements",
        F.posexplode(F.sequence("month_index", "until_index")).alias("gap", "month_index"),
    )
    return filled.select(
        "item_id",
        month_key(
            F.make_timestamp_ntz(
                (F.col("month_index") / 12).cast("int"),
                (F.col("month_index") % 12 + 1).cast("int"),
                F.lit(1),
                F.lit(0),
                F.lit(0),
                F.lit(0),
            )
        ).alias("month"),
        F.col("stock").cast(T.DecimalType(28, 4)).alias("stock"),
        F.when(F.col("gap") == 0, F.col("n_movements")).otherwise(F.lit(0)).cast("bigint").alias("n_movements"),
    )


def valued_ledger(
    movements: DataFrame,
    prices: DataFrame,
    cfg: CampaignConfig = DEFAULT_CONFIG,
    item_id: str | None = None,
) -> DataFrame:
    """Every movement valued at list price: the signed quantity times the item's price.

    Stands in for a valued-ledger view kept elsewhere. The price list must hold
    one row per item, so no movement is ever doubled; a small Spark job checks
    that first and raises otherwise. The join then takes the price rows as they
    are, leaving two plain shuffled inputs that adaptive execution can split when
    one item holds a large share of the ledger. With ``item_id`` only that item
    is valued, and its single price row is broadcast.
    """
    if item_id is not None:
        movements = movements.where(F.col("item_id") == F.lit(item_id))
        prices = prices.where(F.col("item_id") == F.lit(item_id))
    repeated = prices.groupBy("item_id").count().where(F.col("count") > 1).select("item_id").limit(1).collect()
    if repeated:
        raise ValueError(f"prices hold more than one row for item {repeated[0].item_id!r}")
    unit = prices.select("item_id", F.col("net_price").cast(T.DecimalType(14, 4)).alias("net_price"))
    # One item id leaves at most one price row after the check above.
    if item_id is not None:
        unit = F.broadcast(unit)
    rows = distinct_movements(movements, deduplicate=cfg.deduplicate)
    signed = _signed(cfg).cast(T.DecimalType(18, 4))
    return rows.join(unit, "item_id", "left").select(
        "movement_id",
        "item_id",
        blank_to_null("warehouse_id").alias("warehouse_id"),
        blank_to_null("direction").alias("direction"),
        "qty",
        blank_to_null("status").alias("status"),
        blank_to_null("movement_type").alias("movement_type"),
        "moved_at",
        signed.alias("signed_qty"),
        "net_price",
        (signed * F.col("net_price")).cast(T.DecimalType(33, 8)).alias("value"),
    )


def valued_ledger_lookup(view: DataFrame, item_id: str) -> DataFrame:
    """One item's rows of a valued-ledger view, every column passed through."""
    return view.where(F.col("item_id") == F.lit(item_id))
