"""Exchange rates for documents that lack one: the latest earlier document lends its rate.

An as-of join on time alone has no key to spread it. Here time itself is cut up: the latest
rate is carried forward over days, over the minutes of a day, and over the instants of a
minute. Each instant is looked up once, so a busy day or minute never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import CampaignConfig
from clearstock.functions.numbers import convert_currency
from clearstock.operators.sales import lines_of, valid_filter


def latest_rates(sales_docs: DataFrame, instants: DataFrame) -> DataFrame:
    """For each distinct ``issued_at`` of ``instants``, the last document with a rate issued by then.

    Documents of any type, status and currency lend their rate; of several issued at the same
    instant, the last by type, series and number. ``lender`` is NULL before the first one.
    """
    lender = F.struct("issued_at", "doc_type", "series", "doc_no", "fx_rate")
    lenders = sales_docs.where("fx_rate > 0").groupBy("issued_at").agg(F.max(lender).alias("lender"))
    asked = instants.select("issued_at").distinct().withColumn("asked", F.lit(True))
    events = (
        lenders.join(asked, "issued_at", "full_outer")
        .withColumn("minute", F.hour("issued_at") * 60 + F.minute("issued_at"))
        .withColumn("day", F.to_date("issued_at"))
    )
    minutes = events.groupBy("day", "minute").agg(F.max("lender").alias("lender"))
    days = minutes.groupBy("day").agg(F.max("lender").alias("lender"))

    def earlier(*keys: str, by: str):
        return F.max("lender").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1))

    # One row per calendar day, so a single task carries rates over days.
    by_day = days.select("day", earlier(by="day").alias("before_day"))
    by_minute = minutes.select("day", "minute", earlier("day", by="minute").alias("before_minute"))
    within = Window.partitionBy("day", "minute").orderBy("issued_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("in_minute", F.max("lender").over(within))
        .where("asked")
        .join(by_minute, ["day", "minute"])
        .join(by_day, "day")
        .select("issued_at", F.coalesce("in_minute", "before_minute", "before_day").alias("lender"))
    )


def document_rates(sales_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Amounts of valid sales lines whose document has neither the report currency nor a rate.

    The rate is that of the latest document issued at or before it that has one; without any,
    ``rate``, ``rated_at`` and ``amount`` are NULL.
    """
    foreign = ~F.col("currency").eqNullSafe(F.lit(cfg.currency))
    docs = sales_docs.where(valid_filter(cfg) & foreign & F.col("fx_rate").isNull())
    rates = latest_rates(sales_docs, docs)
    rate = F.col("lender.fx_rate")
    amount = convert_currency(F.col("net_amount"), F.col("currency"), rate, cfg.currency, cfg.local_currency)
    return (
        lines_of(docs, sales_doc_lines, cfg)
        .join(rates, "issued_at")
        .select(
            "doc_type",
            "series",
            "doc_no",
            "line_no",
            "item_id",
            rate.cast(T.DecimalType(12, 6)).alias("rate"),
            F.col("lender.issued_at").alias("rated_at"),
            amount.cast(T.DecimalType(28, 2)).alias("amount"),
        )
    )
