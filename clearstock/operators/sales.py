"""Sales-driven demand: documents, lines, currency conversion and averages.

Headers and lines are both de-duplicated (re-sent documents repeat exactly) by
hashing the whole row, so no document, however many lines it has, lands in a
single task. The header-to-line join that follows is then a plain join of two
shuffled inputs: Spark broadcasts the headers when their measured size allows,
and otherwise adaptive execution can split a document with very many lines
across tasks. Lines cannot be filtered by date themselves; the header filters
shrink the join, and Spark's runtime filters can prune the line scan from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.config import DEFAULT_CONFIG, CampaignConfig
from clearstock.functions.codes import not_void
from clearstock.functions.dates import month_key, ts_literal
from clearstock.functions.numbers import convert_currency
from clearstock.operators.demand import fixed_average
from clearstock.sources.tables import blank_to_null

DOC_KEY = ("doc_type", "series", "doc_no")
DOC_COLUMNS = ("doc_type", "series", "doc_no", "issued_at", "status", "currency", "fx_rate")
LINE_COLUMNS = ("doc_type", "series", "doc_no", "line_no", "item_id", "qty", "net_amount")


def distinct_docs(sales_docs: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per document; repeated headers are exact copies."""
    docs = sales_docs.select(*DOC_COLUMNS)
    return docs.distinct() if deduplicate else docs


def distinct_lines(sales_doc_lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per document line; repeated lines are exact copies."""
    lines = sales_doc_lines.select(*LINE_COLUMNS)
    return lines.distinct() if deduplicate else lines


def _clean_docs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_type",
        "series",
        "doc_no",
        "issued_at",
        blank_to_null("status").alias("status"),
        blank_to_null("currency").alias("currency"),
        "fx_rate",
    )


def valid_filter(cfg: CampaignConfig):
    cond = not_void(F.col("status"), cfg.void_status)
    if cfg.doc_types is not None:
        cond = cond & F.col("doc_type").isin(*cfg.doc_types)
    return cond


def _window_filter(cfg: CampaignConfig):
    start, end = cfg.sales_window()
    return F.col("issued_at").between(ts_literal(start), ts_literal(end))


def valid_sales_docs(sales_docs: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Non-void documents of the chosen types; a missing status counts as valid."""
    return _clean_docs(distinct_docs(sales_docs.where(valid_filter(cfg)), cfg.deduplicate))


def sales_window(sales_docs: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Documents issued in the sales window, any type or status."""
    return _clean_docs(distinct_docs(sales_docs.where(_window_filter(cfg)), cfg.deduplicate))


def sales_detail(
    sales_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Document lines with their header; lines without a header drop out."""
    docs = _clean_docs(distinct_docs(sales_docs, cfg.deduplicate))
    lines = distinct_lines(sales_doc_lines, cfg.deduplicate)
    return lines.join(docs, list(DOC_KEY), "inner").select(
        "doc_type",
        "series",
        "doc_no",
        "line_no",
        "issued_at",
        "status",
        "currency",
        "fx_rate",
        "item_id",
        "qty",
        "net_amount",
    )


def _amount(cfg: CampaignConfig):
    return convert_currency(
        F.col("net_amount"), F.col("currency"), F.col("fx_rate"), cfg.currency, cfg.local_currency
    ).cast(T.DecimalType(28, 2))


def converted_sales_lines(sales_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Each line's net amount in the report currency, rounded line by line."""
    return sales_detail(sales_docs, sales_doc_lines, cfg).select(
        "doc_type", "series", "doc_no", "line_no", "item_id", "qty", _amount(cfg).alias("amount")
    )


def qualifying_lines(
    sales_docs: DataFrame,
    sales_doc_lines: DataFrame,
    cfg: CampaignConfig,
    item_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Lines of valid documents in the sales window, with converted amount and month."""
    lines = sales_doc_lines
    if item_ids is not None:
        lines = lines.where(F.col("item_id").isin(*list(item_ids)))
    return lines_of(sales_docs.where(valid_filter(cfg) & _window_filter(cfg)), lines, cfg).select(
        "item_id",
        month_key(F.col("issued_at")).alias("month"),
        "qty",
        _amount(cfg).alias("amount"),
    )


def lines_of(chosen_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Each line of the chosen documents once.

    Lines meet their headers before copies are removed, so only lines of the chosen
    documents are shuffled for that. They are dealt by line, not by document, so a
    document with very many lines is spread over tasks.
    """
    docs = _clean_docs(distinct_docs(chosen_docs, cfg.deduplicate))
    lines = sales_doc_lines.select(*LINE_COLUMNS).join(docs, list(DOC_KEY), "inner")
    return lines.repartition(*DOC_KEY, "line_no").distinct() if cfg.deduplicate else lines


def sales_around(
    sales_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig, before: datetime, at: datetime, after: datetime
) -> DataFrame:
    """Per item, valid sales from ``before`` until ``at`` and from ``at`` until ``after`` (ends exclusive)."""
    issued = F.col("issued_at")
    docs = sales_docs.where(valid_filter(cfg) & (issued >= ts_literal(before)) & (issued < ts_literal(after)))
    later = issued >= ts_literal(at)
    return (
        lines_of(docs, sales_doc_lines, cfg)
        .select("item_id", "qty", later.alias("later"), F.when(later, _amount(cfg)).alias("amount"))
        .groupBy("item_id")
        .agg(
            F.sum(F.when(~F.col("later"), F.col("qty"))).alias("sold_qty_before"),
            F.sum(F.when(F.col("later"), F.col("qty"))).alias("sold_qty"),
            F.sum("amount").alias("sold_amount"),
        )
    )


def monthly_sales(
    sales_docs: DataFrame,
    sales_doc_lines: DataFrame,
    cfg: CampaignConfig,
    item_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Sold quantity and converted amount per item and calendar month."""
    return (
        qualifying_lines(sales_docs, sales_doc_lines, cfg, item_ids)
        .groupBy("item_id", "month")
        .agg(
            F.sum("qty").cast(T.DecimalType(28, 4)).alias("qty"),
            F.sum("amount").cast(T.DecimalType(38, 2)).alias("amount"),
        )
    )


def monthly_sales_sorted(
    sales_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig
) -> DataFrame:
    """Monthly sales in item and month order, for display."""
    return monthly_sales(sales_docs, sales_doc_lines, cfg).orderBy(
        F.asc_nulls_last("item_id"), F.asc_nulls_last("month")
    )


def average_sales(
    sales_docs: DataFrame,
    sales_doc_lines: DataFrame,
    cfg: CampaignConfig,
    item_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Average monthly quantity and amount per item, divided by ``avg_months``.

    The total of the monthly sums equals the total of the lines, so the average
    aggregates the lines directly: one shuffle instead of two, same result.
    """
    return (
        qualifying_lines(sales_docs, sales_doc_lines, cfg, item_ids)
        .groupBy("item_id")
        .agg(
            fixed_average(F.sum("qty"), cfg.avg_months).alias("avg_qty"),
            fixed_average(F.sum("amount"), cfg.avg_months).alias("avg_amount"),
        )
    )
