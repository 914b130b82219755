"""What customers buy together with excess items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearstock.config import CampaignConfig
from clearstock.operators.sales import DOC_KEY, valid_filter


def bundle_partners(
    campaign: DataFrame, sales_docs: DataFrame, sales_doc_lines: DataFrame, cfg: CampaignConfig, min_docs: int = 3
) -> DataFrame:
    """Items on the same valid sales documents as each excess item, with support, confidence and lift.

    A document counts an item once. Pairs that fewer than ``min_docs`` documents hold are left
    out, and so are, before any pair is formed, all items on fewer documents than that. Only
    excess items are paired, with everything beside them on their documents.
    """
    docs = sales_docs.where(valid_filter(cfg)).select(*DOC_KEY).distinct()
    baskets = sales_doc_lines.select(*DOC_KEY, "item_id").join(docs, list(DOC_KEY), "left_semi").distinct()
    frequency = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("docs"))
    n_docs = baskets.select(*DOC_KEY).distinct().agg(F.count(F.lit(1)).alias("all_docs"))
    known = baskets.join(frequency.where(F.col("docs") >= min_docs), "item_id")
    excess = campaign.where("excess_qty > 0").select("item_id")
    own = known.join(excess, "item_id", "left_semi").withColumnRenamed("docs", "item_docs")
    partners = known.withColumnsRenamed({"item_id": "partner_id", "docs": "partner_docs"})
    pairs = (
        own.join(partners, list(DOC_KEY))
        .where("item_id <> partner_id")
        .groupBy("item_id", "partner_id")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("item_docs").alias("item_docs"), F.max("partner_docs").alias("partner_docs"))
        .where(F.col("n_docs") >= min_docs)
    )
    confidence = F.col("n_docs") / F.col("item_docs")
    # The number of documents is one row.
    return pairs.join(F.broadcast(n_docs)).select(
        "item_id",
        "partner_id",
        "n_docs",
        (F.col("n_docs") / F.col("all_docs")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("partner_docs") / F.col("all_docs"))).alias("lift"),
    )
