"""Item ids in sales lines that match no catalogue item, each with the item probably meant.

Two ids at most two edits apart have a text in common that both turn into by leaving out at
most two characters. These shortened texts are the join keys, so only likely pairs meet, and
the exact edit distance decides among them. There are about a hundred keys per id, which Spark's
size estimates do not foresee, so the join is told not to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearstock.operators.sales import distinct_lines

MAX_EDITS = 2


def shortened(text: Column) -> Column:
    """Hashes of a text and of all texts that leave out one or two of its characters."""

    def without(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    once = F.array_distinct(without(text))
    twice = F.array_distinct(F.flatten(F.transform(once, without)))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, twice), lambda t: F.xxhash64(t)))


def item_aliases(sales_doc_lines: DataFrame, products: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Unknown item ids of sales lines with the closest catalogue item, at most two edits away.

    Of several closest items the first by id is named, and ``n_nearest`` tells how many there are.
    Ids without such an item stay, with NULLs. ``n_lines`` and ``qty`` count each line once, with or
    without a document. Case and spaces count; an empty id names nothing and is left out.
    """
    unknown = (
        distinct_lines(sales_doc_lines.where("item_id <> ''"), deduplicate)
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").cast(T.DecimalType(28, 4)).alias("qty"))
        .join(products.select("item_id"), "item_id", "left_anti")
    )
    asked = unknown.select("item_id", F.explode(shortened(F.col("item_id"))).alias("key"))
    items = products.select(F.col("item_id").alias("likely_item_id"), F.explode(shortened(F.col("item_id"))).alias("key"))
    nearest = (
        asked.join(items.hint("merge"), "key")
        .select("item_id", "likely_item_id")
        .distinct()
        .withColumn("distance", F.levenshtein("item_id", "likely_item_id"))
        .where(F.col("distance") <= MAX_EDITS)
        .groupBy("item_id", "distance")
        .agg(F.min("likely_item_id").alias("likely_item_id"), F.count(F.lit(1)).alias("n_nearest"))
        .groupBy("item_id")
        .agg(F.min(F.struct("distance", "likely_item_id", "n_nearest")).alias("found"))
    )
    return unknown.join(nearest, "item_id", "left").select(
        "item_id",
        "found.likely_item_id",
        "found.distance",
        F.coalesce("found.n_nearest", F.lit(0)).cast("long").alias("n_nearest"),
        "n_lines",
        "qty",
    )
