"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a share of the mix by its weight, at most ``max_epochs`` times
its own size. Whole epochs take every document; the rest of a source's target is
a weighted sample without replacement: each document draws an exponential key,
divided by its quality weight, and the smallest keys are taken until the target
is met. Keys come from a hash of the document, so reruns agree.

No source is sorted in one task. Keys fall into fixed ranges whose sizes are
summed before any shuffle; only the range in which the target ends is sorted.
Every expression is a built-in Spark function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearstock.llm.links import frozen

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 4096
SPREAD = 64


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Share of a text's characters that are not digits or symbols, between 0.05 and 1."""
    symbols = F.translate(text, "0123456789#$%&*+<=>@[]^_`{|}~\\/", "")
    share = F.length(symbols) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float
) -> DataFrame:
    """Each source's target, from one row per source with ``source`` and ``source_size``.

    Sources take the weights in turn, in code point order, null last. No target
    exceeds ``max_epochs`` times its source's size; what is cut off is shared by
    weight among the others. That is one water level: with sources ordered by how
    soon they fill up, the level is the highest of the levels that result from
    filling the first 0, 1, 2, ... of them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(total_share))
        - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 17,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the ``keep`` columns, ``source``, ``size``
    (words), ``source_size``, ``target`` (the source's, in words), ``copies``
    (how often the document is taken) and ``taken`` (``copies * size``). A null or
    blank text has size 0 and never changes the others. A null source is a source
    of its own. Repeated rows draw equal keys and are taken or left together. An empty table gives no rows.
    """
    quality = text_quality(F.col("text")) if quality is None else quality
    identity = F.xxhash64(F.lit(seed), "doc_id", F.length("text"))
    uniform = (F.shiftrightunsigned(identity, 11) + 1) / F.lit(float(2**53 + 1))
    sized = (
        docs.withColumn("size", word_count(F.col("text")))
        .withColumn("draw", -F.log(uniform) / quality)
        .select(*dict.fromkeys([*keep, "source"]), "size", "draw")
    )
    draws = frozen(
        sized.select(
            F.col("source").alias("of"),
            "size",
            "draw",
            F.floor((1 - F.exp(-F.col("draw"))) * KEY_RANGES).cast("int").alias("key_range"),
        )
    )
    ranges = draws.groupBy("of", "key_range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy(F.col("of").alias("source")).agg(F.sum("range_size").alias("source_size"))
    targets = (
        source_targets(sizes, weights, total_share, max_epochs)
        .withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    along = Window.partitionBy("of").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    # Per source, the range in which the sampled part ends and what earlier ranges fill of it.
    ends = (
        ranges.withColumn("filled", F.coalesce(F.sum("range_size").over(along), F.lit(0)))
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .where("filled <= rest")
        .groupBy("source", "source_size", "target", "epochs", "rest")
        .agg(F.max(F.struct("key_range", "filled")).alias("end"))
    )
    inside = Window.partitionBy("of").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("end.filled") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    in_last_range = F.col("of").eqNullSafe(F.col("source")) & (F.col("key_range") == F.col("end.key_range"))
    last_taken = (
        draws.join(ends, in_last_range)
        .withColumn("reached", reached)
        .where("reached <= rest")
        .groupBy("of")
        .agg(F.max("draw").alias("last_draw"))
    )
    plan = ends.join(last_taken, F.col("of").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("planned"),
        "source_size",
        "target",
        "epochs",
        "last_draw",
        F.col("end.key_range").alias("end_range"),
    )
    own_range = F.floor((1 - F.exp(-F.col("draw"))) * KEY_RANGES).cast("int")
    sampled = (own_range < F.col("end_range")) | F.coalesce(
        (own_range == F.col("end_range")) & (F.col("draw") <= F.col("last_draw")), F.lit(False)
    )
    # Each source's plan is copied to SPREAD join keys, so a large source fills many tasks.
    plan = plan.withColumn("plan_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("draw"), F.lit(SPREAD)).cast("int")
    return (
        sized.withColumn("part", part)
        .join(plan, F.col("source").eqNullSafe(F.col("planned")) & (F.col("part") == F.col("plan_part")))
        .withColumn("copies", F.col("epochs") + sampled.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("planned", "epochs", "last_draw", "end_range", "draw", "part", "plan_part")
    )
