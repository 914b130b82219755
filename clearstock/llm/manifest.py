"""A Merkle manifest of a dataset: one root for all rows, and a proof for each row.

Rows are the leaves of one tree per value of a column; the roots of these trees are
the leaves of a last tree. Every node is labelled with the interval of leaf ranks it
covers. The ancestors of a node are the nodes whose intervals contain its own, and what
a parent's interval holds beside the node's is the node's sibling.

Levels are taken in bands. In one band, the nodes below a common ancestor make one
bucket of at most ``2 ** BAND`` nodes, so no task holds more of a tree than that, and
the band above has a thousandth of the rows. A join by bucket then attaches the
ancestors of the bands above. Every expression is a built-in Spark function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearstock.llm.links import frozen

#: Levels that one bucket resolves.
BAND = 10
#: One entry per level, lowest first; null where a node has no sibling.
PATH = "array<struct<digest:string,on_left:boolean>>"


def _sha256(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in UTF-8, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return _sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""

    def parent(below: Column, sibling: Column) -> Column:
        return (
            F.when(sibling.isNull(), _sha256(below))
            .when(sibling["on_left"], _sha256(sibling["digest"], below))
            .otherwise(_sha256(below, sibling["digest"]))
        )

    return F.aggregate(path, digest, parent)


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root."""
    return _sha256(F.array_join(F.transform(path, lambda s: s["digest"]), ""))


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Label rows with ``n_leaves`` of their tree ``of`` and their rank as the interval ``first`` to ``last``.

    Rows are sorted once across the cluster. A row's rank is its place in its partition
    plus what earlier partitions hold of its tree.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("of", *order)]
    placed = frozen(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (  # one row per tree and partition
        placed.groupBy("of", part.alias("part"))
        .agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("n"))
        .select(
            "of",
            "part",
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"),
            F.sum("n").over(Window.partitionBy("of")).alias("n_leaves"),
        )
    )
    ranked = placed.withColumn("part", part).join(starts, ["of", "part"]).withColumn("first", F.col("place") + F.col("shift"))
    return ranked.withColumn("last", F.col("first")).drop("part", "place", "shift")


def _levels(nodes: Column, height: Column) -> Column:
    """All levels above a bucket's nodes, these included: every two neighbours make one parent."""

    def parents(level: Column) -> Column:
        def parent(i: Column) -> Column:
            children = F.slice(level, 2 * i + 1, F.lit(2))
            return F.struct(
                F.element_at(children, 1)["first"].alias("first"),
                F.element_at(children, -1)["last"].alias("last"),
                _sha256(F.array_join(F.transform(children, lambda c: c["digest"]), "")).alias("digest"),
            )

        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)), parent)

    steps = F.slice(F.array(*[F.lit(k) for k in range(BAND)]), F.lit(1), height)
    return F.aggregate(steps, F.array(nodes), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))


def _path(levels: Column, place: Column) -> Column:
    """Siblings of the ancestors of the bucket's node at ``place``, by the difference of intervals."""

    def sibling(level: Column, k: Column) -> Column:
        at = F.call_function("shiftright", place, k)
        own, parent = F.get(level, at), F.get(F.get(levels, k + 1), F.call_function("shiftright", at, F.lit(1)))
        left, right = F.get(level, at - 1)["digest"], F.get(level, at + 1)["digest"]
        return F.when(parent["first"] < own["first"], F.struct(left.alias("digest"), F.lit(True).alias("on_left"))).when(
            parent["last"] > own["last"], F.struct(right.alias("digest"), F.lit(False).alias("on_left"))
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), sibling)


def _climb(nodes: DataFrame, band: int, most: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Attach ``path``, ``subroot`` and ``root`` to labelled nodes.

    ``most`` is the size of the largest tree. ``crown`` does the same for the roots of the trees.
    """
    low, high = BAND * band, BAND * (band + 1)
    height = F.when(F.col("n_leaves") > 1, F.length(F.bin(F.col("n_leaves") - 1))).otherwise(0)
    node = F.struct("first", "last", "digest", "row")
    buckets = (
        nodes.groupBy("of", F.shiftright("first", high).alias("bucket"))
        .agg(F.max("n_leaves").alias("n_leaves"), F.array_sort(F.collect_list(node)).alias("nodes"))
        .withColumn("height", F.greatest(F.least(height - low, F.lit(BAND)), F.lit(0)))
        .withColumn("levels", _levels(F.transform("nodes", lambda n: n.dropFields("row")), F.col("height")))
    )
    top = F.get(F.element_at("levels", -1), F.lit(0))
    tops = buckets.select("of", "n_leaves", top["first"].alias("first"), top["last"].alias("last"), top["digest"].alias("digest"))
    tops = tops.withColumn("row", F.lit(None).cast("int"))
    above = _climb(tops, band + 1, most, crown) if most > 1 << high else crown(tops)
    above = above.select(
        "of", F.shiftright("first", high).alias("bucket"), F.col("path").alias("path_above"), "subroot", "root"
    )
    found = F.transform(
        "nodes", lambda n, i: F.struct(n["first"].alias("first"), n["digest"].alias("digest"), n["row"].alias("row"), _path(F.col("levels"), i).alias("own"))
    )
    return (
        buckets.join(above, ["of", "bucket"])
        .select("of", "path_above", "subroot", "root", F.explode(found).alias("node"))
        .select("of", "node.first", "node.digest", "node.row", F.concat("node.own", "path_above").alias("path"), "subroot", "root")
    )


def _most(ranked: DataFrame) -> int:
    return ranked.agg(F.max("n_leaves")).first()[0] or 0


def prove_rows(rows: DataFrame, digest: Column, tree: str, order: Sequence[str]) -> DataFrame:
    """The root of the whole dataset, and every row's path to it.

    Rows with equal ``tree`` make one tree, in the order of the ``order`` columns, nulls
    first; the trees' roots follow each other by ``tree`` as text, null first. Rows equal in
    all of these are ordered by ``digest``. Where a level has an odd number of nodes, the last
    one alone makes its parent. Returns all columns of ``rows`` with ``leaf`` (the row's
    digest), ``subroot`` (its tree's root), ``root`` and ``path`` (the siblings up to the
    root, one entry per level, null where there is none), which replace columns of these
    names. Repeated rows are leaves of their own. A table without rows gives none.
    """
    kept = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "path")]
    # An order-preserving name that is never null, so that joins by tree need no special case.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    by = [F.col(c).alias(f"by_{i}") for i, c in enumerate(order)]
    leaves = rows.select(name.alias("of"), *by, digest.alias("digest"), F.struct(*kept).alias("row"))
    ranked = _ranked(leaves, [f"by_{i}" for i in range(len(by))] + ["digest"])

    def crown(subroots: DataFrame) -> DataFrame:
        last = subroots.select(F.lit("").alias("of"), F.col("of").alias("tree"), "digest")
        last = _ranked(last, ["tree"]).withColumn("row", F.col("tree"))

        def end(root: DataFrame) -> DataFrame:
            return root.select(
                "of", "first", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root")
            )

        return _climb(last, 0, _most(last), end).select(
            F.col("row").alias("of"), F.lit(0).cast("long").alias("first"), "path", F.col("digest").alias("subroot"), "root"
        )

    return _climb(ranked, 0, _most(ranked), crown).select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("digest").alias("leaf"), "subroot", "root", "path"
    )
