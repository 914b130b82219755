"""Links between records: bounded tiles of hot groups, and connected components.

Similarity searches compare records only inside groups that share a key. A
group may hold a large share of all rows, so it is cut into slices, and each
pair of slices becomes one tile of bounded size. Inside a tile, links are kept
as a spanning forest, so a dense group of n records gives n edges, not n * n.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearstock.sources.paths import ensure_checkpoint_dir


def frozen(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def tiled(df: DataFrame, keys: list[str], item: str, max_rows: int) -> DataFrame:
    """Copy each row to the tiles of its group that compare it with other rows.

    Adds ``slice`` (the row's own part of the group), ``tile_a`` and ``tile_b``.
    A tile holds the slices a and b of one group, about ``2 * max_rows`` rows at
    most; over all tiles of a group, every pair of its rows meets.
    """
    hot = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("group_rows"))
        .where(F.col("group_rows") > max_rows)
        .select(*keys, F.ceil(F.col("group_rows") / max_rows).cast("int").alias("slices"))
    )
    cut = df.join(hot, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    return (
        cut.withColumn("slice", F.pmod(F.xxhash64(item), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("tile_a", F.least("slice", "other"))
        .withColumn("tile_b", F.greatest("slice", "other"))
        .drop("slices", "other")
    )


class Forest:
    """Connected groups among n records, fed with links in any order."""

    FLUSH = 1_000_000

    def __init__(self, n: int):
        self.root = np.arange(n)
        self._left: list[np.ndarray] = []
        self._right: list[np.ndarray] = []
        self._waiting = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        self._left.append(left)
        self._right.append(right)
        self._waiting += len(left)
        if self._waiting >= self.FLUSH:
            self._merge()

    def _merge(self) -> None:
        if not self._waiting:
            return
        left, right = np.concatenate(self._left), np.concatenate(self._right)
        self._left, self._right, self._waiting = [], [], 0
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while True:
                above = self.root[self.root]
                if np.array_equal(above, self.root):
                    break
                self.root = above

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each record that is linked to an earlier one, and the first record of its group."""
        self._merge()
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return child, self.root[child]


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``edges`` (columns ``a`` and ``b``).

    Alternates two rewirings until nothing changes: every record points its
    larger neighbours, then its smaller ones, at the smallest record it knows.
    The number of passes grows with the logarithm of the longest chain. Each pass
    is checkpointed, so a lost executor repeats one pass only. Returns ``id`` and
    ``component_id`` for the ids that have a link to another id.
    """
    pairs = frozen(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        state = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(state) == before or state[0] == 0:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("component_id"))
            ).distinct()
        before = tuple(state)
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a")
        pairs = frozen(
            smaller.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
            .union(lowest.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
