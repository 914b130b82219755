"""Exact top-k search by inner product with a vector-approximation file.

Vectors are whole numbers. Each block of vectors keeps a coarse cell per
component; from the cells alone follows an upper bound of every inner product.
A query scans the bounds, then reads exact vectors from the highest bound down,
until its kth best score is at least the next bound. No vector that could still
enter the result is skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 32
BLOCK_ROWS = 4096
#: Exact vectors read at a time for one query.
STEP = 32


class ApproximationFile:
    """The cells of one block of vectors and the bounds that follow from them."""

    def __init__(self, vectors: np.ndarray):
        low = vectors.min(axis=0)
        width = np.maximum((vectors.max(axis=0) - low + CELLS) // CELLS, 1)
        cells = ((vectors - low) // width).astype(np.uint8)
        self.vectors = vectors
        self.middle = (low + cells * width + (width - 1) / 2).astype(np.float64)
        self.half = (width - 1) / 2

    def best(self, queries: np.ndarray, k: int, skip: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of each query's k best vectors and all ties with the kth; ``skip`` is a mask."""
        spread = np.abs(queries) @ self.half
        bounds = queries.astype(np.float64) @ self.middle.T + spread[:, None]
        bounds = bounds + 1e-9 * np.abs(bounds) + 1e-6  # covers rounding
        bounds[skip] = -np.inf
        for query, bound in zip(queries, bounds):
            order = np.argsort(-bound, kind="stable")
            order = order[: np.count_nonzero(bound > -np.inf)]
            scores = np.zeros(0, np.int64)
            while len(scores) < len(order):
                if len(scores) >= k and np.partition(scores, -k)[-k] > bound[order[len(scores)]]:
                    break
                read = order[len(scores) : len(scores) + STEP]
                scores = np.concatenate([scores, self.vectors[read] @ query])
            yield order[: len(scores)], scores


def _blocks(df: DataFrame, prefix: str, rows: int) -> tuple[DataFrame, int]:
    """Rows dealt to blocks of about ``rows`` vectors, numbered from 0, and the number of blocks."""
    n = max(1, -(-df.count() // rows))
    return df.withColumn(f"{prefix}_block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), n


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``units`` (an array of whole numbers). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``. A query with fewer than k other vectors gets all of them.
    Rows with a null id, a null vector or a null component take no part. Vectors
    are compared with those of their own length. Of rows that repeat an id, each
    counts as a partner, but never of its own id. A query id that is repeated gets
    one result, in which each partner has its best score. Other columns are ignored.

    Queries and vectors are packed into blocks of bounded size, and each pair of
    blocks is one task's work that returns at most k rows per query.
    """
    valid = vectors.select("vec_id", "units", is_query.alias("asks")).where(
        "vec_id IS NOT NULL AND units IS NOT NULL AND NOT exists(units, x -> x IS NULL)"
    )
    valid = valid.withColumn("length", F.size("units"))
    data, n_data = _blocks(valid, "data", BLOCK_ROWS)
    queries, n_queries = _blocks(valid.where("asks").distinct(), "query", BLOCK_ROWS)
    sent = queries.withColumn("data_block", F.explode(F.sequence(F.lit(0), F.lit(n_data - 1))))
    kept = data.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))

    def search(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, query_ids = block["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        file = ApproximationFile(np.stack(block["units"].to_numpy()).astype(np.int64))
        found = []
        for at in range(0, len(asking), 256):
            part = np.stack(asking["units"].iloc[at : at + 256].to_numpy()).astype(np.int64)
            own = query_ids[at : at + 256, None] == ids[None, :]
            for query, (places, scores) in zip(query_ids[at : at + 256], file.best(part, k, own)):
                top = np.lexsort((ids[places], -scores))[:k]
                best = places[top]
                found.append(pd.DataFrame({"query_id": query, "place": best, "vec_id": ids[best], "score": scores[top]}))
        # All vectors of a query id are in this block of queries, so a partner found by several counts once.
        merged = pd.concat(found).groupby(["query_id", "place", "vec_id"], as_index=False)["score"].max()
        return merged[["query_id", "vec_id", "score"]]

    pairs = ["length", "query_block", "data_block"]
    partial = (
        sent.groupBy(*pairs).cogroup(kept.groupBy(*pairs)).applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def whole_units(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    numbers = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale)))
