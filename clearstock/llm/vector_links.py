"""Links between near-identical vectors by a subspace pigeonhole join.

For unit vectors, cosine >= c means a squared distance of at most 2 - 2c. After an
orthogonal rotation that spreads the energy, the components are cut into blocks of
equal length. The squared distance is the sum over the blocks, so every link has at
least one block within its proportional share of the budget. Each block is joined
by range on its own, the candidates of all blocks are united, and each is verified
on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearstock.llm.links import Forest, connected_components, frozen, tiled

BLOCKS = 4
#: Components of a block that define its range cells, and a cell's width.
CELL_AXES = 2
CELL_WIDTH = 0.25
TILE_ROWS = 2048
#: Room for rounding in the pigeonhole bound; candidates are verified exactly.
SLACK = 1e-6


def rotate(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """Random signs and a Hadamard transform, length preserved.

    Only sums and differences of single components occur, so a vector's result
    does not depend on the others in its batch. Short vectors are padded with zeros
    until each block has the components that define its cells.
    """
    size = max(BLOCKS * CELL_AXES, 1 << int(vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size)
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    out *= signs
    step = 1
    while step < size:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
        step *= 2
    return out / np.sqrt(size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _cells(rotated: np.ndarray, reach: float) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Each vector's own cell per block and axis, and all cells (block, x, y) it is sent to.

    A pair belongs to the cell of its smaller coordinates. Both members reach that
    cell when each is also sent to the cells that begin within ``reach`` below it.
    """
    blocks = rotated.reshape(len(rotated), BLOCKS, -1)[:, :, :CELL_AXES]
    own = np.floor(blocks / CELL_WIDTH).astype(np.int64)
    lowest = np.floor((blocks - reach) / CELL_WIDTH).astype(np.int64)
    sent = [
        [
            (b, x, y)
            for b in range(BLOCKS)
            for x in range(low[b, 0], home[b, 0] + 1)
            for y in range(low[b, 1], home[b, 1] + 1)
        ]
        for low, home in zip(lowest, own)
    ]
    return own, sent


def _place(vectors: DataFrame, budget: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = np.array(batch.column(1).to_pylist(), np.float64)
            _, sent = _cells(rotate(_unit(raw)), np.sqrt(budget / BLOCKS) * (1 + SLACK) + SLACK)
            cells = pa.array([[{"block": b, "x": x, "y": y} for b, x, y in s] for s in sent], CELLS)
            packed = pa.array([v.tobytes() for v in raw], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), packed, batch.column(2), batch.column(3), cells],
                names=["id", "vector", "copies", "grp", "cells"],
            )

    return vectors.mapInArrow(
        run,
        "id long, vector binary, copies long, grp string, cells array<struct<block:int,x:int,y:int>>",
    )


CELLS = pa.list_(pa.struct([("block", pa.int32()), ("x", pa.int32()), ("y", pa.int32())]))


def _tile_links(min_cosine: float):
    budget = 2 - 2 * min_cosine
    share = budget / BLOCKS * (1 + SLACK) + SLACK**2

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        first = tile.iloc[0]
        cell = np.array([first["x"], first["y"]])
        unit = _unit(np.frombuffer(b"".join(tile["vector"]), np.float64).reshape(len(tile), -1))
        rotated = rotate(unit)
        own, _ = _cells(rotated, 0.0)
        parts = rotated.reshape(len(tile), BLOCKS, -1)
        block = int(first["block"])
        part, home = parts[:, block], own[:, block]
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        slices = tile["slice"].to_numpy()
        left = np.flatnonzero(slices == first["tile_a"])
        right = np.flatnonzero(slices == first["tile_b"])
        inside = first["tile_a"] == first["tile_b"]
        links = np.zeros(len(tile), np.int64)
        forest = Forest(len(tile))
        norms = (part**2).sum(axis=1)
        for at in range(0, len(left), 256):
            rows = left[at : at + 256]
            distance = norms[rows, None] + norms[right] - 2 * part[rows] @ part[right].T
            i, j = np.nonzero(distance <= share + SLACK)
            i, j = rows[i], right[j]
            if inside:
                i, j = i[i < j], j[i < j]
            here = (np.minimum(home[i], home[j]) == cell).all(axis=1)
            i, j = i[here], j[here]
            for k in range(0, len(i), 65536):
                a, b = i[k : k + 65536], j[k : k + 65536]
                squares = np.zeros((len(a), BLOCKS))
                for axis in range(parts.shape[2]):  # one fixed order of additions, the same in every tile
                    squares += (parts[a, :, axis] - parts[b, :, axis]) ** 2
                fits = squares <= share
                # The first fitting block owns the pair, so it is counted once over all blocks.
                a, b = (x[fits.any(axis=1) & (fits.argmax(axis=1) == block)] for x in (a, b))
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
                a, b = a[near], b[near]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                forest.link(a, b)
        child, root = forest.edges()
        linked = np.flatnonzero(links)
        return pd.DataFrame(
            {
                "id": np.concatenate([ids[linked], ids[child]]),
                "links": np.concatenate([links[linked], np.zeros(len(child), np.int64)]),
                "other": np.concatenate([ids[linked], ids[root]]),
            }
        )

    return run


def near_vectors(vectors: DataFrame, group: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """Links and components of vectors with cosine ``min_cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and a ``group`` column; only vectors of
    the same group are compared. Returns one row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest ``vec_id``
    reachable, its own included) and ``kept`` (whether it is that vector). A row links
    with nothing if its id, group or vector is null, or its vector is empty, zero or
    has a null or non-finite component. Vectors of different lengths never link.
    Equal vectors are merged before the join and counted with their number. Repeated
    rows link with each other. Other columns are ignored.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select(
        "vec_id", F.col(group).cast("string").alias("grp"), numbers.alias("vector")
    )
    usable = F.coalesce(
        F.expr(
            "vec_id IS NOT NULL AND grp IS NOT NULL AND exists(vector, x -> x <> 0)"
            " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        ),
        F.lit(False),
    )
    length = F.size("vector").cast("string")
    keyed = frozen(
        rows.withColumn("grp", F.when(usable, F.concat_ws(":", length, "grp"))).select(
            "vec_id",
            "grp",
            F.when(usable, F.col("vector")).alias("vector"),
            F.when(usable, F.xxhash64("grp", "vector")).alias("k1"),
            F.when(usable, F.xxhash64(F.lit("second"), "vector", "grp")).alias("k2"),
        )
    )
    merged = (
        keyed.where("k1 IS NOT NULL")
        .groupBy("k1", "k2")
        .agg(F.min(F.struct("vec_id", "vector", "grp")).alias("one"), F.count(F.lit(1)).alias("copies"))
    )
    budget = 2 - 2 * min_cosine
    # Vectors of one length per batch, so that they stack into a matrix.
    ready = merged.select("one.vec_id", "one.vector", "copies", "one.grp")
    lengths = [r[0] for r in ready.select(F.size("vector")).distinct().collect()]
    placed = None
    for n in lengths or [1]:
        part = _place(ready.where(F.size("vector") == n), budget)
        placed = part if placed is None else placed.union(part)
    placed = frozen(placed)
    sent = placed.withColumn("cell", F.explode("cells")).select("id", "vector", "copies", "grp", "cell.*")
    keys = ["grp", "block", "x", "y"]
    found = frozen(
        tiled(sent, keys, "id", TILE_ROWS)
        .groupBy(*keys, "tile_a", "tile_b")
        .applyInPandas(_tile_links(min_cosine), "id long, links long, other long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    totals = (
        merged.select("k1", "k2", F.col("one.vec_id").alias("id"), "copies")
        .join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "k1",
            "k2",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return (
        keyed.select("vec_id", "k1", "k2")
        .join(totals, ["k1", "k2"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
