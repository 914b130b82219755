"""Near copies of texts by SimHash fingerprints, found with BK-trees.

A fingerprint has 64 bits; each is the majority over the hashes of the text's
word shingles, so texts that share most shingles differ in few bits. Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form one component.

Two fingerprints within r bits agree entirely on at least one of r + 1 bit
blocks. Equal blocks define the shards; each shard's fingerprints form a BK-tree
(children keyed by their Hamming distance to the parent), and a search follows
only the edges whose distance can still hold a match. Equal fingerprints are
merged first, and a shard of any size is cut into bounded tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearstock.llm.links import Forest, connected_components, frozen, tiled

HASH_SEED = 42
LEAF = 64
SHARD_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 without words."""
    words = text.lower().split() if text else []  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :])]
    hashes = hashes or [digest(joined, HASH_SEED)]
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, its fingerprint ``bits`` as a signed 64-bit integer, and ``text_hash``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(t.as_py(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64()), batch.column(2)], names=["doc_id", "bits", "text_hash"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return docs.mapInArrow(run, "doc_id long, bits long, text_hash long")


def bk_links(values: np.ndarray, asks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (value, ask) within ``radius`` bits; the BK-tree grows as the search descends."""
    waiting = [(np.arange(len(values)), np.arange(len(asks)))]
    while waiting:
        nodes, open_asks = waiting.pop()
        if not len(nodes) or not len(open_asks):
            continue
        if len(nodes) <= LEAF:
            near = np.bitwise_count(values[nodes][:, None] ^ asks[open_asks][None, :]) <= radius
            i, j = np.nonzero(near)
            yield nodes[i], open_asks[j]
            continue
        parent, children = nodes[0], nodes[1:]
        asked = np.bitwise_count(asks[open_asks] ^ values[parent]).astype(np.int16)
        hits = open_asks[asked <= radius]
        yield np.full(len(hits), parent), hits
        edge = np.bitwise_count(values[children] ^ values[parent]).astype(np.int16)
        for distance in np.unique(edge):
            waiting.append((children[edge == distance], open_asks[np.abs(asked - distance) <= radius]))


def _shard_links(radius: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tile in rows.groupby(["block", "shard", "tile_a", "tile_b"], sort=False):
            ids = tile["bits"].to_numpy()
            bits = ids.astype(np.uint64)
            forest = Forest(len(tile))
            own = tile["slice"].to_numpy()
            left = np.flatnonzero(own == tile["tile_a"].iloc[0])
            right = np.flatnonzero(own == tile["tile_b"].iloc[0])
            for i, j in bk_links(bits[left], bits[right], radius):
                forest.link(left[i], right[j])
            child, root = forest.edges()
            found.append(pd.DataFrame({"a": ids[child], "b": ids[root]}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return run


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per input row: ``doc_id``, ``bits`` (the fingerprint as a
    signed integer), ``text_hash`` and ``component_id``, the smallest ``doc_id``
    reachable by links, the document's own included. Texts that are null, empty or
    blank have fingerprint 0 and link like any other. Repeated rows share one
    component; different texts under one ``doc_id`` share one only if they are
    linked. A null ``doc_id`` links like any other but names no component, so a
    component without any id has a null name. An empty table gives an empty result;
    other columns are ignored.
    """
    prints = frozen(fingerprints(docs, shingle_words))
    # Fingerprints are the nodes, so a repeated doc_id joins no groups.
    distinct = frozen(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")))
    n_blocks = max_bits + 1
    cuts = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("shard"),
        )
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ]
    shards = distinct.withColumn("at", F.explode(F.array(*blocks))).select("bits", "at.*")
    tiles = tiled(shards, ["block", "shard"], "bits", SHARD_ROWS)
    # Small shards share a task's group, so that no Python call handles a handful of rows.
    groups = max(1, n_blocks * distinct.count() // SHARD_ROWS)
    packed = tiles.withColumn("pack", F.pmod(F.xxhash64("block", "shard", "tile_a", "tile_b"), F.lit(groups)))
    edges = packed.groupBy("pack").applyInPandas(_shard_links(max_bits), "a long, b long")
    linked = connected_components(edges).select(F.col("id").alias("bits"), F.col("component_id").alias("group"))
    # Only linked fingerprints need their group's smallest id; the others have their own.
    members = distinct.join(linked, "bits")
    names = members.groupBy("group").agg(F.min("least_id").alias("group_id"))
    grouped = members.join(names, "group").select("bits", "group_id", F.lit(True).alias("in_group"))
    named = distinct.join(grouped, "bits", "left").select(
        "bits", F.when(F.col("in_group"), F.col("group_id")).otherwise(F.col("least_id")).alias("component_id")
    )
    return prints.join(named, "bits").select("doc_id", "bits", "text_hash", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near copies, with all columns of ``docs``.

    The document with the smallest ``doc_id`` stays; of several texts under that id,
    one. Rows equal in ``doc_id`` and text count as one document, of which one row
    stays. Rows without ``doc_id`` stay only where no row of their group has one,
    one for each fingerprint. Nothing else is dropped.
    """
    key = ["doc_id", "text_hash"]
    found = near_copies(docs, shingle_words, max_bits)
    texts = frozen(found.groupBy(*key, "bits", "component_id").agg(F.count(F.lit(1)).alias("n_rows")))
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("bits")).alias("nameless")]
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # Most groups are one text; only the others have anything to drop.
    stays = texts.where(first).groupBy(*group).agg(F.min("text_hash").alias("text_hash"), F.count(F.lit(1)).alias("n"))
    several = stays.where("n > 1").select(
        F.col("component_id").alias("of"), F.col("nameless").alias("of_bits"), F.col("text_hash").alias("stays")
    )
    spare = (
        texts.where(first)
        .select(*key, *group)
        .join(several, F.col("component_id").eqNullSafe(F.col("of")) & F.col("nameless").eqNullSafe(F.col("of_bits")))
        .where("text_hash <> stays")
    )
    dropped = texts.where(~first).select(*key).union(spare.select(*key))
    repeated = texts.where(first & (F.col("n_rows") > 1)).select(*key)

    def is_in(keys: DataFrame):
        return F.xxhash64(docs["text"]).eqNullSafe(keys["text_hash"]) & docs["doc_id"].eqNullSafe(keys["doc_id"])

    left = docs.join(dropped, is_in(dropped), "left_anti")
    once = left.join(repeated, is_in(repeated), "left_anti")
    again = left.join(repeated, is_in(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again)
