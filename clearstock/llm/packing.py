"""Packing token sequences by vector bin packing.

An example takes up three things in a training sequence: tokens, one segment, and
tokens that bear loss. For an open sequence the dot-product heuristic picks the
example whose demands line up best with what is left of the three limits. Examples
may be cut, so the last gap of a sequence is filled exactly.

Each Spark partition packs its own rows in one pass over bounded pools, without a
shuffle. Its last tokens go to sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearstock.llm.byte_bpe import TokenIds

#: Examples that wait for a place; the more, the fewer are cut.
POOL_EXAMPLES = 96
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long,"
    " sequence_id long, offset long"
)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TokenIds:
    """One encoder for all tasks of a Python worker."""
    return TokenIds(tokenizer_file, special_names=True)


@dataclass
class Piece:
    """Part of a document that still has to be placed: its tokens from ``start`` on."""

    doc_id: int | None
    ids: bytes
    loss_from: int
    start: int = 0

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4 - self.start

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))


class Packer:
    """Places pieces in sequences under limits on tokens, segments and loss-bearing tokens."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, first_id: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.pool: list[Piece] = []
        self.next_id = first_id
        self.placed: list[tuple] = []

    def _fill(self, tokens: int) -> None:
        """Fill one sequence of ``tokens`` tokens from the pool."""
        left = np.array([tokens, self.limits[1], min(self.limits[2], tokens)], float)
        needs = np.array([(p.tokens, 1, p.loss(p.tokens)) for p in self.pool], float)
        open_ = np.ones(len(needs), bool)
        offset = 0
        while left[0] > 0 and left[1] > 0 and open_.any():
            match = (needs / self.limits) @ (left / self.limits)
            whole = open_ & (needs <= left).all(axis=1)
            # With one segment left, or nothing that fits whole, cut a piece to fill the gap.
            pick = int(np.where(whole if whole.any() and left[1] > 1 else open_, match, -1).argmax())
            piece = self.pool[pick]
            bare = max(0, piece.loss_from - piece.start)
            length = int(min(piece.tokens, left[0], bare + left[2]))
            if length == 0:  # only loss-bearing tokens remain, and the sequence may take no more
                open_[pick] = False
                continue
            loss = piece.loss(length)
            ids = piece.ids[4 * piece.start : 4 * (piece.start + length)]
            total = len(piece.ids) // 4
            self.placed.append((piece.doc_id, piece.start, length, ids, total, loss, self.next_id, offset))
            piece.start += length
            offset += length
            left -= (length, 1, loss)
            open_[pick] = False
        self.next_id += 1
        self.pool = [p for p in self.pool if p.tokens]

    def add(self, piece: Piece) -> None:
        self.pool.append(piece)
        if len(self.pool) >= POOL_EXAMPLES:
            self.drain(POOL_EXAMPLES // 2)

    def _length(self) -> int:
        """The length of a sequence that the waiting pieces fill: a whole one, or else a power of two."""
        size, segments = int(self.limits[0]), int(self.limits[1])
        tokens = sum(sorted((p.tokens for p in self.pool), reverse=True)[:segments])
        return size if tokens >= size else 1 << (tokens.bit_length() - 1)

    def drain(self, keep: int) -> None:
        """Fill whole sequences until at most ``keep`` pieces wait."""
        size = int(self.limits[0])
        while len(self.pool) > keep and self._length() == size:
            self._fill(size)
        while len(self.pool) > max(keep, POOL_EXAMPLES, self.limits[1]):  # too tiny to fill a whole sequence
            self._fill(self._length())

    def finish(self) -> None:
        """Place everything; what is left after whole sequences goes to lengths that are powers of two."""
        while self.pool:
            self._fill(self._length())


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    prompt: Column | None = None,
) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``max_tokens``.

    Names of special tokens in a text become those tokens. Every document ends with ``end_id``. ``prompt`` names text that precedes a
    document's own text and bears no loss, as in instruction data. Returns one row
    per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``loss_tokens``,
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0). Each token
    lies in exactly one piece. A null or empty text is one ``end_id``. Repeated rows are
    packed as often as they occur, a null ``doc_id`` is kept, and other columns are
    ignored. A task that runs again packs its rows the same way.
    """
    loss_limit = max_tokens if max_loss_tokens is None else max_loss_tokens
    if min(max_tokens, max_segments, loss_limit) < 1:
        raise ValueError("all limits must be at least 1")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.lit("") if prompt is None else prompt, F.lit("")).alias("prompt"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file)
        packer = Packer(max_tokens, max_segments, loss_limit, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.placed)) or [()] * len(names)
            packer.placed = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                ids, prompts, texts = (c.to_pylist() for c in whole.slice(at, 128).columns)
                for doc_id, before, text in zip(ids, prompts, texts):
                    head = encode(before).astype("<u4").tobytes() if before else b""
                    packer.add(Piece(doc_id, head + encode(text).astype("<u4").tobytes() + end, len(head) // 4))
                yield placed()
        packer.finish()
        yield placed()

    return rows.mapInArrow(run, PIECES)
