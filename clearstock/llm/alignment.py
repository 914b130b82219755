"""Alignment of two tokenizers over the same texts.

Both tokenizers report which part of a text each token covers: in characters for the
one, in bytes for the other. These spans are the coarse cuts. Where several tokens lie in
one character, as with byte fallback, the spans do not say which bytes belong to which
token; there the tokens' decoded bytes refine the cuts.

No token of either vocabulary reaches over the end of a word, so texts are aligned word
by word, and a Python worker remembers the words it meets most. In words of ASCII letters
each token is as long as its entry in the vocabulary, so no spans are asked for.
"""

from __future__ import annotations

import gc
import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearstock.llm.byte_bpe import TokenIds, byte_letters
from clearstock.llm.links import frozen
from clearstock.sources.paths import fresh_dir

#: White space and the word behind it.
UNITS = re.compile(r"[ \t\n\f\v]*[^ \t\n\f\v]+|[ \t\n\f\v]+")
#: Other white space, at which the tokenizers may cut differently; such texts are one unit.
OTHER_SPACE = re.compile(r"[^\S \t\n\f\v]")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SPACE_MARK = "▁"
#: Limits of what a worker remembers between texts: words in each of two halves, and their longest length.
KNOWN_UNITS = 70_000
LONGEST_KNOWN = 40
#: Rows that go to Python at once. Spark's usual 10,000 rows would have millions of pairs.
BATCH_ROWS = 512
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Pairs whose counts every task may hold, at 17 bytes each.
HELD_PAIRS = 3_000_000
#: A unit's tokens by either tokenizer, its groups as text, and its overlapping pairs as 64-bit
#: integers. A unit whose bytes a tokenizer does not keep is an empty tuple.
Unit = tuple[int, int, str, bytes] | tuple[()]


class Tokens:
    """The tokens of many units in a row: ids, the bytes at which they end, and tokens per unit."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        self.ids, self.counts = ids, counts
        self.decoded_ends = np.cumsum(lengths[ids])
        self.changed: set[int] = set()  # units whose bytes the tokenizer does not keep

    def compare(self, entries: list[bytes], units: list[bytes]) -> None:
        decoded = [entries[i] for i in self.ids.tolist()]
        if b"".join(decoded) != b"".join(units):
            at = np.cumsum(self.counts) - self.counts
            self.changed = {
                k for k, (a, n, unit) in enumerate(zip(at, self.counts, units)) if b"".join(decoded[a : a + n]) != unit
            }


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many there are of each list."""
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum())), counts


class Aligner:
    """Aligns texts as a byte-level BPE file (a) and a SentencePiece file (b) cut them."""

    def __init__(self, a_file: str, b_file: str):
        self.a_ids = TokenIds(a_file, special_names=False)
        self.a = self.a_ids.tokenizer
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        letters = byte_letters()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters.get(c, 0x3F) for c in entry) for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        raw = [BYTE_PIECE.fullmatch(p) for p in pieces]
        self.is_raw_byte = np.array([m is not None for m in raw])
        self.b_bytes = [bytes([int(m[1], 16)]) if m else p.replace(SPACE_MARK, " ").encode() for m, p in zip(raw, pieces)]
        self.space = self.b.piece_to_id(SPACE_MARK)
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in xs]) for xs in (self.a_bytes, self.b_bytes))
        # Each id as text, before another id of its side and before what follows its side.
        sides = [(len(entries), ","), (len(entries), "|"), (len(pieces), ","), (len(pieces), ";")]
        self.written = np.array([f"{i}{mark}" for n, mark in sides for i in range(n)], object)
        self.recent: dict[str, Unit] = {}
        self.older: dict[str, Unit] = {}
        self.changed: set[str] = set()

    def _a_tokens(self, units: list[str], data: list[bytes]) -> tuple[Tokens, np.ndarray]:
        """Tokens of a and where they end. Spans count characters."""
        if units[0].isascii():  # whole characters only: a token's span is as long as its entry
            # White space at the end of a unit would join that of the next one.
            closed = sum(not u[-1].isspace() for u in units)
            parts = filter(None, ["".join(units[:closed]), *units[closed:]])
            ids = np.concatenate([self.a_ids(part) for part in parts]).astype(np.int64)
            unit_ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
            upto = np.searchsorted(np.cumsum(self.a_lengths[ids]), unit_ends, "right")
            tokens = Tokens(ids, np.diff(upto, prepend=0), self.a_lengths)
            return tokens, tokens.decoded_ends
        found = self.a.encode_batch(units, add_special_tokens=False)
        tokens = Tokens(*flat([e.ids for e in found]), self.a_lengths)
        spans = np.array([span for e in found for span in e.offsets], np.int64).reshape(-1, 2)
        letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        widths = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        upto = np.concatenate([[0], np.cumsum(widths)])
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        starts, ends = (spans + np.repeat(np.cumsum(lengths) - lengths, tokens.counts)[:, None]).T
        # Where the next token starts inside this one's last character, only their bytes tell the cut.
        inside = np.append(starts[1:] < ends[:-1], False)
        return tokens, np.where(inside, tokens.decoded_ends, upto[ends])

    def _b_tokens(self, units: list[str], data: list[bytes]) -> tuple[Tokens, np.ndarray]:
        """As for a. Spans count bytes, and this tokenizer itself puts a space before every text."""
        bare = [u[1:] if u[0] == " " else u for u in units]
        if units[0].isascii():
            ids = [i or [self.space] for i in self.b.encode(bare, num_threads=1)]
            ids = [i if u[0] == " " or i[0] != self.space else i[1:] for u, i in zip(units, ids)]
            tokens = Tokens(*flat(ids), self.b_lengths)
            tokens.compare(self.b_bytes, data)
            return tokens, tokens.decoded_ends
        ids, ends, at = [], [], 0
        found = self.b.encode(bare, return_type="proto", num_threads=1)
        for unit, size, proto in zip(units, map(len, data), found):
            spaced = unit[0] == " "
            pieces = [(p.id, p.end) for p in proto.pieces] or [(self.space, 0)]
            if not spaced and pieces[0][0] == self.space:
                del pieces[0]
            ids.append([i for i, _ in pieces])
            ends += [at + spaced + end for _, end in pieces]
            at += size
        tokens = Tokens(*flat(ids), self.b_lengths)
        tokens.compare(self.b_bytes, data)
        # The bytes of one character all report the end of the character.
        return tokens, np.where(self.is_raw_byte[tokens.ids], tokens.decoded_ends, ends)

    def _align(self, units: list[str]) -> list[Unit]:
        """Align units that are all ASCII, or all not; those that end in white space come last."""
        if not units:
            return []
        data = [u.encode() for u in units]
        (a, a_ends), (b, b_ends) = self._a_tokens(units, data), self._b_tokens(units, data)
        if changed := b.changed:  # a keeps all bytes
            kept = iter(self._align([u for k, u in enumerate(units) if k not in changed]))
            return [() if k in changed else next(kept) for k in range(len(units))]
        unit_ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
        ends = np.zeros((2, unit_ends[-1] + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        # Between two neighbouring cuts lies one token of each side: one pair.
        cuts = np.flatnonzero(ends.any(axis=0))
        in_a, in_b = ends[:, cuts]
        pairs = a.ids[np.cumsum(in_a) - in_a] << 32 | b.ids[np.cumsum(in_b) - in_b]
        # The text of a group: the ids of a that end in it, then those of b.
        both = in_a & in_b
        group = 2 * (np.cumsum(both) - both)
        n_a, n_b = len(self.a_lengths), len(self.b_lengths)
        entries = np.concatenate([a.ids + n_a * both[in_a], 2 * n_a + b.ids + n_b * both[in_b]])
        order = np.argsort(np.concatenate([group[in_a], group[in_b] + 1]), kind="stable")
        ordered = self.written[entries[order]].tolist()
        pair_to = np.searchsorted(cuts, unit_ends, "right").tolist()
        text_to = np.cumsum(a.counts + b.counts).tolist()
        raw = pairs.tobytes()
        return [
            (tokens_a, tokens_b, "".join(ordered[t0:t1]), raw[8 * p0 : 8 * p1])
            for tokens_a, tokens_b, t0, t1, p0, p1 in zip(
                a.counts.tolist(), b.counts.tolist(), [0, *text_to], text_to, [0, *pair_to], pair_to
            )
        ]

    def __call__(self, texts: list[str | None]) -> list[list[Unit]]:
        """The units of each text in order; none for an empty text and one whose bytes are not kept."""
        cut = [
            [] if not t else [" " + t] if OTHER_SPACE.search(t) else UNITS.findall(" " + t)
            for t in texts
        ]
        known, new = self.recent, []
        for unit in set().union(*cut).difference(known):
            if unit in self.older:
                known[unit] = self.older[unit]
            else:
                new.append(unit)
        new.sort(key=lambda u: u[-1].isspace())
        for part in ([u for u in new if u.isascii()], [u for u in new if not u.isascii()]):
            known.update(zip(part, self._align(part)))
        self.changed.update(u for u in new if not known[u])
        found = [[] if self.changed and not self.changed.isdisjoint(us) else [known[u] for u in us] for us in cut]
        for unit in new:
            if len(unit) > LONGEST_KNOWN:
                del known[unit]
        if len(known) > KNOWN_UNITS:  # words not met since the last change are forgotten
            self.recent, self.older = {}, known
            self.changed.intersection_update(known)
        return found


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(a_file, b_file)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand Python few rows at once; the session's own setting returns afterwards."""
    chosen = spark.conf.get(BATCH_ROWS_KEY, None)
    spark.conf.set(BATCH_ROWS_KEY, str(BATCH_ROWS))
    try:
        yield
    finally:
        if chosen is None:
            spark.conf.unset(BATCH_ROWS_KEY)
        else:
            spark.conf.set(BATCH_ROWS_KEY, chosen)


ALIGNED = "doc_id long, row_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>"


def _aligned(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Every document's alignment, with all its linked pairs of ids (a's in the upper 32 bits)."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_file, b_file)
        row_id = TaskContext.get().partitionId() << 40
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                rows, pairs = [], []
                for units in align(batch.column(1).to_pylist()):
                    n_a, n_b, groups, links = zip(*units) if units else ((), (), (), ())
                    written = "".join(groups)[:-1]
                    digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
                    pairs.append(np.frombuffer(b"".join(links), np.int64))
                    rows.append((row_id, sum(n_a), sum(n_b), written.count("|"), len(pairs[-1]), digest))
                    row_id += 1
                offsets = np.cumsum([0, *map(len, pairs)])
                columns = [pa.array(c) for c in zip(*rows)]
                linked = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(pairs)))
                names = ["doc_id", "row_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, linked], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # nothing here refers to itself, and collections would only walk through all known words
        try:
            yield from aligned(batches)
        finally:
            gc.enable()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _with_held_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Sums over each document's links, with the counts of all pairs in every task."""
    table = counts.toPandas().sort_values("pair")
    held = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["n_docs"].to_numpy(), table["best"].to_numpy())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # its words are not needed any more
        pair, n_docs, best = held.value
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                links = batch.column("pairs")
                at = np.searchsorted(pair, links.flatten().to_numpy())
                bounds = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
                sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, n_docs)]
                columns = [pa.array(s[bounds[1:]] - s[bounds[:-1]]) for s in sums]
                kept = batch.select([n for n in batch.schema.names if n != "pairs"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *columns], names=[*kept.schema.names, "n_best", "count_sum"]
                )

    return aligned.mapInArrow(run, ALIGNED.replace("pairs array<long>", "n_best long, count_sum long"))


def _with_joined_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The same sums by a join, for more pairs than a task may hold."""
    sums = (
        aligned.select("row_id", F.explode("pairs").alias("pair"))
        .join(counts, "pair")
        .groupBy("row_id")
        .agg(F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("n_docs").alias("count_sum"))
    )
    return aligned.drop("pairs").join(sums, "row_id", "left").fillna(0, ["n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text.

    Tokens are linked where their bytes overlap; places where both tokenizers end a token cut
    them into groups. ``a_file`` is a byte-level BPE file, ``b_file`` a SentencePiece model that
    puts a space before each text, which a reads as well. The names of special tokens are plain
    text. Returns one row per input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links to the partner that the a token has in most documents,
    ties included), ``count_sum`` (for each link, the documents that have its pair of ids
    linked) and ``groups_sha256`` (groups as ``a1,a2|b1;a3|b2``).

    Null and empty texts have no tokens, nor have texts whose bytes a tokenizer changes: zeros
    and an empty digest. Repeated rows count as documents of their own. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    place = fresh_dir(spark, "aligned")
    with small_batches(spark):
        _aligned(docs, a_file, b_file).write.parquet(place)
    aligned = spark.read.schema(ALIGNED).parquet(place)
    counted = aligned.select(F.explode(F.array_distinct("pairs")).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    a_id = F.shiftright("pair", 32)
    most = counted.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))
    counts = frozen(
        counted.withColumn("a_id", a_id).join(most, "a_id").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    )
    summed = _with_held_counts if counts.count() <= HELD_PAIRS else _with_joined_counts
    sums = summed(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
    place = fresh_dir(spark, "aligned")
    with small_batches(spark):
        sums.write.parquet(place)
    return spark.read.schema(sums.schema).parquet(place)
