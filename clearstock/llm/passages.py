"""Passages repeated across documents, found by relative Lempel-Ziv parsing.

A document is parsed greedily against all documents with a smaller id: each factor
is the longest run of words that continues one earlier occurrence. Factors of at
least ``window`` words are duplicate spans. A run can also begin inside one factor
and end in the next, so every window of words is looked up, those across factor
boundaries included.

The reference is an index of word windows, spread over the cluster by hash. To keep
it small, a first pass indexes only anchors: of the short word runs inside a window,
the one with the smallest hash. Equal windows have equal anchors, so only documents
and windows whose anchor occurs elsewhere can repeat anything, and only these enter
the second pass. Within a batch of documents repeats are resolved on the spot and one
row per anchor or window is sent on, so a passage that many documents share makes no
large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_WORDS = 5
#: Bytes of text that one step turns into hashes.
STEP_BYTES = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(m) for m in _MULTIPLIERS]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, from running sums."""
    up, down = _POWERS[which].upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * down[:-1], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * up[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    limits = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    found, at = [], 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP_BYTES, "right")))
        low, high = starts[at], ends[upto - 1]
        letters = data[low:high].astype(np.uint64) + np.uint64(1)
        found.append(_run_hashes(letters, starts[at:upto] - low, ends[at:upto] - low, 0))
        at = upto
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), counts


def _sequences(words: np.ndarray, n: int, which: int) -> np.ndarray:
    """Hash of every run of n consecutive words."""
    starts = np.arange(max(0, len(words) - n + 1))
    return _run_hashes(words, starts, starts + n, which)


def _windows(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """All word hashes, and of each window inside one text: its index there, its text, its place in it, its anchor."""
    words, counts = word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(max(0, len(words) - window + 1))
    if not len(at):
        return words, at, at, at, np.zeros(0, np.uint64)
    at = at[text_of[at] == text_of[at + window - 1]]
    size = min(ANCHOR_WORDS, window)
    lowest, span, need = _sequences(words, size, 1), 1, window - size + 1
    while span < need:
        step = min(span, need - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    text = text_of[at]
    return words, at, text, at - (np.cumsum(counts) - counts)[text], lowest[at]


def _slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with about STEP_BYTES of text, or one longer document."""
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(text).cast(pa.binary())]
        start, size = 0, 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= STEP_BYTES or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``doc_id`` and ``role``: 0 alone in its batch, 1 first of several documents, 2 later one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slices(batches, 1):
            ids = batch.column(0).to_numpy()
            _, _, text, _, anchor = _windows(texts, window)
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            doc, anchor = ids[text[new]], anchor[new]
            order = np.lexsort((doc, anchor))
            doc, anchor = doc[order], anchor[order]
            same = np.zeros(len(anchor), bool)
            same[1:] = anchor[1:] == anchor[:-1]
            again = same.copy()
            again[1:] &= doc[1:] == doc[:-1]
            doc, anchor, same = doc[~again], anchor[~again], same[~again]
            role = np.where(same, 2, 0).astype(np.int32)
            role[:-1][same[1:] & ~same[:-1]] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(role)], names=["anchor", "doc_id", "role"]
            )

    return docs.mapInArrow(run, "anchor long, doc_id long, role int")


RUNS = "at int, n int, source_doc long, source_at int"


def _candidates(docs: DataFrame, window: int) -> DataFrame:
    """Windows whose anchor is shared: resolved runs, and windows that other batches must decide.

    A resolved run has ``n`` windows from ``at`` on that continue ``source_doc`` from
    ``source_at``. A window still open has n = 0 and no source. Open windows keep the
    order of the text, in which neighbouring rows are alike and compress well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slices(batches, 2):
            ids, checks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            shared = np.unique(batch.column(3).flatten().to_numpy()).view(np.uint64)
            words, at, text, place, anchor = _windows(texts, window)
            keep = np.isin(anchor, shared)
            at, text, place = at[keep], text[keep], place[keep]
            h1, h2 = (_sequences(words, window, which)[at] for which in (1, 2))
            doc = ids[text]
            order = np.lexsort((place, text, doc, h2, h1))
            h1, h2, doc, text, place = (x[order] for x in (h1, h2, doc, text, place))
            head = np.ones(len(h1), bool)
            head[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            source = np.flatnonzero(head)[np.cumsum(head) - 1]
            known = doc > doc[source]
            # Neighbouring windows that continue the same earlier text form one run.
            t, p, source_doc, source_at = text[known], place[known], doc[source][known], place[source][known]
            order = np.lexsort((p, t))
            t, p, source_doc, source_at = (x[order] for x in (t, p, source_doc, source_at))
            begin = np.ones(len(t), bool)
            begin[1:] = (
                (t[1:] != t[:-1])
                | (p[1:] != p[:-1] + 1)
                | (source_doc[1:] != source_doc[:-1])
                | (source_at[1:] != source_at[:-1] + 1)
            )
            starts = np.flatnonzero(begin)
            lengths = np.diff(np.append(starts, len(t)))
            still_open = np.flatnonzero(~known)
            still_open = still_open[np.lexsort((place[still_open], text[still_open]))]
            zeros, none = np.zeros(len(starts), np.int64), np.zeros(len(still_open), np.int64)
            is_open = np.repeat([False, True], [len(starts), len(still_open)])
            texts_of = np.concatenate([t[starts], text[still_open]])
            columns = {
                "h1": (np.concatenate([zeros, h1[still_open].view(np.int64)]), pa.int64()),
                "h2": (np.concatenate([zeros, (h2[still_open] >> np.uint64(33)).view(np.int64)]), pa.int32()),
                "doc_id": (ids[texts_of], pa.int64()),
                "text_check": (checks[texts_of], pa.int32()),
                "at": (np.concatenate([p[starts], place[still_open]]), pa.int32()),
                "n": (np.concatenate([lengths, none]), pa.int32()),
            }
            sources = {
                "source_doc": (np.concatenate([source_doc[starts], none]), pa.int64()),
                "source_at": (np.concatenate([source_at[starts], none]), pa.int32()),
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array(values).cast(kind) for values, kind in columns.values()]
                + [pa.array(values, mask=is_open).cast(kind) for values, kind in sources.values()],
                names=[*columns, *sources],
            )

    return docs.mapInArrow(run, "h1 long, h2 int, doc_id long, text_check int, " + RUNS)


def parse_factors(runs: list[dict], window: int) -> list[dict]:
    """Greedy parse of one document into factors (``start``, ``n_words``, ``source_doc``, ``source_start``).

    ``runs`` has the windows found in earlier documents. From the left, each factor
    continues its source as far as it goes; the windows across its end start the next.
    """
    factors: list[dict] = []
    for run in sorted(runs, key=lambda r: (r["at"], -r["n"])):
        at, end = run["at"], run["at"] + run["n"] - 1 + window
        if factors:
            last = factors[-1]
            same_source = (
                run["source_doc"] == last["source_doc"]
                and run["source_at"] - at == last["source_start"] - last["start"]
            )
            if same_source and at <= last["start"] + last["n_words"] - window + 1:
                last["n_words"] = max(last["n_words"], end - last["start"])
                continue
        factors.append(
            {"start": at, "n_words": end - at, "source_doc": run["source_doc"], "source_start": run["source_at"]}
        )
    return factors


def _cut(docs: DataFrame, window: int) -> DataFrame:
    factor_type = pa.list_(
        pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slices(batches, 1):
            totals, removed, kept_texts, parsed = [], [], [], []
            for text, check, runs in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = text.split()  # bytes: only ASCII white space separates words
                last = len(words) - window + 1
                own = [r | {"n": min(r["n"], last - r["at"])} for r in runs or () if r["text_check"] == check]
                factors = parse_factors([r for r in own if r["n"] > 0], window)
                kept, at = [], 0
                for factor in factors:
                    kept += words[at : factor["start"]]
                    at = max(at, factor["start"] + factor["n_words"])
                kept += words[at:]
                totals.append(len(words))
                removed.append(len(words) - len(kept))
                kept_texts.append(b" ".join(kept))
                parsed.append(factors)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(totals, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept_texts, pa.binary()).cast(pa.string()),
                    pa.array(parsed, factor_type),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "factors"],
            )

    return docs.mapInArrow(
        run,
        "doc_id long, n_words long, n_removed long, kept_text string,"
        " factors array<struct<start:int,n_words:int,source_doc:long,source_start:int>>",
    )


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut the passages that an earlier document already has.

    A word goes if any run of ``window`` consecutive words around it also occurs in a
    document with a smaller ``doc_id``; occurrences are looked up in the input, not in
    what is left of it. Words are runs of anything but ASCII white space and compare
    exactly. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (remaining words, joined by one space) and ``factors`` (each factor's
    first word, its words, its source document and its first word there; factors may
    overlap). A null text counts as empty. Rows with equal ``doc_id`` never remove each
    other's words. A row without ``doc_id`` is kept whole and is no source. Texts of
    any length are parsed whole; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    # One exchange of the texts serves both joins; a key that is never null keeps the two alike.
    dealt = docs.select(
        F.coalesce("doc_id", F.lit(-1)).alias("dealt_by"), "doc_id", "text", F.hash("text").alias("text_check")
    ).repartition("dealt_by")

    # A copy of a whole earlier text is one factor and needs no search, unless its id has other texts too.
    prints = named.select("doc_id", F.xxhash64("text").alias("print"), F.hash("text").alias("text_check"))
    first = prints.groupBy("print", "text_check").agg(F.min("doc_id").alias("source_doc"), F.max("doc_id").alias("last"))
    copies = prints.join(first.where("source_doc < last"), ["print", "text_check"]).where("source_doc < doc_id")

    repeated = named.groupBy("doc_id").count().where("count > 1")
    settled = copies.select("doc_id").join(repeated, "doc_id", "left_anti")

    group = Window.partitionBy("anchor", "own")
    shared = (
        _anchors(named, window)
        .withColumn("own", F.when(F.col("role") == 2, F.col("doc_id")))
        .withColumn("batches", F.count(F.lit(1)).over(group))
        .where("role > 0 OR batches > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("anchors"))
        .join(settled, "doc_id", "left_anti")
        .withColumnRenamed("doc_id", "dealt_by")
    )
    searched = dealt.join(shared, "dealt_by").select("doc_id", "text_check", "text", "anchors")
    alike = Window.partitionBy("h1", "h2", "own").orderBy("doc_id", "at")
    runs = (
        _candidates(searched, window)
        .withColumn("own", F.when(F.col("n") > 0, F.xxhash64("doc_id", "at")))
        .withColumn("first_doc", F.first("doc_id").over(alike))
        .withColumn("first_at", F.first("at").over(alike))
        .where("n > 0 OR first_doc < doc_id")
        .select(
            "doc_id",
            "text_check",
            "at",
            F.greatest("n", F.lit(1)).alias("n"),
            F.coalesce("source_doc", "first_doc").alias("source_doc"),
            F.coalesce("source_at", "first_at").alias("source_at"),
        )
    )
    whole = copies.select(
        "doc_id", "text_check", F.lit(0).alias("at"), F.lit(2**31 - 1).alias("n"), "source_doc", F.lit(0).alias("source_at")
    )
    found = (
        runs.unionByName(whole)
        .groupBy(F.col("doc_id").alias("dealt_by"))
        .agg(F.collect_list(F.struct("text_check", "at", "n", "source_doc", "source_at")).alias("runs"))
    )
    return _cut(dealt.join(found, "dealt_by", "left").select("doc_id", "text", "text_check", "runs"), window)
