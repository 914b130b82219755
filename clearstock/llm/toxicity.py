"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its distinct terms, each hashed to one of a fixed number of
buckets. The machine adds a weight per term and, for every pair of terms, the
inner product of their factors, so a word that is harmless alone can count
beside another one. Pairs cost nothing extra: their sum follows from the sum of
the factors and the sum of their squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = regex.compile(r"\w+")
BUCKETS = 1 << 20
FACTORS = 4
#: A term is learned if enough sample texts have it and its label counts are no coincidence.
LEAST_TEXTS = 4
LEAST_SURPRISE = 16.0
COMMON_SHARE = 0.2
#: 0: labels weigh as they occur, 1: both labels weigh the same in total.
BALANCE = 0.5


def term_buckets(text: str | None) -> np.ndarray:
    """Buckets of the distinct lower-cased terms of a text."""
    terms = set(TERMS.findall(text.lower())) if text else ()
    return np.unique(np.array([zlib.crc32(t.encode()) % BUCKETS for t in terms], np.int64))


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # one per bucket
    factors: np.ndarray  # buckets x FACTORS

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each set of buckets, an empty set included."""
        return 1.0 / (1.0 + np.exp(-np.clip(self._margin(texts), -30, 30)))

    def _margin(self, texts: list[np.ndarray]) -> np.ndarray:
        sums = np.full(len(texts), self.bias)
        for i, ids in enumerate(texts):
            v = self.factors[ids].astype(np.float64)
            sums[i] += self.weights[ids].sum(dtype=np.float64) + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())
        return sums


def informative_buckets(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Buckets that go with one label (chi-squared test), and common ones that may matter in pairs.

    Rare words would only let the machine memorise its sample.
    """
    every = np.bincount(np.concatenate(texts), minlength=BUCKETS).astype(float)
    positive = np.bincount(
        np.concatenate([t for t, y in zip(texts, labels) if y]), minlength=BUCKETS
    ).astype(float)
    rate = labels.mean()
    expected = every * rate
    spread = np.maximum(expected * (1 - rate) * (1 - every / len(texts)), 1e-9)
    surprise = np.where(every >= LEAST_TEXTS, (positive - expected) ** 2 / spread, 0.0)
    return np.flatnonzero((surprise >= LEAST_SURPRISE) | (every >= COMMON_SHARE * len(texts)))


def fit_machine(
    texts: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = 12,
    rate: float = 0.3,
    decay: float = 1e-4,
    batch: int = 64,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss; terms outside the sample keep weight 0."""
    weights = np.zeros(BUCKETS, np.float32)
    factors = np.zeros((BUCKETS, FACTORS), np.float32)
    positive = float(labels.mean()) if len(labels) else 0.0
    if not 0 < positive < 1:
        return FactorizationMachine(6.0 if positive else -6.0, weights, factors)
    # The rarer label weighs more, though not so much that a text without evidence gets it.
    importance = np.where(labels > 0, ((1 - positive) / positive) ** BALANCE, 1.0)
    bias = float(np.log(positive / (1 - positive)) * (1 - BALANCE))
    used = informative_buckets(texts, labels)
    texts = [np.searchsorted(used, t[np.isin(t, used, assume_unique=True)]) for t in texts]
    lengths = np.array([len(t) for t in texts])
    flat = np.concatenate(texts)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    rng = np.random.default_rng(seed)
    w, v = np.zeros(len(used)), rng.normal(0, 0.01, (len(used), FACTORS))
    gw, gv, gb = np.full(len(used), 1e-6), np.full(v.shape, 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            ids = np.concatenate([flat[starts[r] : starts[r + 1]] for r in rows])
            row = np.repeat(np.arange(len(rows)), lengths[rows])
            vi = v[ids]
            total = np.stack([np.bincount(row, vi[:, f], len(rows)) for f in range(FACTORS)], 1)
            squares = np.bincount(row, (vi**2).sum(1), len(rows))
            margin = bias + np.bincount(row, w[ids], len(rows)) + 0.5 * ((total**2).sum(1) - squares)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]
            error *= importance[rows]
            touched, place = np.unique(ids, return_inverse=True)
            slope = np.bincount(place, error[row], len(touched)) / len(rows) + decay * w[touched]
            pair = error[row, None] * (total[row] - vi)
            bend = np.stack([np.bincount(place, pair[:, f], len(touched)) for f in range(FACTORS)], 1)
            bend = bend / len(rows) + decay * v[touched]
            gw[touched] += slope**2
            gv[touched] += bend**2
            gb += error.mean() ** 2
            w[touched] -= rate * slope / np.sqrt(gw[touched])
            v[touched] -= 0.1 * rate * bend / np.sqrt(gv[touched])
            bias -= rate * error.mean() / np.sqrt(gb)
    weights[used], factors[used] = w, v
    return FactorizationMachine(bias, weights, factors)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, allowed: Column, max_rows: int = 6000
) -> FactorizationMachine:
    """Learn ``labels.toxic`` (0 or 1) from the texts of the ``allowed`` rows.

    The fit reads a bounded sample: per label the ``max_rows`` rows with the smallest
    hash of ``doc_id``. Rows whose label or text is null are not used.
    """
    known = labels.where(allowed & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    picks = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for y in (0, 1)]
    sample = picks[0].union(picks[1]).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_buckets(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["toxic", "terms"]
            )

    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    rows = texts.orderBy("doc_id").select(F.col("toxic").cast("int"), "text")
    found = rows.mapInArrow(run, "toxic int, terms array<long>").toArrow()
    terms = [np.array(t, np.int64) for t in found.column("terms").to_pylist()]
    return fit_machine(terms, found.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """Toxicity of every whole text.

    Returns one row per input row: ``doc_id`` and ``score`` (0 to 1, higher: more
    likely toxic). A null or empty text has no terms and gets the score of the
    bias alone. Repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([term_buckets(t.as_py()) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, score double")
