"""Language identification with segmentation-marginalised unigrams.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A word's probability in a language is the sum over all ways to cut
it into pieces, which the forward algorithm adds up position by position. Pieces
never cross words, so a text's score is the sum of its words' scores. The piece
probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WORD_START = "▁"
WORDS = regex.compile(r"\p{L}+")
HAS_LETTER = r"\p{L}"
UNDETERMINED = "und"
LONGEST_PIECE = 10
#: Longer runs of letters are scored in parts of this many letters.
PART = 20
#: Probability of a single character outside a language's learned pieces.
FLOOR = 1e-7
#: Words whose scores a Python worker keeps between texts.
CACHED_WORDS = 200_000
_ONE = np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_pieces(vocabulary: str) -> list[str]:
    """The lower-cased pieces of a SentencePiece file that consist of letters, word starts marked."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    letters = (p for p in pieces if 0 < len(p) <= LONGEST_PIECE and p.lstrip(WORD_START).isalpha())
    return sorted(letters)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each word behind a word-start mark, padded with 0, and the lengths."""
    marked = [WORD_START + w for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    width = int(lengths.max(initial=1))
    return np.array(marked, dtype=f"<U{width}").view(np.uint32).reshape(len(marked), width), lengths


class PieceTable:
    """Finds vocabulary pieces at any place of many words at once."""

    SLOTS = 22

    def __init__(self, pieces: list[str]):
        self.n = len(pieces)
        hashes = np.array([self._hash_one(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], order.astype(np.int32)
        slots = np.zeros(1 << self.SLOTS, bool)
        slots[hashes >> np.uint64(64 - self.SLOTS)] = True
        self.slots = slots

    @staticmethod
    def _hash_one(piece: str) -> int:
        h = 0
        for c in piece:
            h = ((h + ord(c) + 1) * int(_BASE)) & (2**64 - 1)
        return h

    def matches(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, piece ids) for every place where a piece fits."""
        width = codes.shape[1]
        for start in range(width):
            h = np.zeros(len(codes), np.uint64)
            for end in range(start + 1, min(width, start + LONGEST_PIECE) + 1):
                h = (h + codes[:, end - 1].astype(np.uint64) + _ONE) * _BASE
                rows = np.flatnonzero(self.slots[h >> np.uint64(64 - self.SLOTS)])
                at = np.searchsorted(self.hashes, h[rows])
                at[at == self.n] = 0
                hit = self.hashes[at] == h[rows]
                if hit.any():
                    yield start, end, rows[hit], self.ids[at[hit]]


def word_log_probabilities(words: list[str], table: PieceTable, probability: np.ndarray) -> np.ndarray:
    """log P(word) per language, summed over all segmentations; ``probability`` is pieces x languages."""
    if not words:
        return np.zeros((0, probability.shape[1]))
    codes, lengths = _codes(words)
    forward = np.zeros((codes.shape[1] + 1, len(words), probability.shape[1]))
    forward[0] = 1.0
    done = 0
    for start, end, rows, ids in table.matches(codes):
        while done < start:  # every path may also take a single unknown character
            forward[done + 1] += forward[done] * FLOOR
            done += 1
        forward[end, rows] += forward[start, rows] * probability[ids]
    while done < codes.shape[1]:
        forward[done + 1] += forward[done] * FLOOR
        done += 1
    return np.log(forward[lengths, np.arange(len(words))])


def fit_piece_probabilities(
    words: list[str], counts: np.ndarray, table: PieceTable, rounds: int
) -> np.ndarray:
    """One language's piece probabilities from its word counts, by forward-backward counting."""
    codes, lengths = _codes(words)
    width = codes.shape[1]
    found = list(table.matches(codes))
    p = np.full(table.n, 1.0 / table.n)
    inside = np.arange(width)[None, :] < lengths[:, None]
    for _ in range(rounds):
        forward = np.zeros((width + 1, len(words)))
        backward = np.zeros((width + 1, len(words)))
        forward[0] = 1.0
        backward[lengths, np.arange(len(words))] = 1.0
        by_start: dict[int, list] = {}
        for match in found:
            by_start.setdefault(match[0], []).append(match)
        for start in range(width):
            forward[start + 1] += forward[start] * FLOOR
            for _, end, rows, ids in by_start.get(start, ()):
                forward[end, rows] += forward[start, rows] * p[ids]
        for start in range(width - 1, -1, -1):
            backward[start] += np.where(inside[:, start], backward[start + 1] * FLOOR, 0.0)
            for _, end, rows, ids in by_start.get(start, ()):
                backward[start, rows] += backward[end, rows] * p[ids]
        total = backward[0]
        expected = np.zeros(table.n)
        for start, end, rows, ids in found:
            share = forward[start, rows] * p[ids] * backward[end, rows] / total[rows]
            expected += np.bincount(ids, share * counts[rows], table.n)
        p = (expected + 1e-3) / (expected.sum() + 1e-3 * table.n)
    return p


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probability: np.ndarray  # pieces x languages

    @cached_property
    def scorer(self) -> _Scorer:
        """One scorer for all tasks of a Python worker."""
        return _Scorer(self)


def text_words(text: str) -> list[str]:
    words = WORDS.findall(text.lower())
    if any(len(w) > PART for w in words):
        words = [w[i : i + PART] for w in words for i in range(0, len(w), PART)]
    return words


def fit_language_model(
    docs: DataFrame,
    labelled: Column,
    vocabulary: str,
    max_texts: int = 400,
    max_words: int = 30_000,
    rounds: int = 4,
) -> LanguageModel:
    """Learn from the ``labelled`` rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    The fit reads a bounded sample: the ``max_texts`` rows per language with the
    smallest hash of ``doc_id``, and of their words the ``max_words`` most frequent.
    Long runs of letters are read in parts, as they are when a text is scored.
    """
    known = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    chosen = [
        known.where(F.col("lang") == lang).select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
        for lang in languages
    ]
    table = PieceTable(pieces := letter_pieces(vocabulary))
    if not chosen:
        return LanguageModel((), tuple(pieces), np.zeros((len(pieces), 0)))
    sample = chosen[0]
    for more in chosen[1:]:
        sample = sample.union(more)
    texts = known.join(F.broadcast(sample.distinct()), ["doc_id", "lang"], "left_semi")
    words = (
        texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,%d})" % PART))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    columns = []
    for lang in languages:
        top = words.where(F.col("lang") == lang).orderBy(F.desc("count"), "word").limit(max_words).collect()
        counts = np.array([r["count"] for r in top], float)
        columns.append(
            fit_piece_probabilities([r["word"] for r in top], counts, table, rounds)
            if top
            else np.full(table.n, 1.0 / table.n)
        )
    return LanguageModel(tuple(languages), tuple(pieces), np.stack(columns, axis=1))


class _Scorer:
    """Scores texts in one Python worker, remembering the first words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = PieceTable(list(model.pieces))
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Summed log probabilities, texts x languages."""
        words = [text_words(t) for t in texts]
        new = sorted({w for ws in words for w in ws}.difference(self.known), key=len)
        before = len(self.scores)
        scores = self.scores
        if new:
            self.known.update(zip(new, range(before, before + len(new))))
            parts = [new[i : i + 4096] for i in range(0, len(new), 4096)]
            fresh = [word_log_probabilities(p, self.table, self.model.probability) for p in parts]
            scores = np.concatenate([self.scores, *fresh])
        index = self.known.__getitem__
        out = np.array([scores[list(map(index, ws))].sum(axis=0) for ws in words])
        if len(scores) <= CACHED_WORDS:
            self.scores = scores
        else:
            for word in new:
                del self.known[word]
        return out


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every text.

    Returns one row per input row with all columns of ``docs`` and ``lang_pred``
    and ``lang_score`` (the posterior probability of that language among the
    learned ones, all equally likely beforehand), which replace columns of these
    names. A text that is null, empty or has no letter gets ``und`` and score 0, and
    so does every text if no language was learned. Ties go to the first language
    in alphabetical order. Whole texts are scored, whatever their length.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer
        languages = shared.value.languages
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [t or "" for t in batch.column(place).to_pylist()]
                found, sure = [], []
                for text, row in zip(texts, score(texts)):
                    if not len(row) or not WORDS.search(text):
                        found.append(UNDETERMINED)
                        sure.append(0.0)
                        continue
                    best = int(row.argmax())
                    found.append(languages[best])
                    sure.append(float(1.0 / np.exp(row - row[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                    names=[*batch.schema.names, "lang_pred", "lang_score"],
                )

    schema = StructType(
        [*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    )
    return docs.mapInArrow(run, schema)
