"""The alignment of two tokenizers against decoding every token of whole texts. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clearstock.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    letters = "aabbeé漢🎉<0x>'s,.1 \t\n"
    texts: list[str | None] = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(150)]
    texts += ["two  words ", " ", "\t", "\nx", "<|endoftext|> <s>", "a\r\nb;\r", "one\xa0two", " wide", "the cat", "the dog the"]
    return [*texts, "the " * 3000 + "é" * 4000, None, "", "a▁b"]  # the last one's mark reads as a space


def expected_rows(texts):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = alignment.byte_letters()
    cut, counts = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_ids = b.encode(text or "")
        raw = [(re.fullmatch("<0x(..)>", p), p) for p in map(b.id_to_piece, b_ids)]
        b_bytes = [bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for m, p in raw]
        spaced = (" " + text).encode() if text else None
        if spaced is None or b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
            cut.append(None)
            continue
        owner_a = [i for i, p in enumerate(a_bytes) for _ in p]  # the token of each byte
        owner_b = [i for i, p in enumerate(b_bytes) for _ in p]
        links = [(a_ids[i], b_ids[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        a_ends, at = {}, 0
        for i, p in enumerate(a_bytes):
            at += len(p)
            a_ends[at] = i + 1
        groups, at, a_from, b_from = [], 0, 0, 0
        for j, p in enumerate(b_bytes):
            at += len(p)
            if at in a_ends:
                side_a, side_b = a_ids[a_from : a_ends[at]], b_ids[b_from : j + 1]
                groups.append(",".join(map(str, side_a)) + "|" + ",".join(map(str, side_b)))
                a_from, b_from = a_ends[at], j + 1
        cut.append((len(a_ids), len(b_ids), groups, links))
        counts.update(set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    for c in cut:
        if c is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = c
        n_best = sum(counts[p] == best[p[0]] for p in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        yield (n_a, n_b, len(groups), len(links), n_best, sum(counts[p] for p in links), digest)


@pytest.mark.parametrize("held", [10**6, 10])
def test_alignment_matches_decoded_tokens(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held)  # ten pairs are too many to hold, so counts are joined
    texts = made_up_texts()
    expected = list(expected_rows(texts))
    assert sum(row[0] == 0 for row in expected) < 10
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, pairs string, row_id int").repartition(4)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *FILES).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_odd_rows_and_bounded_memory(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "the cat"), (1, "the cat"), (None, "the cat")], "doc_id long, text string")
    found = alignment.align_tokenizers(docs, *FILES).collect()
    assert len(found) == 3 and {r["count_sum"] for r in found} == {6}
    assert alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0
    monkeypatch.setattr(alignment, "KNOWN_UNITS", 50)
    align = alignment.Aligner(*FILES)
    for i in range(0, 1000, 10):
        align([f"word{k} the" for k in range(i, i + 10)])
        assert len(align.recent) + len(align.older) <= 2 * 61


def test_rows_reach_python_in_small_batches(spark):
    """Rows with all their pairs are large, so a usual batch of them would fill an executor's memory."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    chosen = spark.conf.get(alignment.BATCH_ROWS_KEY)
    with alignment.small_batches(spark):
        found = spark.range(0, 2000, 1, 1).mapInArrow(sizes, "n long").collect()
    assert max(r["n"] for r in found) <= alignment.BATCH_ROWS
    assert spark.conf.get(alignment.BATCH_ROWS_KEY) == chosen
    # No row is left to go through Python later, when the setting is gone.
    docs = spark.createDataFrame([(1, "made up")], "doc_id long, text string")
    plan = alignment.align_tokenizers(docs, *FILES)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan
