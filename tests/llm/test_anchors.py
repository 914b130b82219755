"""Closed syncmers against a plain search over all word runs. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from clearstock.llm import anchors, queries


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 5))) for _ in range(60)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 4, 5, 6, 30, 200, 3000)]
    return [*texts, texts[6], "\n\t one  two three \x0bfour five six ", "a " * 50, "x" * 5000, "", "  ", None]


def run_hashes(spark, texts, n):
    """Spark's hash of every run of n words."""
    runs = {tuple(w[i : i + n]) for w in texts for i in range(len(w) - n + 1)}
    rows = spark.createDataFrame([(list(r),) for r in runs], "words array<string>")
    hashed = rows.select("words", F.hash(*[F.get("words", F.lit(k)) for k in range(n)]))
    return {tuple(r[0]): r[1] for r in hashed.collect()}


def test_anchors_match_a_plain_search(spark):
    texts = made_up_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for n, inner in ((5, 2), (3, 1), (4, 3)):
        whole, part = run_hashes(spark, words, n), run_hashes(spark, words, inner)
        docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
        found = dict(docs.select("i", anchors.anchors(F.col("text"), n, inner)).collect())
        for i, w in enumerate(words):
            expected = []
            for at in range(len(w) - n + 1):
                inside = [part[tuple(w[k : k + inner])] for k in range(at, at + n - inner + 1)]
                if min(inside) in (inside[0], inside[-1]):
                    expected.append(whole[tuple(w[at : at + n])])
            if len(w) >= n:
                assert found[i] == list(dict.fromkeys(expected)), (n, i)
            else:
                assert len(found[i]) == bool(w)


def test_likeness_follows_what_texts_share(spark):
    texts = made_up_texts()
    long, other = texts[7], " ".join(reversed(texts[7].split()))
    half = long[: len(long) // 2]
    rows = [(1, long, long, "moved " + long), (2, long, half + other[: len(half)], other), (3, None, "", "a b c d e f")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, edited string, fingerprint string")
    found = sorted(queries.edited_fingerprints(docs, "edited", "fingerprint").collect())
    assert [r["doc_id"] for r in found] == [1, 1, 2, 3]
    same, _, halved, empty = found
    assert same["near_edited"] == 1 and same["near_next"] > 0.99 and same["fingerprint"] == same["edited_fingerprint"]
    assert 0.4 < halved["near_edited"] < 0.6 and halved["near_next"] < 0.05
    assert (empty["n_chars"], empty["fingerprint"], empty["near_edited"], empty["near_next"]) == (0, "", 1, 0)
    assert queries.edited_fingerprints(docs.limit(0), "edited", "fingerprint").count() == 0
