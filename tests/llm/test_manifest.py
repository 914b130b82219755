"""The dataset manifest against a plain Merkle tree over the same rows. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clearstock.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, first long"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str | None, bool]]:
    found = []
    for level in levels[:-1]:
        beside = at ^ 1
        found.append((level[beside] if beside < len(level) else None, beside < at))
        at >>= 1
    return found


def made_up_rows() -> list[tuple]:
    sizes = {None: 1, "": 2, "é": 37, "b": 9, "ba": 16, "Z": 33}
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            text = [f"text {i} ñ", None, ""][min(i % 9, 2) if i % 9 < 3 else 0]
            rows.append((i * 7 - 40, text, lang, None if i % 4 == 0 else "s", None if i % 5 == 0 else i, "x", 3))
    return rows


@pytest.mark.parametrize("band", [1, 3, 10])
def test_proofs_match_a_plain_tree(spark, monkeypatch, band):
    monkeypatch.setattr(manifest, "BAND", band)  # narrow bands send small trees through several of them
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    claims = docs.withColumn("first", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))

    def digest(r, more=0):
        n_chars = None if r[4] is None else r[4] + more
        return sha(*[written(v) for v in (r[0], r[3], r[2], n_chars, r[1])])

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {lang: sorted(r for r in rows if r[2] == lang) if lang is not None else [r for r in rows if r[2] is None] for lang in langs}
    trees = {lang: tree([digest(r) for r in members[lang]]) for lang in langs}
    crown = tree([trees[lang][-1][0] for lang in langs])
    found = {r["doc_id"]: r for r in queries.document_proofs(claims, "first").collect()}
    assert len(found) == len(rows)
    for place, lang in enumerate(langs):
        for i, r in enumerate(members[lang]):
            path = siblings(trees[lang], i) + siblings(crown, place)
            folded = digest(r, int(r[0] % 3 == 0))
            for sibling, on_left in path:
                folded = sha(*([folded] if sibling is None else [sibling, folded] if on_left else [folded, sibling]))
            root = crown[-1][0]
            assert tuple(found[r[0]]) == (
                r[0], digest(r), trees[lang][-1][0], root, sha(*[s for s, _ in path if s]), folded, folded == root
            )
    assert {r["verified"] for r in found.values()} == {True, False}


def test_odd_tables(spark):
    rows = [(None, "a", None), (None, "a", None), (4, "b", None), (4, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, path string, lang string")
    proved = manifest.prove_rows(docs, manifest.row_digest(F.col("doc_id")), "lang", ["doc_id"])
    assert proved.columns == ["doc_id", "lang", "leaf", "subroot", "root", "path"]
    assert proved.where(manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4
    one = docs.limit(1)
    alone = manifest.prove_rows(one, manifest.row_digest(F.col("doc_id")), "lang", ["doc_id"]).first()
    assert alone["root"] == alone["subroot"] == alone["leaf"] == sha("-") and alone["path"] == []
    assert manifest.prove_rows(docs.limit(0), F.lit("x"), "lang", ["doc_id"]).count() == 0
