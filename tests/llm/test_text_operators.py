"""Text operators against brute force on small rows, odd ones included.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clearstock.llm import byte_bpe, language, mixing, packing, passages, personal_data, simhash, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, bits string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=20))
    texts += [f"{t[:80]} {shared} {t[80:200]}" for t in texts[:12]]
    texts += [texts[3], texts[3], texts[5] + " tail", None, "", "   ", "one", " ".join(words * 40), "é" * 30_000]
    texts += ["Mail ann@mail.example.com or +1 (212) 555-0100.\n10.0.0.256 10.0.0.25 card 4111 1111 1111 1111", "12 34"]
    texts += ["a b <|endoftext|> c", "x<|endoftext|>y  <|endoftext|>\n"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, t, "ab"[i % 2] if i % 7 else None, [None, "s1", "s2"][min(i % 5, 2)], None, "x", "x", "x")
        for i, t in enumerate(made_up_texts())
    ]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(5).cache()  # one row twice


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, nothing):
    texts = {i: WORD.findall(t or "") for i, t in enumerate(made_up_texts())}
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        assert found[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone), i
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        for f in found[i]["factors"]:  # every factor is a true copy of its source
            source = texts[f["source_doc"]][f["source_start"] : f["source_start"] + f["n_words"]]
            assert source == words[f["start"] : f["start"] + f["n_words"]]
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_every_text_of_a_repeated_id_is_searched(spark):
    rng = random.Random(9)
    a, b = (" ".join(str(rng.random()) for _ in range(40)) for _ in range(2))
    passage = " ".join(a.split()[:20])
    rows = [(1, a), (2, a), (2, f"{b} {passage}"), (3, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(tuple(r) for r in found) == [(1, 40, 0), (2, 40, 40), (2, 60, 20), (3, 40, 40)]


def expected_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard_rows", [4096, 3])
def test_near_copies_match_brute_force(docs, nothing, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)  # tiny shards force the tiling of hot ones
    prints = [expected_fingerprint(t) for t in made_up_texts()]
    component = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    for row in simhash.near_copies(docs).collect():
        assert row["bits"] % 2**64 == prints[row["doc_id"]]
        assert row["component_id"] == component[row["doc_id"]]
    assert simhash.near_copies(nothing).count() == 0


def test_one_document_of_each_group_stays(spark, nothing):
    rng = random.Random(8)
    a, b, c, d = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (2, b), (2, b), (3, a), (3, c), (3, c), (4, b), (None, c), (None, d), (None, d), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, bits string").repartition(3)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    # A text under a repeated id stays unless it is itself a copy.
    expected = [(1, a), (2, b), (3, c), (None, d), (5, None)]
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted(expected, key=str)
    same_print = spark.createDataFrame([(7, "A b c"), (7, "a b c"), (8, "a B c")], "doc_id long, text string")
    assert [r["doc_id"] for r in simhash.drop_near_copies(same_print).collect()] == [7]
    assert simhash.drop_near_copies(nothing).count() == 0


def test_bk_search_finds_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(centres[rng.integers(0, 40, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)))
    found = {(int(i), int(j)) for a, b in simhash.bk_links(values, values, 4) for i, j in zip(a, b)}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_personal_data_formats_and_masks(docs, nothing):
    found = personal_data.find_personal_data(docs).select("kind", "value").distinct().collect()
    assert {tuple(r) for r in found} == {
        ("email", "ann@mail.example.com"), ("phone", "+1 (212) 555-0100"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
    }
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    texts = made_up_texts()
    for i, text in enumerate(texts):
        if text is None or "@" not in text:
            assert masked[i]["text"] == text
        else:
            assert masked[i]["text"] == "Mail [email] or [phone].\n10.0.0.256 [ip] card [card]"
            assert masked[i]["n_chars"] == len(masked[i]["text"])
    assert personal_data.mask_personal_data(nothing).columns == nothing.columns
    assert personal_data.find_personal_data(nothing).count() == 0


def test_context_reveals_unseen_identifiers(spark):
    rows = [(i, f"call badge: user{i}@mail.example.org now") for i in range(40)]
    rows += [(100, "call badge: K123-456-789 now"), (101, "page 123456789 of many")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.where("NOT by_format").select("value", "kind").collect()] == [("K123-456-789", "email")]


def test_packing_is_an_exact_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_sequences(docs.dropDuplicates(["doc_id"]), path, 1, 256, max_segments=8).toPandas()
    encode = Tokenizer.from_file(path).encode
    for i, text in enumerate(made_up_texts()):
        pieces = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 1]
    by_sequence = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (by_sequence.length.cumsum() - rows.length == rows.offset).all()
    assert by_sequence.length.sum().max() <= 256 and by_sequence.size().max() <= 8
    assert packing.pack_sequences(nothing, path, 1).count() == 0


@pytest.mark.parametrize("name, special_names", [("byte_bpe_50k.json", True), ("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_token_ids_equal_those_of_the_library(name, special_names):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = not special_names
    rng = random.Random(4)
    odd = ["\n \u3000" * 300_000 + "x", "ab" * 50_000, "\r\n\x1c\x85 \xa0x", "I'm 1½ 😀\u200d🔥  e\u0301 \U000e0001", "don'T  "]
    words = ["".join(rng.choices("etaoin shr1é-'ß\n漢", k=30)) for _ in range(3000)]
    encode = byte_bpe.TokenIds(path, special_names)
    for text in [*filter(None, made_up_texts()), *odd, *words]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("tokens, segments", [(1, 64), (20, 64), (35, 64), (35, 8)])
def test_short_documents_need_no_padding(tokens, segments):
    packer = packing.Packer(2048, segments, 2048, 0)
    for i in range(500):
        packer.add(packing.Piece(i, bytes(4 * tokens), 0))
        assert len(packer.pool) <= packing.POOL_EXAMPLES
    packer.finish()
    lengths: dict[int, int] = {}
    for _, _, length, *_, sequence, _ in packer.placed:
        lengths[sequence] = lengths.get(sequence, 0) + length
    assert sum(lengths.values()) == 500 * tokens
    assert all(n & (n - 1) == 0 for n in lengths.values())
    if (tokens, segments) == (35, 64):  # 64 such documents fill a whole sequence
        assert list(lengths.values()).count(2048) == 500 * tokens // 2048


def test_packing_limits_loss_bearing_tokens(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_sequences(docs, path, 1, 256, max_loss_tokens=100, prompt=F.repeat(F.lit("say it "), F.lit(20)))
    assert rows.groupBy("sequence_id").agg(F.sum("loss_tokens").alias("n")).where("n > 100").count() == 0


def test_mix_meets_targets_and_reruns_agree(docs, nothing):
    mixed = mixing.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    again = mixing.mix_sources(docs.repartition(3)).toPandas().sort_values("doc_id", ignore_index=True)
    assert mixed.equals(again)
    sizes = [len(WORD.findall(t or "")) for t in made_up_texts()]
    assert all(size == sizes[i] for i, size in zip(mixed.doc_id, mixed["size"]))
    assert (mixed.taken <= 2 * mixed["size"]).all()
    per_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "max"})
    assert ((per_source.taken - per_source.target).abs() <= per_source["size"]).all()
    assert mixing.mix_sources(nothing).count() == 0


def test_language_learns_from_whole_runs_of_letters(spark):
    # Made-up languages without spaces, alike in the first letters of each run only.
    rows = [(i, "a" * 20 + letter * 40, lang) for lang, letter in (("x", "e"), ("y", "o")) for i in range(5)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(texts, F.lit(True), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r["lang_pred"] == r["lang"] for r in language.identify_language(texts, model).collect())


def test_language_and_toxicity_learn(spark, docs, nothing):
    rng = random.Random(5)
    tongue = {"x": ["kato", "mira", "solu"], "y": ["brent", "quick", "wharf"]}
    rows = [(i, " ".join(rng.choices(tongue["xy"[i % 2]], k=12)), "xy"[i % 2]) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit_language_model(labelled, F.col("doc_id") < 40, vocabulary)
    found = language.identify_language(labelled, model).where("doc_id >= 40")
    assert found.where("lang <> lang_pred").count() == 0
    odd = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    blank = [i for i, t in enumerate(made_up_texts()) if not re.search(r"[^\W\d_]", t or "")]
    assert blank and all((odd[i]["lang_pred"] == "und") == (i in blank) for i in odd)
    assert language.identify_language(nothing, model).count() == 0

    # "grub" alone and "folk" alone are harmless; together they are not.
    pairs = [(i, f"{rows[i][1]} {('grub', 'folk', 'grub folk', '')[i // 2 % 4]}", int(i // 2 % 4 == 2)) for i in range(80)]
    texts = spark.createDataFrame([(i, t) for i, t, _ in pairs * 1], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in pairs], "doc_id long, toxic int")
    machine = toxicity.learn_toxicity(texts, labels, F.lit(True))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(texts, machine).collect()}
    assert min(scores[i] for i, _, y in pairs if y) > max(scores[i] for i, _, y in pairs if not y)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, machine).collect())
    assert toxicity.score_toxicity(nothing, machine).count() == 0
