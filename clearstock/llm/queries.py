"""Ready-to-run jobs over a folder of tables: ``(spark, tables_dir)`` to a DataFrame.

Each job applies one operation of this package, with production parameters, to its
whole table and reduces the result to keys, numbers and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearstock.llm import (
    alignment,
    anchors,
    html_text,
    language,
    manifest,
    mixing,
    nearest,
    packing,
    passages,
    personal_data,
    simhash,
    toxicity,
    vector_links,
)

END_OF_TEXT = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    machine = toxicity.learn_toxicity(docs, labels, ~held_out)
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    found = html_text.extract_main_text(pages, html_text.learn_extraction(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-identical embeddings with the same label."""
    return vector_links.near_vectors(_table(spark, tables_dir, "embeddings"), "label", 0.98)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that remain of every document once passages of earlier documents are cut."""
    return passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def fit_documents_language(docs: DataFrame) -> language.LanguageModel:
    """A model from the labelled documents outside the held-out quarter."""
    return language.fit_language_model(
        docs, fold(F.col("doc_id"), 4) != 2, tokenizer_path("piece_bpe_32k.model")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_language(docs.select("doc_id", "text"), fit_documents_language(docs))
    return found.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long"), nearest.whole_units(F.col("embedding"), 256).alias("units")
    )
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0, 5)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data spans of every document, with counts and a digest of those found by format."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kinds = F.array(*[F.lit(k) for k in personal_data.FORMATS])
    span = F.struct("start", F.array_position(kinds, F.col("kind")).alias("place"), "end", "kind", "by_format")
    spans = (
        personal_data.find_personal_data(docs)
        .groupBy(F.col("doc_key").alias("found_key"))
        .agg(F.array_sort(F.collect_list(span)).alias("found"))
    )

    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("by_format", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_format = F.filter("found", lambda x: x["by_format"])
    counts = [count(kind) for kind in personal_data.FORMATS]
    return (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"))
        .join(spans, F.col("doc_key") == F.col("found_key"), "left")
        .withColumn("found", F.coalesce("found", F.array().cast(spans.schema["found"].dataType)))
        .withColumn("by_format", by_format)
        .select(
            "doc_id",
            *counts,
            F.sha2(written(F.col("by_format")), 256).alias("base_sha256"),
            written(F.col("found")).alias("spans"),
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of at most 2048 tokens."""
    pieces = packing.pack_sequences(
        _table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT, 2048
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"), 4, 4).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, by source weights 3, 1 and 2 in turn."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), (3, 1, 2), 1.5, 2.0).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how well their ids correspond."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"), *files)


def document_proofs(docs: DataFrame, claimed_n_chars: str) -> DataFrame:
    """Merkle root of all documents, and whether each document folds to it as it is claimed to be.

    ``claimed_n_chars`` names the column with the length that is claimed for a document; its
    other values are taken as they are.
    """

    def digest(n_chars: str) -> Column:
        return manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", n_chars, "text")])

    changed = ~F.col(claimed_n_chars).eqNullSafe(F.col("n_chars"))
    leaves = docs.select(
        "doc_id", "lang", digest("n_chars").alias("leaf"), F.when(changed, digest(claimed_n_chars)).alias("claimed")
    )
    proved = manifest.prove_rows(leaves, F.col("leaf"), "lang", ["doc_id"])
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded_root(F.coalesce("claimed", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def edited_fingerprints(docs: DataFrame, edited: str, following: str) -> DataFrame:
    """Fingerprint of every document beside those of an edited text and of another document's text."""
    found = anchors.compare_fingerprints(docs, "text", {edited: "near_edited", following: "near_next"})
    return found.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.col(edited).cast("binary"), 256).alias("edited_sha256"),
        anchors.written(F.col("fingerprint")).alias("fingerprint"),
        anchors.written(F.col(f"{edited}_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
