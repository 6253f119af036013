"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.class_ngrams import fit_class_model, score_texts
from basketry.llm.exact_copies import mark_exact_copies
from basketry.llm.licences import fit_licence_model, scan_licences
from basketry.llm.near_vectors import near_vectors
from basketry.llm.packing import pack_documents
from basketry.llm.private_data import PATTERNS, find_private_data, span_text
from basketry.llm.quality import fit_quality_model
from basketry.llm.ranked_search import search_documents
from basketry.llm.repeated_spans import cut_repeated_spans
from basketry.llm.simhash import fingerprint_hex, near_copies
from basketry.llm.word_bpe import decode_ids, encode_texts
from basketry.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def word_tokenizer_path() -> str:
    """The tokenizer file of the corpus jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = near_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", fingerprint_hex("print").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and from the record of its source and language there."""
    docs = _table(spark, folder, "documents")
    model = fit_quality_model(docs, _table(spark, folder, "labels"))
    return model.judge(docs).select("doc_id", "document_score", "site_score", "quality", "kept")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return mark_exact_copies(docs).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences of at most 2048 ids, each with a checksum."""
    pieces = pack_documents(_table(spark, folder, "documents"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = word_tokenizer_path()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, path).drop("text"), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under class n-grams and under single-word counts.

    Six documents in seven, by a checksum of their identifier, are learned from; the others are
    held out.
    """
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = _table(spark, folder, "documents").select("doc_id", "text", (checksum % 7 == 2).alias("held_out"))
    model = fit_class_model(docs.where(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id", (checksum % 7 == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and licence family."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs, fit_licence_model(spark, docs))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return near_vectors(_table(spark, folder, "embeddings"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities' places, and all spans."""
    found = find_private_data(_table(spark, folder, "documents").select("doc_id", "text"))
    entities = F.filter("private", lambda span: span["kind"].isin(*PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter("private", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), _sha256(span_text(entities)).alias("base_sha256"),
                        span_text(F.col("private")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = cut_repeated_spans(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark passage, to find leaked test material."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
