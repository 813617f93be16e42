"""The text operators applied to whole tables of a folder.

``tables`` is a folder of Parquet tables: ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``,
``html``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``).  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    decontaminate,
    language_id,
    license_scan,
    line_rules,
    main_text,
    masked_lm,
    minhash_dedup,
    packing,
    quality_knn,
    simhash_dedup,
    tokens,
    vector_codes,
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def held_out() -> Column:
    """Marks the third of the ids that models may not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, tables, "pages"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read(spark, tables, "documents"), tokenizer_json("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out third."""
    known = read(spark, tables, "labels").where(~held_out())
    scored = quality_knn.score_texts(read(spark, tables, "documents"), known, ["doc_id"])
    return scored.select("row.doc_id", "score", "predicted").select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from languages outside the held-out third."""
    docs = read(spark, tables, "documents")
    found = language_id.predict_language(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked within two bits."""
    return simhash_dedup.link_near_duplicates(read(spark, tables, "documents"), shingle_words=3, radius=2)


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    judged = line_rules.apply_line_rules(read(spark, tables, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, tables, "documents"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact token count of every document, and what fits into 1024 tokens."""
    return tokens.count_tokens(read(spark, tables, "documents"), tokenizer_json("byte_bpe_50k.json"), budget=1024)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all documents."""
    return masked_lm.score_texts(read(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontaminate.benchmark_matches(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by sharing four fifths of their four-word shingles."""
    return minhash_dedup.link_near_duplicates(read(spark, tables, "documents"), shingle_words=4, percent=80)


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as eight codebook entries, with its error."""
    return vector_codes.compress_vectors(read(spark, tables, "embeddings"))
