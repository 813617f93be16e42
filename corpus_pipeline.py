"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept and the folder of tables, and returns what it
keeps with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import decontaminate, line_rules, packing, quality_knn, simhash_dedup
from turnstile.llm.queries import read, tokenizer_json
from turnstile.session import stage


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from labelled documents among ``docs``."""
    scored = quality_knn.score_texts(docs, read(spark, tables, "labels"), docs.columns)
    return scored.where("predicted = 1").select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that are not prose, and documents that fail the rules or lose too much."""
    kept = line_rules.apply_line_rules(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``, writing each result before the next stage reads it."""
    docs = read(spark, tables, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
