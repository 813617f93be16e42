"""Hashed n-gram counts of whole texts, computed with numpy for many texts at a time."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices

SPACE = 32


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``texts`` in one array, and the text that each belongs to."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def shape_table() -> np.ndarray:
    """Each code point's kind: one code for lower-case letters, capitals, digits and white space, else itself."""
    kinds = {"Ll": "a", "Lo": "a", "Lm": "a", "Lu": "A", "Lt": "A", "Nd": "0", "Zs": " "}
    table = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        kind = kinds.get(unicodedata.category(chr(i)))
        if kind:
            table[i] = ord(kind)
    table[[9, 11, 12, 13]] = SPACE
    return table


def add_ngrams(counts: np.ndarray, codes: np.ndarray, owner: np.ndarray, n: int, width: int, first: int = 0) -> None:
    """Add each text's n-grams of ``codes`` to ``width`` hash buckets of ``counts`` from column ``first`` on."""
    if len(codes) < n:
        return
    mixed = codes[: len(codes) - n + 1].astype(np.uint32) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)
    for i in range(1, n):
        mixed = mixed * np.uint32(0x85EBCA6B) + codes[i : len(codes) - n + 1 + i]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(13)
    mine = owner[: len(mixed)]
    whole = mine == owner[n - 1 :]
    cell = mine[whole].astype(np.int64) * width + (mixed[whole] % np.uint32(width))
    counts[:, first : first + width] += np.bincount(cell, minlength=len(counts) * width).reshape(-1, width)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def sample_per_class(docs: DataFrame, labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` rows of each class: ``text``, ``label``.

    ``labelled`` holds ``doc_id`` and the label.  The rows are those with the
    smallest hashes of their ids, so the choice is stable and spread over the
    table.  A threshold that leaves a few times as many as needed is applied
    before ranking, so that no task ranks a whole class.  The sample is small
    enough to broadcast because both the classes and the rows of each are few.
    """
    known = labelled.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("hash"))
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    place = F.shiftrightunsigned("hash", 11) / float(1 << 53)  # even from 0 to 1
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    chosen = (
        known.join(F.broadcast(sizes), "label")
        .where(place * F.col("size") <= 2 * per_class + 100)
        .select("doc_id", "label", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= per_class)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def training_vectors(sample: DataFrame, vectors) -> tuple[np.ndarray, list]:
    """Collect ``vectors(texts)`` (an array row per text) and the labels of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            rows = [row.tobytes() for row in vectors(texts).astype(np.float16)]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "vector": pa.array(rows, pa.binary())})

    kind = sample.schema["label"].dataType.simpleString()
    table = map_batches(sample, run, f"label {kind}, vector binary").toArrow()
    labels, rows = table.column("label").to_pylist(), table.column("vector").to_pylist()
    order = sorted(range(len(rows)), key=lambda i: (str(labels[i]), rows[i]))
    found = np.array([np.frombuffer(rows[i], np.float16) for i in order], np.float32)
    return found, [labels[i] for i in order]
