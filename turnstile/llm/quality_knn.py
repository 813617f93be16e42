"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms describe its form rather than its subject: n-grams over kinds
of characters (letters, capitals, digits, single punctuation marks), its
length, and how often it repeats words and lines.  TF-IDF weights and a
truncated SVD, both learned from a bounded sample of labelled texts, turn the
terms into short vectors.  The labelled vectors travel with the tasks; every
document is compared with all of them in blocked matrix products, and the
nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from turnstile.llm.arrow import map_batches, slices
from turnstile.llm.vectors import (
    add_ngrams,
    code_points,
    sample_per_class,
    shape_table,
    training_vectors,
    unit_rows,
)

NGRAM_BUCKETS = 1024
BINS = 16
# Terms for length and repetition weigh this much beside the n-grams.
BIN_WEIGHT = 0.35
DIMENSIONS = 48
NEIGHBOURS = 15
# Labelled texts of each class that the model is fitted on, at most.
TRAINING_PER_CLASS = 3000


def term_counts(texts: list[str]) -> np.ndarray:
    """Term frequencies of each text, and one-hot bins for its length and repetition."""
    codes, owner = code_points(texts)
    shapes = shape_table()[codes]
    start = np.ones(len(shapes), bool)
    start[1:] = (shapes[1:] != shapes[:-1]) | (owner[1:] != owner[:-1])
    shapes, owner = shapes[start], owner[start]
    grams = np.zeros((len(texts), NGRAM_BUCKETS), np.float32)
    for n in (1, 2, 3, 4):
        add_ngrams(grams, shapes, owner, n, NGRAM_BUCKETS)
    bins = np.zeros((len(texts), 4 * BINS), np.float32)
    for i, text in enumerate(texts):
        words, lines = text.split(), text.split("\n")
        ratios = (
            min(1.0, math.log2(len(words) + 1) / 12),
            len(set(words)) / max(1, len(words)) ** 0.85,
            len(set(lines)) / len(lines),
            min(1.0, 4 * sum(map(eq, words, words[1:])) / max(1, len(words))),
        )
        for k, ratio in enumerate(ratios):  # shared between the two nearest bins
            at = min(ratio, 1.0) * (BINS - 1)
            low = int(at)
            bins[i, k * BINS + low] += 1 - (at - low)
            if at > low:
                bins[i, k * BINS + low + 1] += at - low
    return np.hstack([unit_rows(np.log1p(grams)), BIN_WEIGHT * bins])


@dataclass
class NeighbourModel:
    """Labelled vectors and the projection that makes comparable ones."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        return unit_rows((terms * self.idf) @ self.axes).astype(np.float32)

    def score(self, texts: list[str], block: int = 256) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled vectors, from 0 to 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        found = self.project(term_counts(texts))
        k, scores = min(NEIGHBOURS, len(self.labels)), np.empty(len(texts))
        for at in range(0, len(found), block):
            cosines = found[at : at + block] @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(cosines, nearest, 1)
            vote = np.maximum(near, 1e-6) ** 8 * self.weights[nearest]
            scores[at : at + block] = (vote * self.labels[nearest]).sum(1) / vote.sum(1)
        return scores


def fit_neighbours(terms: np.ndarray, labels: list[int], share: float) -> NeighbourModel:
    """Fit the latent space; ``share`` is the share of label 1 among all labelled texts."""
    y = np.array(labels, np.float32)
    if not len(y):
        return NeighbourModel(*[np.zeros((0, 0))] * 3, y, y)
    idf = np.log((1 + len(y)) / (1 + (terms > 0).sum(0))) + 1
    x = terms * idf
    rng = np.random.default_rng(0)
    basis = x.T @ (x @ rng.standard_normal((x.shape[1], DIMENSIONS + 8)))
    for _ in range(4):
        basis = x.T @ (x @ np.linalg.qr(basis)[0])
    q = np.linalg.qr(basis)[0]
    _, _, right = np.linalg.svd(x @ q, full_matrices=False)
    model = NeighbourModel(idf, q @ right[:DIMENSIONS].T, np.zeros(0), y, np.ones(len(y)))
    model.vectors = model.project(terms)
    drawn = float(y.mean())
    if 0 < drawn < 1:  # the sample holds as many of either class; votes restore their shares half-way
        model.weights = np.where(y == 1, (share / drawn) ** 0.5, ((1 - share) / (1 - drawn)) ** 0.5)
    return model


def fit_quality(docs: DataFrame, labelled: DataFrame, per_class: int = TRAINING_PER_CLASS) -> NeighbourModel:
    """Fit the model on at most ``per_class`` texts of ``docs`` for each label in ``labelled``."""
    known = labelled.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = known.agg(F.avg("quality")).first()[0]
    terms, labels = training_vectors(sample_per_class(docs, known, "quality", per_class), term_counts)
    return fit_neighbours(terms, labels, 0.5 if share is None else share)


def score_texts(docs: DataFrame, labelled: DataFrame, kept: list[str], per_class: int = TRAINING_PER_CLASS) -> DataFrame:
    """Score every whole text of ``docs``: its columns ``kept`` as the struct ``row``, then ``score`` and ``predicted``.

    ``labelled`` holds ``doc_id`` and ``quality`` (1 good, 0 poor) of the
    documents that may be learned from; the model sees at most ``per_class``
    texts of each.  A higher score means that good is likelier; ``predicted``
    is 1 from 0.5 on.  Null and empty texts are scored as texts without words;
    without any labels every score is 0.5.
    """
    model = fit_quality(docs, labelled, per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(texts))], ["row", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), docs["text"].alias("text"))
    schema = StructType([rows.schema["row"], StructField("score", DoubleType())])
    return map_batches(rows, run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
