"""Language identification by nearest centroids of character n-grams.

Texts become normalised TF-IDF vectors of letter n-grams.  Each language has
several centroids, found by clustering its training vectors by cosine, so a
language written in more than one manner is not averaged away.  A text gets
the language of its nearest centroid; how near training texts lie to theirs
sets the distance beyond which a prediction is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices
from turnstile.llm.vectors import (
    SPACE,
    add_ngrams,
    code_points,
    letter_table,
    sample_per_class,
    training_vectors,
    unit_rows,
)

BUCKETS = 4096
CENTROIDS = 4
# Texts of each language that the centroids are fitted on, at most.
TRAINING_PER_LANGUAGE = 1000
# Share of training texts that lie beyond the rejection distance.
REJECTED_SHARE = 0.002
# How sharply the score reacts to the lead over the second language.
SHARPNESS = 20.0
UNDETERMINED = "und"


def letter_ngrams(texts: list[str]) -> np.ndarray:
    """Normalised frequencies of each text's n-grams of one to three letters and word limits."""
    codes, owner = code_points([f" {text.lower()} " for text in texts])
    codes = np.where(letter_table()[codes], codes, SPACE)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for n in (1, 2, 3):
        add_ngrams(counts, codes, owner, n, BUCKETS)
    return unit_rows(np.sqrt(counts)).astype(np.float32)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``x`` (unit rows) by spherical k-means, started from rows far apart."""
    chosen = [0]
    nearest = x @ x[0]
    while len(chosen) < min(k, len(x)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    centroids = x[chosen]
    for _ in range(rounds):
        mine = (x @ centroids.T).argmax(1)
        centroids = unit_rows(np.array([x[mine == i].sum(0) if (mine == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


@dataclass
class CentroidModel:
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    languages: list[str]
    least_cosine: float

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[bool]]:
        """Language, score and whether the text lies too far from every centroid."""
        lettered = [any(map(str.isalpha, text)) for text in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)
        cosines = unit_rows(letter_ngrams(texts) * self.idf) @ self.centroids.T
        best = np.stack([cosines[:, self.owner == i].max(1) for i in range(len(self.languages))], 1)
        first = best.argmax(1)
        odds = np.exp(SHARPNESS * (best - best.max(1, keepdims=True)))
        score = odds.max(1) / odds.sum(1)
        far = best.max(1) < self.least_cosine
        return (
            [self.languages[i] if ok else UNDETERMINED for i, ok in zip(first, lettered, strict=True)],
            [float(s) if ok else 0.0 for s, ok in zip(score, lettered, strict=True)],
            [bool(f) or not ok for f, ok in zip(far, lettered, strict=True)],
        )


def fit_centroids(x: np.ndarray, labels: list[str]) -> CentroidModel:
    languages = sorted(set(labels))
    if not languages:
        return CentroidModel(np.zeros(0), np.zeros((0, 0)), np.zeros(0), [], 0.0)
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    x, y = unit_rows(x * idf), np.array(labels)
    found = [cluster(x[y == language], CENTROIDS) for language in languages]
    centroids = np.vstack(found).astype(np.float32)
    owner = np.repeat(np.arange(len(languages)), [len(c) for c in found])
    least = float(np.quantile((x @ centroids.T).max(1), REJECTED_SHARE))
    return CentroidModel(idf, centroids, owner, languages, least)


def predict_language(docs: DataFrame, labelled: DataFrame, per_language: int = TRAINING_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    ``labelled`` holds ``doc_id`` and ``lang`` of the documents that may be
    learned from; the centroids are fitted on at most ``per_language`` texts
    of each.  Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and
    ``rejected`` (far from every centroid), a row for every row.  A text that
    is null or has no letter gets ``und`` with score 0, and so does every text
    if there is nothing to learn from.
    """
    sample = sample_per_class(docs, labelled.select("doc_id", "lang"), "lang", per_language)
    sample = sample.where(F.col("text").rlike(r"\p{L}"))
    model = fit_centroids(*training_vectors(sample, letter_ngrams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            language, score, rejected = model.predict(texts)
            columns = [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)
