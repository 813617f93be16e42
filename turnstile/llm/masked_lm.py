"""Language-model scores by masked pseudo-likelihood.

A small network predicts a word's class from the two words on either side.  The
most frequent words of the corpus have a class of their own, all others share
one with words of the same ending.  The chance of a word is that of its class
times the word's share of the class, which is known for every word of the
corpus.  A document's score is the sum of the log-probabilities of its words,
each hidden in turn.

Shares of common words are sent to every task.  The many rare words, whose
number grows with the corpus, are joined with the table of word counts instead.

Training visits the whole corpus.  Word counts come from one distributed
aggregation over every text.  Then every partition trains a copy of the network
on the documents it holds, and the copies are averaged by the words they saw; a
second pass starts from that average.  The first pass hides every other word of a
text and the second pass the rest, so each word is learned from once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices
from turnstile.session import stage

FREQUENT = 191
ENDINGS = 64
CLASSES = 1 + FREQUENT + ENDINGS  # class 0 stands for what lies beyond a text's ends; a byte holds any
# At most so many further words, the next most frequent, are looked up inside tasks, and all others by a join.
COMMON = 50_000
# Log-shares are summed as whole multiples of 1 / UNIT, so that the order of a sum does not change it.
UNIT = 2**32
SIDE = 2
WIDTH = 16
# How many hidden words are learned from at once, and the passes over which all words are hidden once.
BATCH = 512
PASSES = 2
LEARNING_RATE = 0.02
# Words scored at a time, so few that their table of probabilities stays in a core's cache.
SCORED = 512
# Logits up to this size need no shift before ``exp``; the sum of a row is taken as a product with ones, which is faster.
LARGEST_LOGIT = 60
ONES = np.ones(CLASSES, np.float32)
NAMES = ["row", "doc_id", "n_words", "log_likelihood"]
# What ``str.split`` takes for white space.
BLANKS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``n``, ``ending``: how often each word of white-space-separated text occurs, and the number of its ending."""
    words = docs.select(F.explode(F.split("text", BLANKS)).alias("word")).where("word <> ''")
    ending = F.crc32(F.encode(F.substring("word", -2, 2), "UTF-8")) % ENDINGS
    # A word of one letter is its own ending.
    ending = F.when(F.length("word") < 2, F.crc32(F.encode("word", "UTF-8")) % ENDINGS).otherwise(ending)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn("ending", ending.cast("int"))


@dataclass
class Vocabulary:
    """The common words, the ``FREQUENT`` ones first, and the log of each one's share of its class."""

    common: list[str]
    log_shares: np.ndarray

    def __post_init__(self) -> None:
        # A word's code is its place among the common ones, or follows them by its ending.
        self.places = {word: i for i, word in enumerate(self.common)}
        self.memo = dict(self.places)
        endings = [self.ending(word) for word in self.common[FREQUENT:]] + list(range(ENDINGS))
        own = np.arange(min(FREQUENT, len(self.common)))
        self.classes = np.concatenate([1 + own, 1 + FREQUENT + np.array(endings)]).astype(np.uint8)
        self.shares = np.concatenate([self.log_shares, np.zeros(ENDINGS)])

    @staticmethod
    def ending(word: str) -> int:
        return crc32(word[-2:].encode("utf-8", "surrogatepass")) % ENDINGS

    def encode(self, text: str) -> tuple[np.ndarray, float, list[str]]:
        """Classes of the words of ``text`` with room for the context at both ends, the common words' log-shares, and all rare words."""
        words = text.split()
        if len(self.memo) > 500_000 + len(self.common):
            self.memo = dict(self.places)
        memo = self.memo
        for word in set(words).difference(memo):
            memo[word] = len(self.common) + self.ending(word)
        codes = np.fromiter(map(memo.__getitem__, words), np.int32, len(words))
        out = np.zeros(len(words) + 2 * SIDE, np.uint8)
        out[SIDE : SIDE + len(words)] = self.classes[codes]
        rare = np.flatnonzero(codes >= len(self.common)).tolist()
        return out, float(self.shares[codes].sum()), [words[i] for i in rare]


def common_words(counts: DataFrame) -> list[Row]:
    """The ``FREQUENT`` words, and then at most ``COMMON`` others that occur most often.

    The others are found by the least count that few enough words reach, as a
    sorted limit would send that many rows of every partition to the driver.
    """
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    own, least, reached = {row["word"] for row in frequent}, None, 0
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        reached += words
        if reached > COMMON:
            break
        least = n
    return frequent + [row for row in counts.where(F.col("n") >= F.lit(least).cast("long")).collect() if row["word"] not in own]


def class_totals(counts: DataFrame, frequent: list[Row]) -> list[int]:
    """How many words of the corpus share the class of each ending; ``frequent`` ones have their own."""
    totals = [0] * ENDINGS
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[row["ending"]] = row["n"]
    for row in frequent:
        totals[row["ending"]] -= row["n"]
    return totals


def rare_shares(encoded: DataFrame, counts: DataFrame, totals: list[int]) -> DataFrame:
    """``row``, ``rare``: the sum of the log-shares of a text's rare words, for every text that has any."""
    total = F.get(F.array(*[F.lit(n).cast("long") for n in totals]), F.col("ending"))
    # An ending that only frequent words have has no total, and no rare word asks for it.
    shares = counts.select("word", F.round(F.log(F.try_divide("n", total)) * UNIT).cast("long").alias("share"))
    words = encoded.select("row", F.explode("rare").alias("word"))
    return words.join(shares, "word").groupBy("row").agg((F.sum("share") / UNIT).alias("rare"))


class Network:
    """Context words' vectors, weighted by position and squashed, give the logits of the hidden word."""

    OFFSETS = [k for k in range(-SIDE, SIDE + 1) if k]
    SHAPES = ((len(OFFSETS), CLASSES, WIDTH), (WIDTH, CLASSES), (CLASSES,))

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            rng = np.random.default_rng(0)
            weights = np.concatenate([rng.normal(0, 0.1, int(np.prod(s))) for s in self.SHAPES])
        self.weights = np.array(weights, np.float32)
        parts = np.split(self.weights, np.cumsum([int(np.prod(s)) for s in self.SHAPES])[:-1])
        self.context, self.output, self.bias = (p.reshape(s) for p, s in zip(parts, self.SHAPES, strict=True))
        self.speed = np.zeros_like(self.weights)

    def logits(self, classes: np.ndarray, at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """For the words at ``at``: the classes around them, the hidden layer, and every class's logit, small enough for ``exp``."""
        around = [classes[at + k] for k in self.OFFSETS]
        hidden = np.tanh(sum(self.context[i][row] for i, row in enumerate(around)))
        logits = hidden @ self.output
        logits += self.bias
        if max(logits.max(), -logits.min()) > LARGEST_LOGIT:
            logits -= logits.max(1, keepdims=True)
        return around, hidden, logits

    def learn(self, classes: np.ndarray, at: np.ndarray) -> None:
        """One step of gradient descent with rates that adapt to each weight (RMSProp)."""
        around, hidden, error = self.logits(classes, at)
        np.exp(error, out=error)
        error /= (error @ ONES)[:, None]
        rows = np.arange(len(at))
        error[rows, classes[at]] -= 1
        error /= len(at)
        inner = (error @ self.output.T) * (1 - hidden**2)
        context = np.zeros_like(self.context)
        for i, row in enumerate(around):
            seen = np.zeros((len(at), CLASSES), np.float32)
            seen[rows, row] = 1
            context[i] = seen.T @ inner
        gradient = np.concatenate([context.ravel(), (hidden.T @ error).ravel(), error.sum(0)])
        self.speed *= 0.95
        self.speed += 0.05 * gradient**2
        self.weights -= LEARNING_RATE * gradient / (np.sqrt(self.speed) + 1e-4)

    def score(self, classes: np.ndarray) -> float:
        """Sum of the log-probabilities of all words, each hidden in turn."""
        total, n = 0.0, len(classes) - 2 * SIDE
        for start in range(SIDE, SIDE + n, SCORED):
            at = np.arange(start, min(start + SCORED, SIDE + n))
            logits = self.logits(classes, at)[2]
            own = logits[np.arange(len(at)), classes[at]]
            np.exp(logits, out=logits)
            total += float((own - np.log(logits @ ONES)).sum(dtype=np.float64))
        return total


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text's ``doc_id``, ``n_words``, ``classes`` (a byte for each word, and the room at both ends), ``common`` (log-shares) and ``rare`` (words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            classes, common, rare = zip(*map(vocabulary.encode, texts), strict=True)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([len(row) - 2 * SIDE for row in classes], pa.int64()),
                "classes": pa.array([row.tobytes() for row in classes], pa.binary()),
                "common": pa.array(common, pa.float64()),
                "rare": pa.array(rare, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return map_batches(docs, run, "doc_id long, n_words long, classes binary, common double, rare array<string>")


def class_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(row.as_buffer(), np.uint8).astype(np.int32) for row in batch.column("classes")]


def hidden_words(texts: list[np.ndarray], turn: int) -> np.ndarray:
    """Places, in the joined ``texts``, of the words that pass ``turn`` hides: every word in exactly one of the passes."""
    ends = np.cumsum([len(classes) for classes in texts])
    return np.concatenate([np.arange(end - len(classes) + SIDE + turn, end - SIDE, PASSES) for classes, end in zip(texts, ends, strict=True)])


def train(encoded: DataFrame) -> np.ndarray:
    """Weights of the network after ``PASSES`` passes over all ``encoded`` texts."""
    weights: np.ndarray | None = None
    for turn in range(PASSES):
        start = weights

        def run(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            network, seen = Network(start), 0
            for batch in batches:
                texts = class_arrays(batch)
                classes = np.concatenate(texts)
                order = np.random.default_rng(turn).permutation(hidden_words(texts, turn))
                for at in range(0, len(order), BATCH):
                    network.learn(classes, order[at : at + BATCH])
                seen += len(order)
            if seen:
                part = np.arange(len(network.weights), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(network.weights.astype(np.float64) * seen), pa.array(np.full(len(part), seen))],
                    ["at", "weight", "seen"],
                )

        copies = map_batches(encoded.select("classes"), run, "at int, weight double, seen long")
        mean = copies.groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toArrow()
        if not mean.num_rows:
            return Network().weights
        weights = np.zeros(mean.num_rows, np.float32)
        weights[mean.column("at").to_numpy()] = mean.column("weight").to_numpy()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out) by a model of all of them.

    Returns a row for every row: ``doc_id``, ``n_words``, ``log_likelihood``
    (the sum over its words) and ``mean_log_likelihood`` (per word; higher is
    more like the corpus).  A null text and one without words have the sum 0
    and no mean.  Repeated rows get equal scores.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    counts = stage(word_counts(texts), "word-counts")
    common = common_words(counts)
    totals = class_totals(counts, common[:FREQUENT])
    shares = [0.0] * len(common[:FREQUENT]) + [log(row["n"] / totals[row["ending"]]) for row in common[FREQUENT:]]
    vocabulary = Vocabulary([row["word"] for row in common], np.array(shares))
    encoded = stage(encode_texts(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    weights = train(encoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights)
        for batch in batches:
            scores = np.array([network.score(classes) for classes in class_arrays(batch)]) + batch.column("common").to_numpy()
            yield pa.RecordBatch.from_arrays([*map(batch.column, NAMES[:3]), pa.array(scores, pa.float64())], NAMES)

    by_class = map_batches(encoded.drop("rare"), run, "row long, doc_id long, n_words long, log_likelihood double")
    scored = by_class.join(rare_shares(encoded, counts, totals), "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("rare", F.lit(0.0))).alias("log_likelihood")
    )
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
