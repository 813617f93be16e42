"""Pack documents into training sequences in their given order.

A dynamic program chooses where sequences end.  It may cut at the end of a
document, at the end of a sentence for a small penalty, and elsewhere, at
stretches without any sentence end, for a larger one; a sequence costs its
padding.  With ``f[j]`` the least cost of packing everything before cut ``j``,

    f[j] = penalty[j] + capacity - p[j] + min(f[i] + p[i])   over p[j] - p[i] <= capacity

so the best start is the minimum of a sliding window, which a monotone queue
gives in constant time.  A sequence whose length is a power of two needs no
padding; those starts are looked up one by one, and cost a little since short
sequences fill batches badly.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices
from turnstile.llm.tokens import worker_memo

# Tokens planned together; the open end of a block is carried into the next.
BLOCK_TOKENS = 1 << 19
SENTENCE_PENALTY = 2
INNER_PENALTY = 64
# Where no sentence ends for this many tokens, cuts are allowed at this spacing.
INNER_STEP = 128
SHORT_PENALTY = 64
# Shorter sequences would need no padding either, but fill batches badly.
SHORTEST_UNPADDED = 256

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def plan_cuts(positions: np.ndarray, penalties: np.ndarray, capacity: int, to_end: bool) -> list[int]:
    """Indices of the cuts chosen from ``positions`` (ascending, the first is the start).

    Neighbouring positions lie at most ``capacity`` apart.  With ``to_end``
    the plan ends at the last position, else at the cut in reach of it from
    which the rest can be continued most cheaply.
    """
    p, penalty = positions.tolist(), penalties.tolist()
    exact: list[list[int]] = [[] for _ in p]
    size = SHORTEST_UNPADDED
    while size < capacity:
        at = np.searchsorted(positions, positions - size)
        for j in np.flatnonzero((positions >= size) & (positions[at] == positions - size)).tolist():
            exact[j].append(int(at[j]))
        size *= 2
    cost, best = [0] * len(p), [0] * len(p)
    queue: deque[int] = deque([0])
    for j in range(1, len(p)):
        while p[j] - p[queue[0]] > capacity:
            queue.popleft()
        i = queue[0]
        least = cost[i] + capacity - (p[j] - p[i])
        for k in exact[j]:
            if cost[k] + SHORT_PENALTY < least:
                i, least = k, cost[k] + SHORT_PENALTY
        cost[j], best[j] = least + penalty[j], i
        value = cost[j] + p[j]
        while queue and cost[queue[-1]] + p[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    j = len(p) - 1
    if not to_end:
        j = min((i for i in range(j, 0, -1) if p[-1] - p[i] < capacity), key=lambda i: cost[i] + p[i])
    chosen = [j]
    while j:
        j = best[j]
        chosen.append(j)
    return chosen[::-1]


class Packer:
    """Packs the documents of one partition, holding about a block of tokens at a time."""

    def __init__(self, capacity: int, ends_sentence: np.ndarray, first_sequence: int):
        self.capacity, self.ends_sentence, self.sequence = capacity, ends_sentence, first_sequence
        self.held: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # id, tokens, start in the held tokens (negative if begun before)
        self.n = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids), self.n))
        self.held.append(ids)
        self.n += len(ids)

    def flush(self, last: bool) -> dict[str, list]:
        """The pieces of the sequences that are settled now."""
        ids = np.concatenate(self.held)
        starts = np.array([start for _, _, start in self.docs])
        ends = np.append(starts[1:], self.n)
        penalty = np.full(self.n + 1, -1)
        penalty[1:][self.ends_sentence[ids]] = SENTENCE_PENALTY
        penalty[ends] = 0
        penalty[0] = 0
        known = np.flatnonzero(penalty >= 0)
        for a, b in zip(known[:-1], known[1:], strict=True):
            if b - a > INNER_STEP:
                penalty[a + INNER_STEP : b : INNER_STEP] = INNER_PENALTY
        positions = np.flatnonzero(penalty >= 0)
        cuts = positions[plan_cuts(positions, penalty[positions], self.capacity, last)]
        bounds = np.union1d(cuts, starts[(starts > 0) & (starts < cuts[-1])])
        begin, end = bounds[:-1], bounds[1:]
        doc = np.searchsorted(starts, begin, "right") - 1
        sequence = np.searchsorted(cuts, begin, "right") - 1
        out = {
            "doc_id": [self.docs[i][0] for i in doc],
            "start": (begin - starts[doc]).tolist(),
            "length": (end - begin).tolist(),
            "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begin, end, strict=True)],
            "doc_tokens": [self.docs[i][1] for i in doc],
            "sequence_id": (self.sequence + sequence).tolist(),
            "offset": (begin - cuts[sequence]).tolist(),
        }
        done = int(cuts[-1])
        self.sequence += len(cuts) - 1
        self.docs = [(i, n, start - done) for (i, n, start), stop in zip(self.docs, ends, strict=True) if stop > done]
        self.held, self.n = [ids[done:].copy()], self.n - done
        return out


def sentence_ends(tokenizer) -> np.ndarray:
    """For each token id, whether it is punctuation that ends a sentence."""
    flags = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        mark = token.removesuffix("</w>")
        flags[i] = mark[-1:] in (".", "!", "?") and not any(c.isalnum() for c in mark)
    return flags


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``; other columns are left out) into sequences of ``capacity`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose words
    encode independently (white space is dropped).  A document is its ids and
    then ``end_id``; a null or empty text is ``end_id`` alone.  Documents stay
    in the order of their partition, and each partition fills sequences of its
    own, so nothing is shuffled and only its last sequence can be short.
    Returns one row per piece: the document's tokens from ``start`` on lie at
    ``offset`` of the sequence; ``ids_crc32`` is the checksum of the piece's
    ids.  Rows with equal or null ids are packed one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_memo(tokenizer_json, False)
        closing = np.array([end_id], "<u4").tobytes()
        packer = Packer(capacity, sentence_ends(memo.tokenizer), TaskContext.get().partitionId() << 33)
        for batch, texts in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                words = text.replace("\n", " ").split(" ")
                packer.add(doc_id, np.frombuffer(b"".join(map(memo.__getitem__, words)) + closing, "<u4"))
                if packer.n >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pydict(packer.flush(last=False), schema=OUT)
        if packer.n:
            yield pa.RecordBatch.from_pydict(packer.flush(last=True), schema=OUT)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, SCHEMA)


OUT = pa.schema([(part.split()[0], pa.int64()) for part in SCHEMA.split(", ")])
