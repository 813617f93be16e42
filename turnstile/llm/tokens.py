"""Token counts at every prefix of a text, without encoding it again.

A byte-level BPE tokenizer splits text into pieces that never reach across the
start of a run of white space.  Cutting there gives chunks (white space and
the word after it) that encode independently, so the count of a prefix is the
count of the prefix one chunk shorter plus that of its last chunk:

    tokens(prefix[i]) = tokens(prefix[i - 1]) + tokens(chunk[i])

Chunks repeat, so a worker looks most of them up.  The stored prefix counts
tell where a text must be cut to fit a budget.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices

# The characters with the Unicode property White_Space.
WHITE = (
    "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# A space, a word of Latin letters whose lower case is one letter too, and marks after it.
PLAIN = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([.,]*)")

# Chunks remembered by a worker, and the longest that is worth remembering.
MEMO_ENTRIES = 300_000
MEMO_CHARS = 48


class PlainWords:
    """Encodes single plain words by the ranks of a tokenizer's merges.

    Gives the same ids as the tokenizer itself, several times faster, which
    counts because most distinct chunks of a corpus are such words.  Where the
    vocabulary marks word ends, a zero byte stands for the mark.
    """

    def __init__(self, spec: dict):
        import tiktoken

        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.lower = "Lowercase" in str(spec["normalizer"])
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

        def raw(token: str) -> bytes:
            word = token.removesuffix(self.suffix) if self.suffix else token
            return bytes(map(byte.__getitem__, word)) + b"\0" * (word != token)

        special = {t["content"] for t in spec["added_tokens"]}
        ids = {raw(token): i for token, i in model["vocab"].items() if token not in special}
        single = [bytes([b]) for b in range(256)]
        merged = [b"".join(map(raw, m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        tokens = dict.fromkeys([*single, *([b + b"\0" for b in single] if self.suffix else []), *merged])
        self.ids = [ids.get(token, -1) for token in tokens]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, word: str) -> list[int]:
        word = word.strip(" ").lower() + "\0" if self.suffix else word
        return list(map(self.ids.__getitem__, self.encoding.encode_ordinary(word)))


class Memo(dict):
    """Token ids of chunks (as little-endian 32-bit bytes) or their number; encodes a chunk when first asked for it."""

    def __init__(self, tokenizer_json: str, count: bool):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words = PlainWords(json.loads(tokenizer_json))
        self.marks: dict[str, list[int]] = {}
        self.count = count

    def encode(self, chunk: str) -> list[int]:
        plain = PLAIN.fullmatch(chunk) if len(chunk) <= MEMO_CHARS else None
        if plain is None:
            return self.tokenizer.encode(chunk, add_special_tokens=False).ids
        if plain[2] not in self.marks:
            self.marks[plain[2]] = self.tokenizer.encode(plain[2], add_special_tokens=False).ids
        return self.words.encode(plain[1]) + self.marks[plain[2]]

    def __missing__(self, chunk: str) -> int | bytes:
        short = len(chunk) <= MEMO_CHARS
        # Most new chunks are bare words, which need no look for marks.
        ids = self.words.encode(chunk) if short and chunk.isascii() and chunk.isalpha() else self.encode(chunk)
        found = len(ids) if self.count else array("I", ids).tobytes()
        if short:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[chunk] = found
        return found


@lru_cache(maxsize=2)
def worker_memo(tokenizer_json: str, count: bool) -> Memo:
    """One memo for all tasks that a Python worker runs."""
    return Memo(tokenizer_json, count)


class PrefixCounts:
    """Exact token counts of the prefixes of one text."""

    def __init__(self, text: str, memo: Memo):
        chunks = CHUNK.findall(text)
        self.text, self.memo = text, memo
        self.ends = [0, *accumulate(map(len, chunks))]
        self.counts = [0, *accumulate(map(memo.__getitem__, chunks))]

    @property
    def total(self) -> int:
        return self.counts[-1]

    def at(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters; only a part of one chunk is encoded."""
        chars = min(max(chars, 0), len(self.text))
        i = bisect_right(self.ends, chars) - 1
        rest = self.text[self.ends[i] : chars]
        return self.counts[i] + (self.memo[rest] if rest else 0)

    def fit(self, budget: int) -> int:
        """Characters of the longest prefix of whole chunks that has at most ``budget`` tokens."""
        return self.ends[bisect_right(self.counts, budget) - 1]


def count_tokens(docs: DataFrame, tokenizer_json: str, budget: int = 1024, keep_prefixes: bool = False) -> DataFrame:
    """Token counts of every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    ``tokenizers`` library.  Returns ``doc_id``, ``n_bytes``, ``n_tokens``,
    ``over_limit`` (more than ``budget`` tokens) and ``fit_chars``, the
    characters that can be kept within the budget without cutting a word.
    ``keep_prefixes`` adds ``prefix_end`` and ``prefix_tokens``: the count at
    the end of each chunk.  A null or empty text has no tokens; repeated rows
    are counted row by row; an empty table gives an empty result.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    if keep_prefixes:
        schema += ", prefix_end array<long>, prefix_tokens array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_memo(tokenizer_json, True)
        for batch, texts in slices(batches):
            counts = [PrefixCounts(text, memo) for text in texts]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_bytes": batch.column("n_bytes"),
                "n_tokens": pa.array([c.total for c in counts], pa.int64()),
                "over_limit": pa.array([c.total > budget for c in counts], pa.bool_()),
                "fit_chars": pa.array([c.fit(budget) for c in counts], pa.int64()),
            }
            if keep_prefixes:
                columns["prefix_end"] = pa.array([c.ends[1:] for c in counts], pa.list_(pa.int64()))
                columns["prefix_tokens"] = pa.array([c.counts[1:] for c in counts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    text = F.coalesce("text", F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return map_batches(read, run, schema)
