"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints that differ in few bits are found through masks.  Every bit
position gets a non-zero label of ``radius + 1`` bits, and each non-zero
``v`` of as many bits makes a mask of the positions whose label has an odd
overlap with ``v``.  The labels of ``radius`` differing positions cannot span
the whole space, so some ``v`` is orthogonal to all of them: its mask skips
every differing bit.  Each pair within the radius therefore agrees in at least
one table, with certainty.

Inside a table's shared buckets pairs are not compared one by one.  Two
fingerprints within two bits have a common neighbour at one bit or less, so
each announces itself at its neighbours, and those who meet there are linked.
At most 65 fingerprints can meet at one place, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices
from turnstile.llm.components import component_of
from turnstile.llm.naming import named_rows
from turnstile.operators import join_small
from turnstile.session import stage

BITS = 64
RADII = (0, 1, 2)
HASH_SEED = 42


def signed(value: int) -> int:
    """A 64-bit pattern as the signed integer that Spark's long holds."""
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one skips any ``radius`` given positions."""
    size = 1 << (radius + 1)
    labels = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, size)]


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; zero for a text without words.

    A-Z count as lower case, ASCII white space separates words, and a text
    with fewer words than a shingle is one shingle.  A bit is set if it is set
    in more than half of the shingles' XXH64 values.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        joined = [b" ".join(words)]
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxh64_intdigest(shingle, HASH_SEED) for shingle in joined], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "bits"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, bits long")


def close_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``nodes`` (``node``, distinct ``bits``) within ``radius`` bits."""
    masks = covering_masks(radius)
    table = F.posexplode(F.array(*[F.lit(signed(m)) for m in masks])).alias("table", "mask")
    placed = nodes.select("node", "bits", table).withColumn("bucket", F.col("bits").bitwiseAND(F.col("mask")))
    shared = placed.groupBy("table", "bucket").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
    shared = shared.where("low <> high").select("table", "bucket")
    candidates = placed.join(shared, ["table", "bucket"])
    if radius == 0:
        return candidates.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    flips = F.array(*[F.lit(signed(1 << i)) for i in range(BITS)])
    free = F.filter(flips, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    if radius == 1:  # the neighbour is one of the two themselves, so only the lower one of each pair of places counts
        places = F.transform(free, lambda bit: F.struct(F.col("bits").bitwiseAND(F.bitwise_not(bit)).alias("at"), bit.alias("by")))
    else:
        places = F.transform(
            F.concat(F.array(F.lit(0).cast("long")), free),
            lambda bit: F.struct(F.col("bits").bitwiseXOR(bit).alias("at"), F.lit(0).cast("long").alias("by")),
        )
    met = candidates.select("node", F.explode(places).alias("place")).groupBy("place")
    met = met.agg(F.min("node").alias("a"), F.collect_set("node").alias("all")).where(F.size("all") > 1)
    return met.select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def link_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; other columns are left out) whose fingerprints are linked within ``radius`` bits.

    Returns a row for every row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links, itself
    included.  Texts without words all have fingerprint zero and form a group
    like any other.  Rows with the same id count as one document.  A row
    without id gets its group's smallest id, null if none has one.  ``radius``
    is 0, 1 or 2.
    """
    if radius not in RADII:
        raise ValueError(f"radius must be one of {RADII}, not {radius}")
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    named = nodes.where("node IS NOT NULL")
    same_id = marked.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
    several = same_id.where("low <> high").select("doc_id")
    tied = marked.join(several, "doc_id").join(named, "bits").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    roots = component_of(close_links(named, radius).unionByName(tied))
    groups = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of linked documents, the one with the group's smallest id.

    All columns stay.  Of several rows with that id one is kept.  A row
    without an id is compared like any other, and stays only if no document of
    its group has one.
    """
    named = named_rows(docs)
    groups = link_near_duplicates(named, shingle_words, radius)
    found = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"), F.min("component_id").alias("head"))
    # Few rows are to go, so their ids are joined rather than those that stay; whole texts then need no shuffle.
    lost = stage(found.where("times > 1 OR doc_id <> head"), "duplicate-ids")
    kept = join_small(named, lost.select("doc_id"), "doc_id", "left_anti")
    repeated = join_small(named, lost.where("doc_id = head").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select("row").unionByName(repeated.select("row")).select("row.*")
