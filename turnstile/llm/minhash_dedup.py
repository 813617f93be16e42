"""Near-duplicate documents by MinHash signatures, confirmed on their full shingle sets.

A document is the set of its distinct word shingles.  ``ROWS * BANDS``
universal hash functions each keep their least value over the set, and the
share of equal minima of two documents estimates their similarity.  Documents
whose minima agree in a whole band meet in a bucket; a pair at the similarity
0.8 misses all buckets with a probability of 2e-9.

Equal sets count once.  The pairs inside a bucket are not listed: every set is
first compared with the most central member of each of its buckets, which joins
large groups of copies.  Only pairs between different components are then compared.  Most of
those are turned away by what they cannot share, the shingles that no other
candidate has, and by their signatures, before their sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices
from turnstile.llm.components import component_of, with_least
from turnstile.operators import join_small
from turnstile.session import stage

ROWS, BANDS = 5, 50
# An estimate from 250 minima of a similarity of 0.8 falls this far below it with a probability of about 1e-9.
SLACK = 0.15
# Most similar central members that every set is checked against first.
FIRST_CHECKS = 2

_rng = np.random.default_rng(42)
FACTORS = _rng.integers(0, 1 << 32, ROWS * BANDS, np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, ROWS * BANDS, np.uint32)
BAND_FACTORS = _rng.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
WORD_FACTORS = _rng.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any part of the bits can be used."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct word shingles.

    A-Z count as lower case, ASCII white space separates words, and a text
    with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = np.array([xxh64_intdigest(word) for word in text.encode("utf-8", "surrogatepass").lower().split()], np.uint64)
    if not len(words):
        return words
    size = min(len(words), shingle_words)
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found += words[i : len(words) - size + 1 + i] * WORD_FACTORS[i]
    return np.unique(mixed(found))


def least_values(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    low = np.full(ROWS * BANDS, 0xFFFFFFFF, np.uint32)
    short = shingles.astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(low, (short[at : at + 256, None] * FACTORS + OFFSETS).min(0), out=low)
    return low


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row ``doc_id``, set size, ``content`` (a 128-bit mark of the set), bands and one byte of each minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch, texts in slices(batches):
            sizes, contents, bands, minima = [], [], [], []
            for text in texts:
                shingles = shingle_set(text, shingle_words)
                low = least_values(shingles)
                sizes.append(len(shingles))
                contents.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(mixed((low.reshape(BANDS, ROWS) * BAND_FACTORS).sum(1, dtype=np.uint64)).view(np.int64))
                minima.append(mixed(low.astype(np.uint64)).astype(np.uint8).tobytes())
            lists = pa.ListArray.from_arrays(np.arange(0, BANDS * len(texts) + 1, BANDS, np.int32), pa.array(np.concatenate(bands)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), lists, pa.array(minima, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "bands", "minima"])

    schema = "doc_id long, n_shingles long, content binary, bands array<long>, minima binary"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` (``a``, ``b``) whose signatures do not rule out ``threshold``, with the ``estimate``."""
    known = sets.select("node", "minima")
    both = pairs.join(known.toDF("a", "minima_a"), "a").join(known.toDF("b", "minima_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for name in ("minima_a", "minima_b")
                )
                share = (left == right).mean(1)
                kept = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(share)], ["a", "b", "estimate"])
                yield kept.filter(pa.array(share >= threshold - SLACK))

    return map_batches(both.select("a", "b", "minima_a", "minima_b"), run, "a long, b long, estimate double")


def full_sets(nodes: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles``, the whole set, of all ``nodes``."""
    wanted = sets.select("node", "doc", "content").join(nodes, "node")
    texts = join_small(docs.select(F.col("doc_id").cast("long").alias("doc"), "text"), wanted, "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch, found in slices(batches):
            data = [shingle_set(text, shingle_words) for text in found]
            # Of several rows with one id, only the one with this very set counts.
            right = [xxh3_128_digest(d.tobytes()) == c for d, c in zip(data, batch.column("content").to_pylist(), strict=True)]
            lists = pa.array([d.view(np.int64) for d in data], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "shingles"]).filter(pa.array(right))

    full = map_batches(texts.select("node", "content", "text"), run, "node long, shingles array<long>")
    return full.dropDuplicates(["node"])


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``pairs`` whose full shingle sets have at least ``percent`` per cent of their union in common."""
    both = pairs.select("a", "b").join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for i in range(batch.num_rows):
                left, right = (batch.column(name)[i].values.to_numpy() for name in ("set_a", "set_b"))
                common = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return map_batches(both.select("a", "b", "set_a", "set_b"), run, "a long, b long")


def shared_sizes(full: DataFrame) -> DataFrame:
    """``node``, its set's ``size`` and how many of its shingles occur in ``full`` more than once (``common``)."""
    once = full.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    once = once.agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("times")).where("times = 1")
    lone = once.groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    size = F.size("shingles")
    return full.join(lone, "node", "left").select("node", size.alias("size"), (size - F.coalesce("lone", F.lit(0))).alias("common"))


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; other columns are left out) linked by similar shingle sets.

    Two documents are linked if they have at least ``percent`` (80 or more)
    per cent of their shingles in common.  Returns a row for every row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, itself included) and ``kept``, true if that is its own id.  A
    text without words, or a null one, is linked with nothing.  Rows with the
    same id count as one document.  A row without id is linked only with equal
    sets; it gets their group's smallest id, else null, and is not kept.
    """
    if percent < 80:
        raise ValueError("the bands find all pairs only from 80 per cent on")
    marked = stage(signatures(docs, shingle_words), "signatures")
    groups = marked.where("content IS NOT NULL").groupBy("content")
    distinct = groups.agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("minima").alias("minima"))
    sets = stage(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    placed = sets.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = placed.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    met = stage(placed.join(shared, ["band", "bucket"]), "bucket-members")
    full = stage(full_sets(met.select("node").distinct(), sets, docs, shingle_words), "shingle-sets")
    # Sets can only share what occurs more than once, so those with too much of their own drop out.
    sizes = stage(shared_sizes(full).where(100 * F.col("common") >= percent * F.col("size")), "shared-sizes")
    members = stage(met.join(sizes, "node"), "candidates")

    # The member of a bucket with the least of its own stands for the text that the others were copied from.
    central = F.max(F.struct((F.col("common") / F.col("size")).alias("share"), "node")).getField("node")
    members = members.join(members.groupBy("band", "bucket").agg(central.alias("mate")), ["band", "bucket"])
    drawn = members.where("node <> mate").select(F.col("node").alias("a"), F.col("mate").alias("b")).distinct()
    nearest = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
    best = likely(drawn, sets, percent / 100).withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= FIRST_CHECKS)
    links = stage(confirmed(best, full, percent), "first-links")

    roots = component_of(links).withColumnRenamed("root", "part")
    named = members.join(roots, "node", "left").withColumn("part", F.coalesce("part", "node"))
    named = named.join(roots.toDF("mate", "main"), "mate", "left").withColumn("main", F.coalesce("main", "mate"))
    named = stage(named.select("band", "bucket", "node", "part", "main", "size", "common"), "bucket-parts")
    stray = named.where("part <> main").select("band", "bucket", *[F.col(name).alias(f"{name}_a") for name in ("node", "part", "size", "common")])
    across = stray.join(named, ["band", "bucket"]).where("part_a <> part AND (part = main OR node_a < node)")
    enough = (100 + percent) * F.least("common_a", "common") >= percent * (F.col("size_a") + F.col("size"))
    across = across.where(enough).select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct()
    links = links.unionByName(confirmed(likely(across, sets, percent / 100), full, percent))

    parts = sets.select("content", "node").join(component_of(links), "node", "left")
    parts = parts.select("content", F.coalesce("root", "node").alias("part"))
    worded = marked.where("content IS NOT NULL").select("doc_id", "n_shingles", "content")
    worded = with_least(worded.join(parts, "content"), "part", "doc_id", "head")
    wordless = marked.where("content IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("head"))
    named = stage(worded.select("doc_id", "n_shingles", "head").unionByName(wordless), "group-heads")
    # One id with several texts ties the groups of these texts together.
    heads = named.select("doc_id", "head").distinct()
    several = heads.groupBy("doc_id").agg(F.min("head").alias("a"), F.count("head").alias("n")).where("n > 1")
    roots = component_of(heads.join(several, "doc_id").select("a", F.col("head").alias("b")))
    out = join_small(named, roots.withColumnRenamed("node", "head"), "head", "left")
    out = out.withColumn("component_id", F.coalesce("root", "head"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
