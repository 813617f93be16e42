"""Benchmark passages in documents, with built-in functions.

A window of a document is as long as a benchmark item and is only looked at
where it shares five words in a row with one, since it could not be similar
otherwise.  SimHash fingerprints of the windows' words meet those of the items
in a multi-index: both are cut into four blocks, and two fingerprints within
``RADIUS`` bits differ by at most three in one of them.  Items are listed under
all values up to two bits away, windows look under those up to one bit away, so
every pair within the radius meets.  The weighted similarity of the five-word
shingles then decides.

Equal windows of different documents are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.naming import named_rows
from turnstile.operators import join_small
from turnstile.session import stage

SHINGLE = 5
LEAST_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 4, 16
ITEM_FLIPS, WINDOW_FLIPS = 2, 1
RADIUS = BLOCKS * (ITEM_FLIPS + WINDOW_FLIPS + 1) - 1


def word_hashes(text: Column) -> Column:
    """A hash of each word: runs of letters, marks and digits in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(words: str) -> Column:
    """A hash of each run of five elements of the array column ``words``."""
    full = F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))
    return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)])), 1, full)


def simhash(words: str) -> Column:
    """A fingerprint whose bits are those that more than half of the hashes in ``words`` have."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft("
        f"CAST(2 * aggregate({words}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({words}) AS BIGINT), b))"
    )


def block_values(bits: str, flips: int) -> Column:
    """Structs (``block``, ``value``) of all values that differ from a block of ``bits`` by at most ``flips`` bits."""
    near = f"array({', '.join(f'{m}L' for m in range(1 << BLOCK_BITS) if m.bit_count() <= flips)})"
    return F.expr(
        f"flatten(transform(sequence(0, {BLOCKS - 1}), k -> transform({near}, m -> named_struct("
        f"'block', k, 'value', (shiftrightunsigned({bits}, k * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}L) ^ m))))"
    )


def counted(grams: str) -> Column:
    """Each hash with the number of its occurrence, which makes a set of a list with repeats."""
    return F.expr(f"transform({grams}, (g, i) -> named_struct('g', g, 'n', size(filter(slice({grams}, 1, i + 1), x -> x = g))))")


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are left out.  There is one row per document and
    item, for the most similar window; ``first_word`` counts from 0.  Nothing
    is returned for texts that are null or have under five words, for items of
    under five words, and for rows without ``doc_id``, which could not be
    named.  Repeated rows and ids give the same result as one.
    """
    known = items.select("item_id", word_hashes(F.col("text")).alias("item_words")).where(F.size("item_words") >= SHINGLE)
    known = known.distinct().withColumn("item_shingles", shingles("item_words")).withColumn("item_bits", simhash("item_words"))
    known = stage(known, "benchmark-items")
    item_places = known.select(
        F.size("item_words").alias("length"), F.posexplode("item_shingles").alias("at", "shingle")
    ).distinct()

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = texts.select("doc_id", word_hashes(F.col("text")).alias("words"))
    grams = hashed.select("doc_id", F.size("words").alias("total"), F.posexplode(shingles("words")).alias("place", "shingle"))
    start = F.greatest(F.least(F.col("place") - F.col("at"), F.col("total") - F.col("length")), F.lit(0))
    touched = join_small(grams, item_places, "shingle").select("doc_id", F.struct(start.alias("start"), "length").alias("window"))
    by_doc = stage(touched.groupBy("doc_id").agg(F.collect_set("window").alias("windows")), "benchmark-touched")

    # The few documents concerned are picked by their ids first, so that no other text is shuffled.
    concerned = join_small(texts, by_doc.select("doc_id"), "doc_id", "left_semi")
    words = concerned.join(by_doc, "doc_id").select("doc_id", "windows", word_hashes(F.col("text")).alias("words"))
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), F.slice("words", w["start"] + 1, w["length"]).alias("words")))
    # The size is selected so that the words are worked out once for a row, not once for each window.
    windows = words.select("doc_id", F.size("words").alias("total"), F.explode(cut).alias("window"))
    windows = windows.where("total > 0").select("doc_id", "window.start", "window.words")
    windows = stage(windows.withColumn("content", F.xxhash64("words")), "benchmark-windows")

    contents = windows.groupBy("content").agg(F.first("words").alias("words"))
    contents = stage(contents.withColumn("bits", simhash("words")).withColumn("shingles", shingles("words")), "window-contents")
    listed = known.select(
        "item_id", "item_bits", "item_shingles", F.explode(block_values("item_bits", ITEM_FLIPS)).alias("key")
    )
    asked = contents.select("content", "bits", "shingles", F.explode(block_values("bits", WINDOW_FLIPS)).alias("key"))
    near = asked.join(listed, "key").where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    near = near.select("content", "shingles", "item_id", "item_shingles").distinct()
    sets = near.select("content", "item_id", counted("shingles").alias("a"), counted("item_shingles").alias("b"))
    similarity = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    similar = sets.select("content", "item_id", similarity.alias("similarity")).where(F.col("similarity") >= LEAST_SIMILARITY)

    found = windows.select("doc_id", "start", "content", F.size("words").alias("n_words")).join(similar, "content")
    best = F.max_by(F.struct("similarity", "start", "n_words"), F.struct("similarity", -F.col("start"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        "best.similarity",
        F.col("best.start").cast("long").alias("first_word"),
        F.col("best.n_words").cast("long").alias("n_words"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, those without an id too; all columns stay."""
    named = named_rows(docs)
    found = stage(benchmark_matches(named, items).select("doc_id").distinct(), "benchmark-leaks")
    return join_small(named, found, "doc_id", "left_anti").select("row.*")
