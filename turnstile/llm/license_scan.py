"""License notices found by diagonal voting, with built-in functions.

Templates are the telling sentences of known notices.  Every pair of
neighbouring words of every document is hashed and joined with the pairs of
the templates.  A hit at word ``p`` of the document and ``q`` of the template
votes for the diagonal ``p - q``, where the template would begin.  A phrase
that stands there word for word gets the votes of all its pairs.  Inserted or
missing words move the rest of a notice to a neighbouring diagonal, so nearby
diagonals are counted together.

An edited word costs at most two pairs, so every span within the allowed edits
has enough votes to be looked at.  Its words are then compared with those of
the template: few may differ, and none that tells one license from another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# After lower-casing, words are runs of 0-9, a-z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are reported wherever they stand, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Wording that identifies a license, with the label it gives.
NOTICES = (
    ("under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("apache license version 2 0", "apache-2.0"),
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu general public license as published by the free software foundation either version 2", "gpl-2.0"),
    ("gnu general public license as published by the free software foundation either version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license version 2 0", "mpl-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under cc by 4 0", "cc-by-4.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("licensed under cc by nd 4 0", "cc-by-nd-4.0"),
    ("creative commons attribution 4 0 international license", "cc-by-4.0"),
    ("creative commons attribution noncommercial 4 0 international license", "cc-by-nc-4.0"),
    ("creative commons attribution sharealike 4 0 international license", "cc-by-sa-4.0"),
    ("dedicated to the public domain", "public-domain"),
)
# Words that tell licenses apart: a notice has to have the same ones as its template, in the same order.
TELLING = (
    "affero", "apache", "cc", "commons", "domain", "gnu", "lesser", "mit", "mozilla",
    "nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike", "0", "1", "2", "3", "4", "5",
)
# Diagonals this far apart are counted together, and one word may be edited for every so many of a notice.
NEIGHBOURING = 2
WORDS_PER_EDIT = 5


def lower_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_pairs(words: str) -> Column:
    """Hash of each word of the array column ``words`` with the next one."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def template_pairs(spark) -> DataFrame:
    """One row per pair of words of every template, and one that matches the mark of each document."""
    rows = [(i, phrase, label, True) for i, (phrase, label) in enumerate(BASE_PHRASES.items())]
    rows += [(len(rows) + i, phrase, label, False) for i, (phrase, label) in enumerate(NOTICES)]
    rows.append((-1, None, None, False))
    templates = spark.createDataFrame(rows, "template int, phrase string, label string, base boolean")
    words = templates.withColumn("template_words", F.split("phrase", " "))
    length = F.coalesce(F.size("template_words"), F.lit(0)).alias("length")
    pairs = words.select("template", "phrase", "label", "base", length, F.posexplode_outer(word_pairs("template_words")).alias("at", "pair"))
    mark = F.col("template") == -1
    return pairs.where(mark | (F.col("at") < F.col("length") - 1)).withColumns(
        {"at": F.when(mark, -1).otherwise(F.col("at")), "pair": F.when(mark, 0).otherwise(F.col("pair"))}
    )


def edits(span: Column, template: Column) -> Column:
    """Words to insert, remove or replace to turn one array into the other; each word of ``template`` stands for a letter."""

    def letters(words: Column) -> Column:
        return F.array_join(F.transform(words, lambda word: F.char(F.lit(64) + F.array_position(template, word))), "")

    return F.levenshtein(letters(span), letters(template))


def telling(words: Column) -> Column:
    return F.filter(words, lambda word: word.isin(*TELLING))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license phrases in every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Returns a row for every row: ``doc_id``, ``n_words``, ``n_base`` (places
    of the base phrases), ``first_word`` and ``last_word`` (the smallest and
    largest word number where one starts, else null), ``base_labels``,
    ``labels`` (those of recognised notices too; both distinct, sorted and
    joined by commas, else empty) and ``score``, the share of words that agree
    in the best match, 0 without any.  A null or empty text has no words.
    """
    # The first element marks the document itself, so that one without any hit keeps its row.
    marked = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), lower_words(F.col("text")).alias("words")
    ).select("row", "doc_id", "words", F.size("words").alias("n_words"), F.concat(F.array(F.lit(0).cast("long")), word_pairs("words")).alias("pairs_found"))
    placed = marked.select("row", "doc_id", "words", "n_words", F.posexplode("pairs_found").alias("place", "pair"))
    hits = placed.join(F.broadcast(template_pairs(docs.sparkSession)), "pair").where((F.col("place") == 0) == (F.col("template") == -1))
    diagonal = F.col("place") - 1 - F.col("at")
    # The words around a possible notice go along with its votes, so that no text is read again to verify it.
    left = F.greatest(diagonal - NEIGHBOURING, F.lit(0))
    around = F.array_join(F.slice("words", left + 1, F.col("length") + 2 * NEIGHBOURING), " ")
    about = ("row", "doc_id", "n_words", "template", "phrase", "label", "base", "length")
    votes = hits.groupBy(*about, diagonal.alias("diagonal"), F.when(~F.col("base") & (F.col("template") >= 0), around).alias("around")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    in_place = F.col("base") & (F.col("votes") == F.col("length") - 1)

    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-NEIGHBOURING, NEIGHBOURING)
    merged = votes.withColumns(
        {"total": F.sum("votes").over(near), "first": F.min("first").over(near), "last": F.max("last").over(near)}
    )
    allowed = F.floor(F.col("length") / WORDS_PER_EDIT)
    template = F.split("phrase", " ")
    start = F.col("first") - F.greatest(F.col("diagonal") - NEIGHBOURING, F.lit(0))
    span = F.slice(F.split("around", " "), start, F.col("last") - F.col("first") + 2)
    enough = F.col("around").isNotNull() & (F.col("total") >= F.col("length") - 1 - 2 * allowed)
    apart = F.when(enough, F.when(telling(span) == telling(template), edits(span, template)))
    judged = merged.withColumn("edits", F.when(in_place, 0).otherwise(apart))
    found = F.col("edits") <= allowed

    def joined(where: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")

    return judged.groupBy("row", "doc_id", F.col("n_words").cast("long").alias("n_words")).agg(
        F.count(F.when(in_place, 1)).alias("n_base"),
        F.min(F.when(in_place, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(in_place, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(in_place).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, 1 - F.col("edits") / F.col("length"))), F.lit(0.0)).alias("score"),
    ).drop("row")
