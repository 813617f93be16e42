"""Line-first cleaning with built-in functions.

Every line is judged by itself: lines full of symbols, navigation bars, shouted
lines, known boilerplate and repeats of an earlier line are removed.  A
document that loses too much of its text that way is rejected, and so is one
that is very short or mostly repeats itself.  All work happens inside a row, so
nothing is shuffled; repeated word windows are found by sorting their hashes,
which keeps long documents affordable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A document is rejected if its removed lines hold more than this share of its characters.
MOST_REMOVED = 0.4

# A line fails if more than this share of its words ends in such marks.
MARKED_SHARE = 0.3
MARKS = r"[#*$%&|<>=~^{}\[\]\\»›•]+(?=\s|$)|[!?]{2,}"
# Phrases of page furniture; a line of at most this many characters that has one is removed.
FURNITURE_CHARS = 300
FURNITURE = (
    r"(?i)accept (all )?cookies|uses cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|sign up for our newsletter"
    r"|skip to (main )?content|back to top|share (this|on) (facebook|twitter|page|article)|lorem ipsum"
    r"|click here to|log ?in to (comment|continue)|read more (»|›|>)"
)

# A navigation bar: at least two separators between labels of few words, and no end of a sentence.
SEPARATORS = r"\s[|·•»›>/](?=\s)"
LABEL_WORDS = 4
SENTENCE_END = r"[.!?…。][\"'”’)\]]*\s*$"
# A shouted line has capitals and no other letters.
SHOUTED = r"^[^\p{Ll}\p{Lo}]*\p{Lu}{2}[^\p{Ll}\p{Lo}]*$"
# A label of a menu with one label a line: up to three words without a mark at the end.  Three in a row are a menu,
# and a headline right beside them goes with it.
LABEL_CHARS = 60
LABEL = r"^\s*(?:\S+\s+){0,2}\S*[^\s.,:;!?…。]\s*$"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text")


def removed_chars(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose."""
    words = F.size(F.split(line, GAP))
    marks = F.size(F.split(line, MARKS)) - 1
    labels = F.size(F.split(line, SEPARATORS))
    menu = (labels > 2) & (words < (LABEL_WORDS + 1) * labels) & ~line.rlike(SENTENCE_END)
    furniture = (F.length(line) <= FURNITURE_CHARS) & line.rlike(FURNITURE)
    return (marks <= MARKED_SHARE * words + 1) & ~menu & ~line.rlike(SHOUTED) & ~furniture


def in_a_row(flags: str, i: Column) -> Column:
    """Whether flag ``i`` of an array column is one of three or more neighbours that are set."""
    before2, before, here, after, after2 = (F.coalesce(F.get(flags, i + k), F.lit(False)) for k in range(-2, 3))
    return here & ((before & (before2 | after)) | (after & after2))


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """Measure, clean and judge every row of ``docs`` by its whole ``text``.

    Adds ``n_words``, ``word_chars`` (their characters), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier one),
    ``n_repeat_words`` (words in three-word windows that the text has more
    than once), ``base_failed`` (under 50 words, or over half of them
    repeated), ``clean_text`` (the lines that pass, null if the text is null)
    and ``kept``.  Columns of ``docs`` with these names are replaced, all
    others stay.  A null or empty text has no words and is not kept.
    """
    given = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), given.alias("given"))
    split = own.select(
        "row",
        "given",
        F.array_remove(F.split("given", GAP), "").alias("words"),
        F.filter(F.split("given", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = split.select(
        "row",
        "given",
        "lines",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.slice(
            F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
            1,
            F.greatest(F.size("words") - 2, F.lit(0)),
        ).alias("windows"),
        F.array_distinct("lines").alias("distinct_lines"),
    )
    # Windows in the order of their hashes: equal ones are neighbours, and each remembers its place.
    labelled = hashed.withColumn("is_label", F.transform("distinct_lines", lambda line: (F.length(line) <= LABEL_CHARS) & line.rlike(LABEL)))
    sorted_windows = labelled.withColumn(
        "windows",
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.array().cast("array<struct<h:bigint,at:int>>")).otherwise(
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        ),
    )
    repeated = sorted_windows.withColumn(
        "repeated",
        F.sort_array(
            F.transform(
                F.filter(
                    "windows",
                    lambda w, i: F.coalesce(w["h"] == F.get("windows", i - 1)["h"], F.lit(False))
                    | F.coalesce(w["h"] == F.get("windows", i + 1)["h"], F.lit(False)),
                ),
                lambda w: w["at"],
            )
        ),
    ).withColumn("good_lines", F.filter("distinct_lines", lambda line, i: line_passes(line) & ~in_a_row("is_label", i)))
    # Each repeated window covers three words, less those that the window before it covers.
    covered = F.aggregate(
        "repeated",
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda acc, at: F.struct(at.alias("last"), (acc["words"] + F.least(at - acc["last"], F.lit(3))).alias("words")),
    )["words"]
    measured = repeated.select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        removed_chars(F.col("given"), SYMBOLS + "+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("distinct_lines")).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.array_join("good_lines", "\n").alias("clean_text"),
        F.length(F.array_join("lines", "\n")).alias("all_chars"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length("clean_text") >= (1 - MOST_REMOVED) * F.col("all_chars")
    # The row number is always there.  It keeps the optimizer from moving a later filter on the verdict below the
    # projections above, where the arrays would be worked out again for each of their elements.
    settled = F.monotonically_increasing_id() >= 0
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough & settled)
    judged = judged.withColumn("clean_text", F.when(F.col("row")["text"].isNotNull(), F.col("clean_text")))
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in MEASURES], *MEASURES)
