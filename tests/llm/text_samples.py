"""Documents made up for the tests, odd rows among them."""

from __future__ import annotations

from random import Random

SCHEMA = "doc_id long, text string, lang string, n_words string, row int, at int"


def prose(seed: int, words: int, line: int = 12) -> str:
    """Sentences of random words, ``line`` words to a line."""
    r = Random(seed)
    found = ["".join(r.choices("abcdefghilmnoprstu", k=r.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + line]).capitalize() + "." for i in range(0, words, line))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: null, empty, blank, long, repeated and non-ASCII ones, and near copies."""
    long = prose(1, 20_000)
    page = prose(2, 300)
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "word"), (5, "two Words"), (6, long), (7, page), (8, page), (8, page),
        (9, page.replace(" ", "  ", 3)), (10, page + " end"), (11, "Straße naïve 日本語 \U0001f600 " * 30), (12, "same line\n" * 80),
        (13, "a b c İstanbul ſ K <|endoftext|> </w> [UNK]"), (None, prose(3, 80)), (None, None),
        (14, "All Rights\nReserved. CC-BY cc by; GNU General Public License, general public license"),
        (15, "### $$$ %% && ||\n" * 20 + prose(4, 100)), (16, "x" * 5000), (17, "a b c a b c a b c " * 9),
    ]


def odd_documents(spark):
    """The odd texts, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "n", 1, 2) for i, t in odd_texts()], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
