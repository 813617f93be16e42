"""Text helpers for feed notes and hand-kept CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that Unicode does not class as white space.
_VISIBLE = r"(?U)\S"


def join_notes(headlines: Column) -> Column:
    """Join the non-null headlines (an array of strings) with a newline.

    Absent, empty or white-space-only notes give null; otherwise the text is
    kept untrimmed.
    """
    joined = F.array_join(headlines, "\n")
    return F.when(joined.rlike(_VISIBLE), joined)


def blank_to_null(text: Column) -> Column:
    """The empty string becomes null; anything else, a single space included, stays."""
    return F.when(text != F.lit(""), text)


def flag_text(text: Column) -> Column:
    """Hand-kept flag text: ``True``/``1`` -> true, ``False``/``0`` -> false, else null."""
    return (
        F.when(text.isin("True", "1"), F.lit(True))
        .when(text.isin("False", "0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def promo_label(short_desc: Column, event: Column) -> Column:
    """The short description unless it is null or empty, else the full event text."""
    return F.coalesce(F.when(short_desc != F.lit(""), short_desc), event)
