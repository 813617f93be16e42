"""Conform the hand-kept promotion and revenue files into tables.

Both files are CSV text.  Ids are integer text (rows without one are
dropped); the first listing of a key in file order counts and later ones are
ignored, even when they differ; surrogate ids number the kept rows in file
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import blank_to_null, integer_text, revenue_text
from turnstile.operators import assign_ids, first_per_key

PROMOTION_KEY = ["team_abbr", "game_date_local", "event"]
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def date_text(text):
    """``YYYY-MM-DD`` text -> date; anything else (or an impossible day) -> null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def promotion_rows(promotions_text: DataFrame) -> DataFrame:
    """Typed promotion rows in file order, before the key rule (a ``row_number`` is carried)."""
    carried = ["row_number"] if "row_number" in promotions_text.columns else []
    return promotions_text.select(
        *carried,
        "file_order",
        integer_text(F.col("venue_id")).alias("venue_id"),
        blank_to_null(F.col("team_abbr")).alias("team_abbr"),
        date_text(F.col("game_date_local")).alias("game_date_local"),
        blank_to_null(F.col("event")).alias("event"),
        blank_to_null(F.col("short_desc")).alias("short_desc"),
    ).where(F.col("venue_id").isNotNull())


def promotions_load(promotions_text: DataFrame) -> DataFrame:
    """The promotions table: first row per (team_abbr, game_date_local, event), nulls equal."""
    kept = first_per_key(promotion_rows(promotions_text), PROMOTION_KEY, ["file_order"])
    return assign_ids(kept, ["file_order"]).select(
        "id", "venue_id", "team_abbr", "game_date_local", "event", "short_desc"
    )


def revenue_rows(revenue_text_df: DataFrame) -> DataFrame:
    return revenue_text_df.select(
        "file_order",
        integer_text(F.col("game_id")).alias("game_id"),
        revenue_text(F.col("revenue")).alias("revenue"),
    ).where(F.col("game_id").isNotNull())


def revenue_load(revenue_text_df: DataFrame) -> DataFrame:
    """The revenue table: first row per game_id; rows for unknown games are kept."""
    kept = first_per_key(revenue_rows(revenue_text_df), ["game_id"], ["file_order"])
    return assign_ids(kept, ["file_order"]).select("id", "game_id", "revenue")
