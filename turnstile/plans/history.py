"""Games of earlier years from an outside game log, merged with those of the feed.

The log is headed CSV and knows no game ids or start times.  A line and a game
are the same when local date, both teams and the number of the game among
those of that day agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import integer_text, local_date
from turnstile.plans.hand import date_text
from turnstile.plans.season import Season
from turnstile.session import new_scratch_path
from turnstile.sources.files import read_headed_csv

MATCH = ["local_date", "team_abbr", "opponent_team_abbr", "game_number"]


def numbered_games(games: DataFrame) -> DataFrame:
    """Games with their local date and their number among the day's games of the same two teams."""
    dated = games.withColumn("local_date", local_date(F.col("game_dt_local")))
    return dated.withColumn("game_number", F.row_number().over(Window.partitionBy(*MATCH[:3]).orderBy("game_dt", "game_id")))


def read_game_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's lines: the columns of ``MATCH`` and ``attendance``, in any order."""
    lines = read_headed_csv(spark, path, [*MATCH, "attendance"])
    return lines.select(
        date_text(F.col("local_date")).alias("local_date"), "team_abbr", "opponent_team_abbr",
        integer_text(F.col("game_number"), "int").alias("game_number"), integer_text(F.col("attendance"), "int").alias("attendance"),
    )


def merge_game_log(games: DataFrame, log: DataFrame) -> DataFrame:
    """One row per game of the feed or the log, with the crowd that each of them reports (nulls equal nulls)."""
    feed = numbered_games(games).select(*MATCH, "game_id", F.col("attendance").alias("feed_attendance")).alias("feed")
    lines = log.select(*MATCH, F.col("attendance").alias("log_attendance")).alias("log")
    same = [F.col(f"feed.{name}").eqNullSafe(F.col(f"log.{name}")) for name in MATCH]
    return feed.join(lines, same, "full").select(
        *[F.coalesce(f"feed.{name}", f"log.{name}").alias(name) for name in MATCH], "game_id", "feed_attendance", "log_attendance"
    )


def history_import(spark: SparkSession, landing: str, log: str, feed_from: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the feed's games since ``feed_from`` (a local date) merged with the game log at the path ``log``; returns them."""
    path = out or new_scratch_path(spark, "merged-games")
    games = Season(spark, landing, as_of, all_seasons=True).unnumbered_games
    since = games.where(F.coalesce(local_date(F.col("game_dt_local")) >= F.lit(feed_from).cast("date"), F.lit(True)))
    merge_game_log(since, read_game_log(spark, log)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
