"""Games of all seasons, and what compares seasons.

The archive stores each season in a folder of its own, so one can be rebuilt
without touching the others.  A season is the year of a game's local date,
whichever landed table the game came from.  The schedule landings themselves
can be compacted to one row per distinct state of an entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from turnstile import schemas
from turnstile.functions import local_date, parse_instant, ratio
from turnstile.plans.games import SETTLE_BUFFER
from turnstile.plans.season import Season
from turnstile.plans.store import Store
from turnstile.session import new_scratch_path, stage
from turnstile.sources import read_schedule_events

SEASON_GAMES = StructType([StructField("season", IntegerType())] + [f for f in schemas.GAMES if f.name != "id"])


class Archive(Store):
    """Stored games, one table per season named ``season=<year>``."""

    def schema(self, table: str) -> StructType:
        return SEASON_GAMES

    def read_all(self) -> DataFrame:
        """The games of all stored seasons."""
        tables = {load.rpartition("/gen=")[0].rpartition("/")[2] for load in self.loads("season=*")}
        folders = [load for table in sorted(tables) for load in self.loads(table, str(self.generation(table)))]
        reader = self.spark.read.schema(SEASON_GAMES)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], SEASON_GAMES)


def season_games(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Games of all landed seasons with their ``season``."""
    games = Season(spark, landing, as_of, all_seasons=True).unnumbered_games
    return games.withColumn("season", F.year(local_date(F.col("game_dt_local"))))


def write_seasons(spark: SparkSession, landing: str, archive: Archive, as_of=None) -> None:
    """Replace every season that the inputs hold."""
    games = stage(season_games(spark, landing, as_of), "season-games")
    # One entry per year of play.
    for row in games.select("season").distinct().orderBy("season").collect():
        archive.replace(f"season={row.season}", games.where(F.col("season") == row.season))


def rebuild_season(spark: SparkSession, landing: str, archive: Archive, season: int, as_of=None) -> None:
    """Replace the stored games of one season by what the inputs give now; the others stay as stored."""
    archive.replace(f"season={season}", season_games(spark, landing, as_of).where(F.col("season") == season))


def season_archive(spark: SparkSession, landing: str, store: str | None = None, as_of=None, season: int | None = None) -> DataFrame:
    """Store the games of all seasons apart by season, then rebuild ``season`` alone if it is given; returns the archive.

    A stopped run leaves every season as it was or as it should be, and is
    finished by running it again.
    """
    archive = Archive(spark, store or new_scratch_path(spark, "archive"))
    write_seasons(spark, landing, archive, as_of)
    if season is not None:
        rebuild_season(spark, landing, archive, season, as_of)
    return archive.read_all()


def compact_schedules(schedule_events: DataFrame) -> DataFrame:
    """One row per distinct ``schedule_abbr``, whole ``event`` and ``settled``, with its fetches.

    ``settled`` tells whether the game was over when the schedule was fetched
    (null without a readable date).  With ``first_fetched_at`` as fetch time
    the games build gives the same games from these rows, whatever its
    cut-off.
    """
    settled = parse_instant(F.col("event.date")) + F.lit(SETTLE_BUFFER) <= F.col("fetched_at")
    return schedule_events.groupBy("schedule_abbr", "event", settled.alias("settled")).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"), F.count(F.lit(1)).alias("n_snapshots")
    )


def schedule_compaction(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Write the compacted schedule landings with their whole events to ``out``; returns them without the events."""
    path = out or new_scratch_path(spark, "compacted-schedules")
    compact_schedules(read_schedule_events(spark, landing)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(
        "schedule_abbr", F.col("event.id").alias("event_id"), "settled", "first_fetched_at", "last_fetched_at", "n_snapshots"
    )


def attendance_pace_frame(games: DataFrame) -> DataFrame:
    """Season-to-date home crowds of each team next to those of its earlier seasons on the same month and day."""
    day = local_date(F.col("game_dt_local"))
    days = games.groupBy("team_id", day.alias("local_date")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.coalesce(F.col("attendance").cast("long"), F.lit(0))).alias("attendance")
    )
    days = days.withColumn("season", F.year("local_date")).withColumn("day", F.date_format("local_date", "MMdd"))
    so_far = Window.partitionBy("team_id", "season").orderBy("day")
    days = stage(days.withColumns({name: F.sum(name).over(so_far) for name in ("games", "attendance")}), "home-days")

    seasons = days.select("team_id", F.col("season").alias("prior_season")).distinct()
    asked = days.join(seasons, "team_id").where("prior_season < season").withColumn("asked", F.lit(1))
    known = days.select(
        "team_id", F.col("season").alias("prior_season"), "day", F.lit(0).alias("asked"),
        F.col("games").alias("prior_games"), F.col("attendance").alias("prior_attendance"),
    )
    # Days of the earlier season come before questions about the same day.
    until = Window.partitionBy("team_id", "prior_season").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(known, allowMissingColumns=True).withColumns(
        {name: F.coalesce(F.last(name, ignorenulls=True).over(until), F.lit(0)) for name in ("prior_games", "prior_attendance")}
    )
    return found.where("asked = 1").select(
        "team_id", "season", "local_date", F.col("games").alias("games_to_date"), F.col("attendance").alias("attendance_to_date"),
        "prior_season", F.col("prior_games").alias("prior_games_to_date"), F.col("prior_attendance").alias("prior_attendance_to_date"),
        ratio(F.col("attendance"), F.col("prior_attendance")).alias("pace"),
    )


def attendance_pace(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Each team's season-to-date home attendance against the same date of every earlier season."""
    return attendance_pace_frame(Season(spark, landing, as_of, all_seasons=True).unnumbered_games)
