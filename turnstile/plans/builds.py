"""Build jobs over a landing folder: roster, teams, venues, games, promotions, revenue,
and the flat unfiltered view of all schedule snapshots.

Each job takes ``(spark, landing)`` and returns a DataFrame; games-based jobs
also take ``as_of``, the fetch-time cut-off of the snapshots to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import dimensions, games
from turnstile.plans.season import Season
from turnstile.sources import read_schedule_events, read_team_index


def team_roster(spark: SparkSession, landing: str) -> DataFrame:
    """The roster of teams to refresh: one row per rostered entry of each league index document."""
    return dimensions.roster_rows(read_team_index(spark, landing))


def teams_build(spark: SparkSession, landing: str) -> DataFrame:
    """The teams table from rostered team documents, first fetched document per team winning."""
    return Season(spark, landing).teams


def venues_build(spark: SparkSession, landing: str) -> DataFrame:
    """The venues table: team-document parks then hand-kept neutral sites, first record winning."""
    return Season(spark, landing).venues


def games_build(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """The checked games table: one home-side row per settled game, first snapshot winning."""
    return Season(spark, landing, as_of).games


def away_side_recovery(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Played games that the games table misses because only the away team's schedule was fetched after they ended."""
    s = Season(spark, landing, as_of)
    return games.away_side_games(s.schedule_events, s.team_abbrs, s.name_lookup, s.zone_lookup, as_of)


def promotions_load(spark: SparkSession, landing: str) -> DataFrame:
    """The promotions table from the hand-kept file, first listing per key winning."""
    return Season(spark, landing).promotions


def revenue_load(spark: SparkSession, landing: str) -> DataFrame:
    """The revenue table from the hand-kept file, first listing per game winning."""
    return Season(spark, landing).revenue


def schedule_flatten(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed schedule snapshot unnested into one flat row per competition, unfiltered."""
    comps = games.competitions(read_schedule_events(spark, landing))
    competitors = F.col("comp.competitors")

    def side_abbr(side: str):
        return F.get(F.filter(competitors, lambda c: c["homeAway"] == F.lit(side)), 0)["team"]["abbreviation"]

    return comps.select(
        "schedule_abbr",
        "fetched_at",
        "game_id",
        "comp_pos",
        "game_dt",
        "short_name",
        F.col("comp.venue.fullName").alias("venue_name"),
        F.col("comp.attendance").alias("attendance"),
        F.col("comp.neutralSite").alias("neutral_site"),
        side_abbr("home").alias("home_abbr"),
        side_abbr("away").alias("away_abbr"),
        F.coalesce(F.size(competitors), F.lit(0)).cast("int").alias("n_competitors"),
    )
