"""The six attendance views.

The team of the first three views is the park's *tenant* (a team whose home
venue_id is the game's venue), not the home team: games at parks without a
tenant (neutral sites) vanish and a park with two tenants gives two rows per
game.  Fill rates divide by capacity as doubles and are null for a null or
zero capacity; they are neither rounded nor capped at 1.

Plans: the venue/tenant pairing is a small dimension join done once and
broadcast behind a size check.  Aggregating views fold games per venue before
that join, since the pairing only repeats a venue's rows per tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import local_date, promo_label, ratio
from turnstile.operators import join_small
from turnstile.plans.season import Season


def tenants(venues: DataFrame, teams: DataFrame) -> DataFrame:
    """Venue x tenant team pairs: venue_id, venue_name, capacity, team_id, team_name, abbr."""
    v = venues.select("venue_id", F.col("name").alias("venue_name"), "capacity")
    t = teams.where(F.col("venue_id").isNotNull()).select(
        "venue_id", "team_id", F.col("name").alias("team_name"), "abbr"
    )
    return v.join(t, "venue_id")


def attendance_ratio_daily_frame(games: DataFrame, venues: DataFrame, teams: DataFrame) -> DataFrame:
    g = games.select("game_dt", "game_dt_dow", "venue_id", "opponent_team_abbr", "attendance")
    rows = join_small(g, tenants(venues, teams), "venue_id")
    return rows.select(
        "game_dt",
        "game_dt_dow",
        "venue_id",
        "team_id",
        "venue_name",
        "team_name",
        "opponent_team_abbr",
        "abbr",
        "attendance",
        "capacity",
        ratio(F.col("attendance"), F.col("capacity")).alias("attendance_ratio"),
    ).orderBy("game_dt")


def attendance_ratio_avg_frame(games: DataFrame, venues: DataFrame, teams: DataFrame) -> DataFrame:
    per_venue = games.groupBy("venue_id").agg(F.avg("attendance").alias("avg_attendance"))
    rows = join_small(per_venue, tenants(venues, teams), "venue_id")
    return rows.select(
        "venue_id",
        "team_id",
        "venue_name",
        "team_name",
        "abbr",
        ratio(F.col("avg_attendance"), F.col("capacity")).alias("attendance_ratio"),
    ).orderBy(F.col("attendance_ratio").desc_nulls_last())


def min_max_attendance_ratio_frame(games: DataFrame, venues: DataFrame, teams: DataFrame) -> DataFrame:
    per_venue = (
        games.where(F.col("attendance") > 0)
        .groupBy("venue_id")
        .agg(F.min("attendance").alias("min_attendance"), F.max("attendance").alias("max_attendance"))
    )
    rows = join_small(per_venue, tenants(venues, teams), "venue_id")
    return (
        rows.select(
            "venue_id",
            "venue_name",
            "abbr",
            "capacity",
            "min_attendance",
            "max_attendance",
            ratio(F.col("min_attendance"), F.col("capacity")).alias("min_attendance_ratio"),
            ratio(F.col("max_attendance"), F.col("capacity")).alias("max_attendance_ratio"),
        )
        .dropDuplicates(["venue_id", "venue_name", "abbr", "capacity"])
        .orderBy(F.col("min_attendance_ratio").desc_nulls_last())
    )


def missing_attendance_data_frame(games: DataFrame) -> DataFrame:
    return games.where((F.col("attendance") == 0) & (F.col("canceled") == F.lit(False))).orderBy("game_dt")


def promotion_games(promotions: DataFrame, games: DataFrame) -> DataFrame:
    """Promotions joined to their team's games on the promotion's local date."""
    g = games.withColumn("local_date", local_date(F.col("game_dt_local"))).select(
        F.col("team_abbr").alias("g_team_abbr"),
        "local_date",
        "game_id",
        "game_dt_local",
        "game_dt_dow",
        "attendance",
        "opponent_team_abbr",
        "winner",
        "score",
        "opponent_score",
    )
    cond = (promotions["team_abbr"] == g["g_team_abbr"]) & (promotions["game_date_local"] == g["local_date"])
    return promotions.join(g, cond)


def events_and_scores_frame(promotions: DataFrame, games: DataFrame, venues: DataFrame) -> DataFrame:
    matched = promotion_games(promotions, games)
    v = venues.select("venue_id", "name", "capacity")
    rows = join_small(matched, v, "venue_id")
    return rows.select(
        "id",
        "venue_id",
        "name",
        "game_dt_local",
        "game_dt_dow",
        promo_label(F.col("short_desc"), F.col("event")).alias("event"),
        "attendance",
        "capacity",
        ratio(F.col("attendance"), F.col("capacity")).alias("attenance_pct"),
        "team_abbr",
        "opponent_team_abbr",
        "winner",
        "score",
        "opponent_score",
        (F.col("score") - F.col("opponent_score")).alias("run_diff"),
    ).orderBy("venue_id", "game_dt_local")


def revenue_with_attendance_frame(revenue: DataFrame, games: DataFrame) -> DataFrame:
    g = games.select("game_id", "attendance")
    return revenue.join(g, "game_id").select(
        "id",
        "game_id",
        "revenue",
        "attendance",
        ratio(F.col("revenue"), F.col("attendance")).alias("avg_revenue_per_seat"),
    )


VIEW_NAMES = [
    "attendance_ratio_daily",
    "attendance_ratio_avg",
    "min_max_attendance_ratio",
    "missing_attendance_data",
    "events_and_scores",
    "revenue_with_attendance",
]


def view_frames(teams: DataFrame, venues: DataFrame, games: DataFrame, promotions: DataFrame, revenue: DataFrame) -> dict:
    """The six views over the given tables, by name."""
    return {
        "attendance_ratio_daily": attendance_ratio_daily_frame(games, venues, teams),
        "attendance_ratio_avg": attendance_ratio_avg_frame(games, venues, teams),
        "min_max_attendance_ratio": min_max_attendance_ratio_frame(games, venues, teams),
        "missing_attendance_data": missing_attendance_data_frame(games),
        "events_and_scores": events_and_scores_frame(promotions, games, venues),
        "revenue_with_attendance": revenue_with_attendance_frame(revenue, games),
    }


def register_views(teams, venues, games, promotions, revenue) -> list[str]:
    """Register the six views as temporary views under their names."""
    for name, frame in view_frames(teams, venues, games, promotions, revenue).items():
        frame.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


# ---------------------------------------------------------------- jobs over a landing folder


def attendance_ratio_daily(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Fill rate of every game, credited to each tenant team of its park."""
    s = Season(spark, landing, as_of)
    return attendance_ratio_daily_frame(s.unnumbered_games, s.unnumbered_venues, s.unnumbered_teams)


def attendance_ratio_avg(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Average fill rate of each park per tenant, zero crowds included."""
    s = Season(spark, landing, as_of)
    return attendance_ratio_avg_frame(s.unnumbered_games, s.unnumbered_venues, s.unnumbered_teams)


def min_max_attendance_ratio(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Smallest and largest reported crowd per park and tenant, zero crowds excluded."""
    s = Season(spark, landing, as_of)
    return min_max_attendance_ratio_frame(s.unnumbered_games, s.unnumbered_venues, s.unnumbered_teams)


def missing_attendance_data(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Played games that report no crowd."""
    return missing_attendance_data_frame(Season(spark, landing, as_of).games)


def events_and_scores(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Each promotion with its game or games that local day."""
    s = Season(spark, landing, as_of)
    return events_and_scores_frame(s.promotions, s.unnumbered_games, s.unnumbered_venues)


def revenue_with_attendance(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Revenue of each game divided by its attendance."""
    s = Season(spark, landing, as_of)
    return revenue_with_attendance_frame(s.revenue, s.unnumbered_games)
