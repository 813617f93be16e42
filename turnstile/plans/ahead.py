"""Looking ahead: games to come, and schedules to fetch next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import integer_text, local_date, local_iso, local_weekday, parse_instant, promo_label
from turnstile.operators import first_per_key, join_small
from turnstile.plans import games, hand
from turnstile.plans.games import SETTLE_BUFFER
from turnstile.plans.season import Season
from turnstile.session import stage


def side(competition: Column, home: bool) -> Column:
    """The competitor marked as home, or the first other one."""
    at_home = F.filter(competition["competitors"], lambda c: c["homeAway"].eqNullSafe("home") == F.lit(home))
    return F.get(at_home, 0)


def last_item(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def coming_games(season: Season, as_of) -> DataFrame:
    """Games that start after ``as_of`` as the latest snapshot shows them, with venue and local time where known."""
    now = games.as_of_column(as_of)
    rows = season.schedule_events.where(F.col("fetched_at") <= now)
    rows = join_small(rows, season.team_abbrs.select(F.col("abbr").alias("schedule_abbr")), "schedule_abbr", "left_semi")
    competition = last_item(F.col("event.competitions"))
    shown = rows.select(
        integer_text(F.col("event.id")).alias("game_id"),
        parse_instant(F.col("event.date")).alias("game_dt"),
        competition["venue"]["fullName"].alias("venue_name"),
        integer_text(side(competition, True)["id"]).alias("team_id"),
        side(competition, True)["team"]["abbreviation"].alias("team_abbr"),
        side(competition, False)["team"]["abbreviation"].alias("opponent_team_abbr"),
        (F.size("event.competitions") > 0).alias("has_competition"),
        (-F.unix_micros("fetched_at")).alias("age"),
        "landing_pos",
    ).where("game_id IS NOT NULL")
    # A game that its latest snapshot puts into the past is not to come, so the choice is made before the filter.
    latest = first_per_key(shown, ["game_id"], ["age", "landing_pos.file", "landing_pos.row"])
    coming = games.with_venue_and_zone(latest.where(F.col("has_competition") & (F.col("game_dt") > now)), season.name_lookup, season.zone_lookup)
    zone = F.when(F.col("zone_ok"), F.col("timezone"))
    return coming.withColumns({"game_dt_local": local_iso(F.col("game_dt"), zone), "game_dt_dow": local_weekday(F.col("game_dt"), zone)})


def promotion_days(promotions_text: DataFrame) -> DataFrame:
    """The labels of each team's promotions of a day, in the order of the file, a line each."""
    kept = first_per_key(hand.promotion_rows(promotions_text), hand.PROMOTION_KEY, ["file_order"])
    labelled = kept.withColumn("label", promo_label(F.col("short_desc"), F.col("event"))).where("label IS NOT NULL")
    listed = F.array_sort(F.collect_list(F.struct("file_order", "label")))["label"]
    return labelled.groupBy("team_abbr", F.col("game_date_local").alias("day")).agg(F.array_join(listed, "\n").alias("promotions"))


def upcoming_games(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Games to come: local start, promotions of the day, and the mean crowd of the home team's games so far.

    ``as_of`` is the present instant (None: now).
    """
    as_of = F.current_timestamp() if as_of is None else as_of
    season = Season(spark, landing, as_of)
    usual = season.unnumbered_games.where("attendance > 0").groupBy("team_id").agg(F.avg("attendance").alias("usual_attendance"))
    coming = coming_games(season, as_of).withColumn("day", local_date(F.col("game_dt_local")))
    told = join_small(coming.join(promotion_days(season.hand("promotions")), ["team_abbr", "day"], "left"), usual, "team_id", "left")
    return told.select(
        "game_id", "game_dt", "game_dt_local", "game_dt_dow", "venue_id", "team_id", "team_abbr", "opponent_team_abbr",
        "promotions", "usual_attendance",
    )


def refetch_plan(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Teams whose schedule was never fetched, or lacks the result of home games that must be over.

    Start and home team of a game come from the latest snapshot that tells
    both, whichever team's schedule it is from.  ``as_of`` is the present
    instant (None: now).
    """
    return due_fetches(Season(spark, landing), F.current_timestamp() if as_of is None else as_of)


def due_fetches(season: Season, as_of) -> DataFrame:
    """The rows of ``refetch_plan`` at the instant ``as_of``."""
    now = games.as_of_column(as_of)
    start = parse_instant(F.col("event.date"))
    hosts = F.transform("event.competitions", lambda c: side(c, True)["team"]["abbreviation"])
    rows = season.schedule_events.where(F.col("fetched_at") <= now).select(
        "schedule_abbr", "fetched_at", "landing_pos", F.col("event.id").alias("event_id"), start.alias("start"),
        last_item(F.filter(hosts, lambda abbr: abbr.isNotNull())).alias("home_abbr"),
        (F.coalesce(F.size("event.competitions"), F.lit(0)) > 0).alias("has_competition"),
    )
    order = F.struct(-F.unix_micros("fetched_at"), "landing_pos.file", "landing_pos.row")
    tells = F.col("start").isNotNull() & F.col("home_abbr").isNotNull()
    over = F.col("has_competition") & (F.col("start") + F.lit(SETTLE_BUFFER) <= F.col("fetched_at"))
    # One row per game and schedule, of which a game has two.
    seen = stage(
        rows.groupBy("event_id", "schedule_abbr").agg(
            F.min(F.when(tells, F.struct(order.alias("order"), "start", "home_abbr"))).alias("told"),
            F.coalesce(F.max(over), F.lit(False)).alias("settled"),
            F.max("fetched_at").alias("fetched_at"),
        ),
        "schedules-seen",
    )
    known = seen.where("event_id IS NOT NULL").groupBy("event_id").agg(F.min("told").alias("told")).select(
        "event_id", F.col("told.start").alias("start"), F.col("told.home_abbr").alias("schedule_abbr")
    )
    due = known.where(F.col("start") + F.lit(SETTLE_BUFFER) <= now)
    overdue = due.join(seen.where("settled").select("event_id", "schedule_abbr"), ["event_id", "schedule_abbr"], "left_anti")
    missing = overdue.groupBy("schedule_abbr").agg(F.count(F.lit(1)).alias("overdue_games"), F.min("start").alias("oldest_game_dt"))
    fetched = seen.groupBy("schedule_abbr").agg(F.max("fetched_at").alias("last_fetched_at"))
    teams = season.team_abbrs.select(F.col("abbr").alias("schedule_abbr"))
    plan = teams.join(missing, "schedule_abbr", "left").join(fetched, "schedule_abbr", "left")
    return plan.where("overdue_games > 0 OR last_fetched_at IS NULL").select(
        "schedule_abbr", F.coalesce("overdue_games", F.lit(0)).alias("overdue_games"), "oldest_game_dt", "last_fetched_at"
    )
