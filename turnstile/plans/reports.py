"""Season reports over the games table.

All reports read the checked games table of one cut-off (``as_of``) and the
dimension tables.  Per-side reports (standings, logs, streaks) turn each game
into its home and away view with one ``inline`` of a two-element array, so the
games are scanned once.  Group-level statistics that feed a per-game result
(anomalies, relative draw) are folded to small per-group tables and joined
back behind a size check instead of running a window over whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import local_date, ratio, utc_wall_time
from turnstile.functions.time import WEEKDAY_NAMES
from turnstile.operators import join_small
from turnstile.plans.dimensions import roster_rows
from turnstile.plans.season import Season
from turnstile.plans.views import promotion_games

# Crowd histogram bucket width (seats).
HISTOGRAM_BUCKET = 5000
# Local start hour from which a game counts as a night game.
NIGHT_FROM_HOUR = 17
# Width of the moving average of reported home crowds (games).
ROLLING_GAMES = 7
# Home games of a team that are averaged together in one window partition.
ROLLING_BLOCK = 1024
# z-score beyond which a crowd is flagged as anomalous.
ANOMALY_Z = 3.0
# Number of games in the season top list.
TOP_GAMES = 100
# Crowds listed per park.
TOP_PER_VENUE = 3


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def reported(games: DataFrame) -> DataFrame:
    return games.where(F.col("attendance") > 0)


def played(games: DataFrame) -> DataFrame:
    return games.where(F.col("canceled") == F.lit(False))


def month_of(local_iso_text: Column) -> Column:
    return F.substring(local_iso_text, 1, 7)


def sides(games: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each game from both sides: team_id, other_team_id, side, own_score, other_score, ...

    ``carry`` names extra game columns to keep on both rows.
    """
    home = F.struct(
        F.col("team_id").alias("side_team_id"),
        F.col("opponent_team_id").alias("other_team_id"),
        F.lit("home").alias("side"),
        F.col("score").alias("own_score"),
        F.col("opponent_score").alias("other_score"),
    )
    away = F.struct(
        F.col("opponent_team_id").alias("side_team_id"),
        F.col("team_id").alias("other_team_id"),
        F.lit("away").alias("side"),
        F.col("opponent_score").alias("own_score"),
        F.col("score").alias("other_score"),
    )
    return games.select(
        "game_id", "game_dt", "game_dt_local", "attendance", "canceled", *carry, F.inline(F.array(home, away))
    ).withColumnRenamed("side_team_id", "team_id")


def _record_aggs() -> list[Column]:
    return [
        _count(F.col("own_score") > F.col("other_score")).cast("bigint").alias("wins"),
        _count(F.col("own_score") < F.col("other_score")).cast("bigint").alias("losses"),
        _count(F.col("own_score") == F.col("other_score")).cast("bigint").alias("ties"),
    ]


# ---------------------------------------------------------------- venue reports


def venue_season_summary_frame(games: DataFrame, venues: DataFrame) -> DataFrame:
    cap = venues.select("venue_id", F.col("name").alias("venue_name"), "capacity")
    g = join_small(games.select("venue_id", "attendance", "canceled"), cap, "venue_id", "left")
    over = (F.col("capacity") > 0) & (F.col("attendance") > F.col("capacity"))
    per = g.groupBy("venue_id").agg(
        F.first("venue_name").alias("venue_name"),
        F.first("capacity").alias("capacity"),
        F.count(F.lit(1)).alias("n_games"),
        _count(F.col("canceled")).cast("bigint").alias("n_canceled"),
        _count(F.col("attendance") > 0).cast("bigint").alias("n_reported"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
        F.avg(F.when(F.col("attendance") > 0, F.col("attendance"))).alias("avg_reported_attendance"),
        _count(over).cast("bigint").alias("n_over_capacity"),
    )
    return per.select(
        "venue_id",
        "venue_name",
        "capacity",
        "n_games",
        "n_canceled",
        "n_reported",
        "total_attendance",
        "avg_reported_attendance",
        ratio(F.col("avg_reported_attendance"), F.col("capacity")).alias("avg_fill_rate"),
        "n_over_capacity",
    )


def attendance_by_weekday_frame(games: DataFrame) -> DataFrame:
    return reported(games).groupBy("venue_id", "game_dt_dow").agg(
        F.count(F.lit(1)).alias("n_games"), F.avg("attendance").alias("avg_attendance")
    )


def day_night_split_frame(games: DataFrame) -> DataFrame:
    hour = F.substring(F.col("game_dt_local"), 12, 2).cast("int")
    slot = F.when(hour >= NIGHT_FROM_HOUR, F.lit("night")).otherwise(F.lit("day"))
    return reported(games).groupBy("venue_id", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("n_games"), F.avg("attendance").alias("avg_attendance")
    )


def top_crowds_per_venue_frame(games: DataFrame) -> DataFrame:
    w = Window.partitionBy("venue_id").orderBy(F.col("attendance").desc(), F.col("game_dt").asc(), F.col("game_id").asc())
    ranked = games.where(F.col("attendance").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= TOP_PER_VENUE).select(
        "venue_id", F.col("rank").cast("int").alias("rank"), "game_id", "game_dt", "attendance"
    )


def top_games_by_attendance_frame(games: DataFrame) -> DataFrame:
    order = [F.col("attendance").desc(), F.col("game_dt").asc(), F.col("game_id").asc()]
    top = games.where(F.col("attendance").isNotNull()).orderBy(*order).limit(TOP_GAMES)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "game_id",
        "game_dt",
        "venue_id",
        "team_abbr",
        "opponent_team_abbr",
        "attendance",
    )


def over_capacity_games_frame(games: DataFrame, venues: DataFrame) -> DataFrame:
    g = join_small(games.select("game_id", "venue_id", "attendance"), venues.select("venue_id", "capacity"), "venue_id")
    return g.where((F.col("capacity") > 0) & (F.col("attendance") > F.col("capacity"))).select(
        "game_id",
        "venue_id",
        "attendance",
        "capacity",
        (F.col("attendance") - F.col("capacity")).alias("excess"),
        ratio(F.col("attendance"), F.col("capacity")).alias("fill_rate"),
    )


def neutral_site_summary_frame(games: DataFrame, venues: DataFrame) -> DataFrame:
    g = games.where(F.col("neutral_site") == F.lit(True))
    per = g.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
        F.avg(F.when(F.col("attendance") > 0, F.col("attendance"))).alias("avg_reported_attendance"),
    )
    clubs = (
        g.select("venue_id", F.explode(F.array("team_id", "opponent_team_id")).alias("club"))
        .where(F.col("club").isNotNull())
        .distinct()
        .groupBy("venue_id")
        .agg(F.count(F.lit(1)).alias("n_teams"))
    )
    named = join_small(per.join(clubs, "venue_id", "left"), venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id", "left")
    return named.select(
        "venue_id",
        "venue_name",
        "n_games",
        "total_attendance",
        "avg_reported_attendance",
        F.coalesce(F.col("n_teams"), F.lit(0)).cast("bigint").alias("n_teams"),
    )


def attendance_percentile_in_venue_frame(games: DataFrame) -> DataFrame:
    """Share of a park's other crowds that are smaller, counted per crowd size rather than per game."""
    crowds = reported(games).select("game_id", "venue_id", "attendance")
    sizes = crowds.groupBy("venue_id", "attendance").agg(F.count(F.lit(1)).alias("n"))
    park = Window.partitionBy("venue_id")
    smaller = F.coalesce(F.sum("n").over(park.orderBy("attendance").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("n").over(park) - 1
    ranks = sizes.select("venue_id", "attendance", F.coalesce(ratio(smaller, others), F.lit(0.0)).alias("pct_rank"))
    return crowds.join(ranks, ["venue_id", "attendance"]).select("game_id", "venue_id", "attendance", "pct_rank")


def attendance_histogram_frame(games: DataFrame) -> DataFrame:
    bucket = (F.floor(F.col("attendance") / HISTOGRAM_BUCKET) * HISTOGRAM_BUCKET).cast("int")
    return reported(games).groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_games"))


def attendance_anomalies_frame(games: DataFrame) -> DataFrame:
    r = reported(games)
    stats = r.groupBy("venue_id").agg(
        F.avg("attendance").alias("venue_mean"),
        F.stddev_samp("attendance").alias("venue_stddev"),
        F.count(F.lit(1)).alias("n"),
    ).where((F.col("n") >= 2) & (F.col("venue_stddev") > 0))
    j = join_small(r.select("game_id", "venue_id", "attendance"), stats, "venue_id")
    z = (F.col("attendance") - F.col("venue_mean")) / F.col("venue_stddev")
    return j.select("game_id", "venue_id", "attendance", "venue_mean", "venue_stddev", z.alias("z")).where(
        F.abs(F.col("z")) > ANOMALY_Z
    )


def fill_rate_by_zone_frame(games: DataFrame, venues: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    g = join_small(reported(games).select("venue_id", "attendance"), venues.select("venue_id", "capacity"), "venue_id")
    g = g.where(F.col("capacity") > 0)
    z = join_small(g, zone_lookup.select("venue_id", "timezone"), "venue_id", "left")
    return z.groupBy("timezone").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg(ratio(F.col("attendance"), F.col("capacity"))).alias("avg_fill_rate"),
    )


# ---------------------------------------------------------------- team reports


def team_standings_frame(games: DataFrame, teams: DataFrame) -> DataFrame:
    s = sides(played(games)).where(F.col("team_id").isNotNull())
    per = s.groupBy("team_id").agg(
        *_record_aggs(),
        F.sum("own_score").cast("bigint").alias("runs_for"),
        F.sum("other_score").cast("bigint").alias("runs_against"),
    )
    abbrs = teams.select("team_id", "abbr")
    named = join_small(per, abbrs, "team_id", "left")
    gp = F.col("wins") + F.col("losses") + F.col("ties")
    return named.select(
        "team_id",
        "abbr",
        gp.alias("games_played"),
        "wins",
        "losses",
        "ties",
        "runs_for",
        "runs_against",
        (F.col("runs_for") - F.col("runs_against")).alias("run_diff"),
        ratio(F.col("wins"), gp).alias("win_pct"),
    )


def home_away_split_frame(games: DataFrame) -> DataFrame:
    s = sides(played(games)).where(F.col("team_id").isNotNull())
    per = s.groupBy("team_id", "side").agg(
        *_record_aggs(),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
        F.avg("attendance").alias("avg_attendance"),
    )
    gp = F.col("wins") + F.col("losses") + F.col("ties")
    return per.select(
        "team_id", "side", gp.alias("games_played"), "wins", "losses", "ties", "total_attendance", "avg_attendance"
    )


def head_to_head_frame(games: DataFrame) -> DataFrame:
    g = played(games).where(F.col("team_id").isNotNull() & F.col("opponent_team_id").isNotNull())
    a = F.least("team_id", "opponent_team_id")
    home_is_a = F.col("team_id") == a
    a_score = F.when(home_is_a, F.col("score")).otherwise(F.col("opponent_score"))
    b_score = F.when(home_is_a, F.col("opponent_score")).otherwise(F.col("score"))
    pairs = g.select(
        a.alias("team_a_id"),
        F.greatest("team_id", "opponent_team_id").alias("team_b_id"),
        a_score.alias("a_score"),
        b_score.alias("b_score"),
    )
    return pairs.groupBy("team_a_id", "team_b_id").agg(
        F.count(F.lit(1)).alias("games"),
        _count(F.col("a_score") > F.col("b_score")).cast("bigint").alias("a_wins"),
        _count(F.col("a_score") < F.col("b_score")).cast("bigint").alias("b_wins"),
        _count(F.col("a_score") == F.col("b_score")).cast("bigint").alias("ties"),
        F.sum("a_score").cast("bigint").alias("a_runs"),
        F.sum("b_score").cast("bigint").alias("b_runs"),
    )


def team_game_log_frame(games: DataFrame) -> DataFrame:
    s = sides(games)
    result = (
        F.when(F.col("canceled"), F.lit(None).cast("string"))
        .when(F.col("own_score") > F.col("other_score"), F.lit("W"))
        .when(F.col("own_score") < F.col("other_score"), F.lit("L"))
        .when(F.col("own_score") == F.col("other_score"), F.lit("T"))
    )
    return s.select(
        "team_id",
        "game_id",
        "side",
        "other_team_id",
        "game_dt",
        "own_score",
        "other_score",
        result.alias("result"),
        "attendance",
    )


def running_total(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a team's games up to each one, in order of ``game_dt`` and ``game_id``.

    Games are added up inside (team, UTC day) buckets, and the totals of a
    team's earlier buckets on top, so no team's games sit in one window
    partition.
    """
    dealt = rows.withColumns({"bucket": utc_wall_time(F.col("game_dt")).cast("date"), name: value})
    totals = dealt.groupBy("team_id", "bucket").agg(F.sum(name).alias("total"))
    before = Window.partitionBy("team_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("team_id").alias("team"), F.col("bucket").alias("day"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("team_id", "bucket").orderBy("game_dt", "game_id").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("team_id").eqNullSafe(F.col("team")) & F.col("bucket").eqNullSafe(F.col("day"))
    summed = dealt.withColumn(name, F.sum(name).over(inside)).join(offsets, same)
    return summed.withColumn(name, F.col(name) + F.col("offset")).drop("bucket", "offset", "team", "day")


def longest_win_streaks_frame(games: DataFrame) -> DataFrame:
    """Gaps and islands: a run of wins shares the count of non-wins before it."""
    s = sides(played(games)).where(F.col("team_id").isNotNull())
    win = (F.col("own_score") > F.col("other_score")).cast("int")
    marked = running_total(s.select("team_id", "game_dt", "game_id", win.alias("win")), 1 - F.col("win"), "breaks")
    runs = marked.where(F.col("win") == 1).groupBy("team_id", "breaks").agg(
        F.count(F.lit(1)).alias("length"), F.min("game_dt").alias("start"), F.max("game_dt").alias("end")
    )
    best = runs.groupBy("team_id").agg(
        F.max_by(F.struct("start", "end"), F.struct(F.col("length"), -F.unix_micros("start"))).alias("run"),
        F.max("length").alias("length"),
    )
    teams = s.select("team_id").distinct()
    j = teams.join(best, "team_id", "left")
    return j.select(
        "team_id",
        F.coalesce(F.col("length"), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.col("run.start").alias("streak_start"),
        F.col("run.end").alias("streak_end"),
    )


def attendance_by_month_frame(games: DataFrame) -> DataFrame:
    return played(games).groupBy("team_id", month_of(F.col("game_dt_local")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
        F.avg("attendance").alias("avg_attendance"),
    )


def cumulative_attendance_frame(games: DataFrame) -> DataFrame:
    """Running home attendance per team, skew-safe.

    A club that plays all season long would put every one of its games into
    one window partition.  Instead games are numbered inside (team, UTC day)
    buckets, each bucket's count and total become running offsets over the
    team's much smaller list of buckets, and the two are added.
    """
    g = games.select("game_id", "team_id", "game_dt", "attendance").withColumn(
        "bucket", utc_wall_time(F.col("game_dt")).cast("date")
    )
    inner = Window.partitionBy("team_id", "bucket").orderBy("game_dt", "game_id")
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        g.withColumn("rn", F.row_number().over(inner))
        .withColumn("run", F.coalesce(F.sum("attendance").over(upto), F.lit(0)))
        .withColumn("seen", F.count("attendance").over(upto))
    )
    per_bucket = g.groupBy("team_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("attendance"), F.lit(0)).alias("total"),
        F.count("attendance").alias("reported"),
    )
    before = Window.partitionBy("team_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "team_id",
        "bucket",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("total_before"),
        F.coalesce(F.sum("reported").over(before), F.lit(0)).alias("reported_before"),
    )
    j = numbered.join(offsets, ["team_id", "bucket"])
    # Like a windowed sum: null until the first game with a reported attendance.
    any_before = F.when(
        F.col("reported_before") + F.col("seen") > 0, F.col("total_before") + F.col("run")
    )
    return j.select(
        "game_id",
        "team_id",
        "game_dt",
        "attendance",
        (F.col("n_before") + F.col("rn")).cast("int").alias("game_number"),
        any_before.cast("bigint").alias("cumulative_attendance"),
    )


def rolling_attendance_frame(games: DataFrame) -> DataFrame:
    """Mean crowd of each home game and the ones before it.

    A team's numbered games are cut into blocks, and the last games of a block
    are repeated at the start of the next, where the first windows need them.
    """
    g = running_total(reported(games).select("game_id", "team_id", "game_dt", "attendance"), F.lit(1), "number")
    block, last_needed = F.floor(F.col("number") / ROLLING_BLOCK), F.floor((F.col("number") + ROLLING_GAMES - 1) / ROLLING_BLOCK)
    g = g.withColumn("block", F.explode(F.sequence(block, last_needed)))
    w = Window.partitionBy("team_id", "block").orderBy("number").rowsBetween(-(ROLLING_GAMES - 1), 0)
    return g.select(
        "game_id",
        "team_id",
        "game_dt",
        "attendance",
        F.count(F.lit(1)).over(w).cast("int").alias("window_games"),
        F.avg("attendance").over(w).alias("rolling_avg"),
        (F.col("block") == block).alias("own"),
    ).where("own").drop("own")


def opponent_draw_frame(games: DataFrame) -> DataFrame:
    per = reported(games).groupBy("team_id", "opponent_team_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("attendance").alias("total")
    )
    team_mean = per.groupBy("team_id").agg((F.sum("total") / F.sum("n_games")).alias("team_mean"))
    j = join_small(per, team_mean, "team_id")
    avg = F.col("total") / F.col("n_games")
    return j.select(
        "team_id", "opponent_team_id", "n_games", avg.alias("avg_attendance"), (avg / F.col("team_mean")).alias("relative_draw")
    )


def rest_days_frame(games: DataFrame) -> DataFrame:
    """Days since each team's previous game, skew-safe.

    The previous game is looked up inside (team, UTC day) buckets; a bucket's
    first game takes the last game of the team's previous bucket from a small
    per-bucket table, so no team's season has to sit in one window partition.
    """
    s = (
        sides(games)
        .where(F.col("team_id").isNotNull())
        .select("team_id", "game_id", "game_dt", local_date(F.col("game_dt_local")).alias("local_date"))
        .withColumn("bucket", utc_wall_time(F.col("game_dt")).cast("date"))
    )
    inner = Window.partitionBy("team_id", "bucket").orderBy("game_dt", "game_id")
    within = s.select(
        "team_id",
        "bucket",
        "game_id",
        "local_date",
        F.lag("game_id").over(inner).alias("prev_in_bucket"),
        F.lag("local_date").over(inner).alias("prev_date_in_bucket"),
    )
    order = F.struct(F.col("game_dt"), F.col("game_id"))
    last = s.groupBy("team_id", "bucket").agg(
        F.max_by(F.struct("game_id", "local_date"), order).alias("last")
    )
    before = Window.partitionBy("team_id").orderBy("bucket")
    carried = last.select(
        "team_id",
        "bucket",
        F.lag(F.col("last.game_id")).over(before).alias("prev_bucket_game"),
        F.lag(F.col("last.local_date")).over(before).alias("prev_bucket_date"),
    )
    j = within.join(carried, ["team_id", "bucket"])
    prev_game = F.coalesce(F.col("prev_in_bucket"), F.col("prev_bucket_game"))
    prev_date = F.when(F.col("prev_in_bucket").isNotNull(), F.col("prev_date_in_bucket")).otherwise(
        F.col("prev_bucket_date")
    )
    return j.select(
        "team_id",
        "game_id",
        prev_game.alias("prev_game_id"),
        F.datediff(F.col("local_date"), prev_date).cast("int").alias("days_since_prev"),
    )


def series_detection_frame(games: DataFrame) -> DataFrame:
    """Runs of consecutive home games against one opponent at one park, skew-safe.

    A game opens a series when its (opponent, venue) differs from the team's
    previous game.  The previous game is found inside (team, UTC day) buckets
    or carried from the previous bucket's last game; the series number is a
    running count of openings, added up per bucket and offset by the counts
    of earlier buckets.  No team's season sits in one window partition.
    """
    g = games.select("team_id", "game_dt", "game_id", "opponent_team_id", "venue_id", "attendance").withColumn(
        "bucket", utc_wall_time(F.col("game_dt")).cast("date")
    )
    inner = Window.partitionBy("team_id", "bucket").orderBy("game_dt", "game_id")
    order = F.struct(F.col("game_dt"), F.col("game_id"))
    last = g.groupBy("team_id", "bucket").agg(F.max_by(F.struct("opponent_team_id", "venue_id"), order).alias("last"))
    by_bucket = Window.partitionBy("team_id").orderBy("bucket")
    carried = last.select(
        "team_id",
        "bucket",
        F.lag(F.col("last")).over(by_bucket).alias("prev_bucket_last"),
    )
    marked = g.select(
        "*",
        F.row_number().over(inner).alias("rn"),
        F.lag("opponent_team_id").over(inner).alias("prev_opp"),
        F.lag("venue_id").over(inner).alias("prev_venue"),
    ).join(carried, ["team_id", "bucket"])
    first_in_bucket = F.col("rn") == 1
    prev_opp = F.when(first_in_bucket, F.col("prev_bucket_last.opponent_team_id")).otherwise(F.col("prev_opp"))
    prev_venue = F.when(first_in_bucket, F.col("prev_bucket_last.venue_id")).otherwise(F.col("prev_venue"))
    has_prev = ~first_in_bucket | F.col("prev_bucket_last").isNotNull()
    same = has_prev & prev_opp.eqNullSafe(F.col("opponent_team_id")) & prev_venue.eqNullSafe(F.col("venue_id"))
    flagged = marked.withColumn("opens", F.when(same, 0).otherwise(1))
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    running = flagged.withColumn("opened", F.sum("opens").over(upto))
    opened = flagged.groupBy("team_id", "bucket").agg(F.sum("opens").alias("n_open"))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = opened.select("team_id", "bucket", F.coalesce(F.sum("n_open").over(before), F.lit(0)).alias("open_before"))
    numbered = running.join(offsets, ["team_id", "bucket"]).withColumn(
        "series_no", F.col("open_before") + F.col("opened")
    )
    return numbered.groupBy("team_id", "series_no").agg(
        F.min("game_dt").alias("series_start"),
        F.max("game_dt").alias("series_end"),
        F.first("opponent_team_id").alias("opponent_team_id"),
        F.first("venue_id").alias("venue_id"),
        F.count(F.lit(1)).cast("int").alias("n_games"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
    ).select("team_id", "series_start", "series_end", "opponent_team_id", "venue_id", "n_games", "total_attendance")


def doubleheader_days_frame(games: DataFrame) -> DataFrame:
    g = games.withColumn("local_date", local_date(F.col("game_dt_local")))
    order = F.struct(F.col("game_dt"), F.col("game_id"))
    per = g.groupBy("team_id", "local_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_games"),
        F.min_by("game_id", order).alias("first_game_id"),
        F.max_by("game_id", order).alias("last_game_id"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
        _count((F.col("attendance") == 0) & ~F.col("canceled")).cast("int").alias("n_zero_played"),
    )
    return per.where(F.col("n_games") >= 2)


def canceled_games_frame(games: DataFrame) -> DataFrame:
    return games.where(F.col("canceled") == F.lit(True)).select(
        "game_id", "game_dt", "venue_id", "team_abbr", "opponent_team_abbr", "notes"
    ).orderBy("game_dt")


def makeup_games_frame(games: DataFrame) -> DataFrame:
    return games.where(F.lower(F.col("notes")).contains("makeup")).select(
        "game_id", "game_dt", "team_abbr", "opponent_team_abbr", "attendance", "notes"
    )


def local_date_shift_games_frame(games: DataFrame) -> DataFrame:
    ld = local_date(F.col("game_dt_local"))
    ud = utc_wall_time(F.col("game_dt")).cast("date")
    g = games.select("game_id", "game_dt", "game_dt_local", ud.alias("utc_date"), ld.alias("local_date"))
    return g.where(F.col("utc_date") != F.col("local_date")).withColumn(
        "day_shift", F.datediff("local_date", "utc_date").cast("int")
    )


def promotion_lift_frame(games: DataFrame, promotions: DataFrame) -> DataFrame:
    g = reported(played(games))
    promo_days = promotions.where(F.col("team_abbr").isNotNull() & F.col("game_date_local").isNotNull()).select(
        "team_abbr", "game_date_local"
    ).distinct().withColumn("is_promo", F.lit(True))
    gd = g.select("team_abbr", "attendance", local_date(F.col("game_dt_local")).alias("game_date_local"))
    flagged = gd.join(promo_days, ["team_abbr", "game_date_local"], "left")
    is_promo = F.coalesce(F.col("is_promo"), F.lit(False))
    per = flagged.groupBy("team_abbr").agg(
        _count(is_promo).cast("bigint").alias("promo_games"),
        F.avg(F.when(is_promo, F.col("attendance"))).alias("promo_avg"),
        _count(~is_promo).cast("bigint").alias("other_games"),
        F.avg(F.when(~is_promo, F.col("attendance"))).alias("other_avg"),
    )
    return per.withColumn("lift", F.col("promo_avg") / F.col("other_avg") - F.lit(1.0))


def revenue_by_team_frame(games: DataFrame, revenue: DataFrame) -> DataFrame:
    r = revenue.where(F.col("revenue").isNotNull()).select("game_id", "revenue")
    j = r.join(games.select("game_id", "team_id", "attendance"), "game_id")
    per = j.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
    )
    return per.withColumn("revenue_per_attendee", ratio(F.col("total_revenue"), F.col("total_attendance")))


def league_summary_frame(games: DataFrame, team_index: DataFrame) -> DataFrame:
    roster = roster_rows(team_index).where(F.col("abbr").isNotNull()).select("doc_id", "abbr").distinct()
    per_team = games.groupBy(F.col("team_abbr").alias("abbr")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("attendance").alias("total"),
        F.sum(F.when(F.col("attendance") > 0, F.col("attendance"))).alias("rep_total"),
        _count(F.col("attendance") > 0).alias("rep_n"),
    )
    j = join_small(roster, per_team, "abbr", "left")
    per_doc = j.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_teams"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_home_games"),
        F.sum("total").cast("bigint").alias("total_attendance"),
        ratio(F.sum("rep_total"), F.sum("rep_n")).alias("avg_reported_attendance"),
    )
    return per_doc.where(F.col("n_teams") > 0)


def weekday_month_pivot_frame(games: DataFrame) -> DataFrame:
    r = reported(games).select(month_of(F.col("game_dt_local")).alias("month"), "game_dt_dow", "attendance")
    order = WEEKDAY_NAMES[1:] + WEEKDAY_NAMES[:1]
    pivoted = r.groupBy("month").pivot("game_dt_dow", order).agg(F.avg("attendance"))
    return pivoted.select("month", *[F.col(d).alias(d.lower()) for d in order])


def attendance_rollup_frame(games: DataFrame) -> DataFrame:
    g = played(games).select(month_of(F.col("game_dt_local")).alias("month"), "team_id", "attendance")
    rolled = g.rollup("month", "team_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "team_month").when(F.col("gid") == 1, "month").otherwise("total")
    return rolled.select(level.alias("level"), "month", "team_id", "n_games", "total_attendance")


# ---------------------------------------------------------------- jobs over a landing folder


def _season(spark, landing, as_of) -> Season:
    return Season(spark, landing, as_of)


def venue_season_summary(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Season summary per park: games, cancellations, crowds, fill rate, over-capacity games."""
    s = _season(spark, landing, as_of)
    return venue_season_summary_frame(s.unnumbered_games, s.unnumbered_venues)


def team_standings(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Win-loss standings with runs scored and allowed, home and away."""
    s = _season(spark, landing, as_of)
    return team_standings_frame(s.unnumbered_games, s.unnumbered_teams)


def home_away_split(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Each team's record and crowds split into home and away games."""
    return home_away_split_frame(_season(spark, landing, as_of).unnumbered_games)


def head_to_head(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Record and runs of every pair of teams that met."""
    return head_to_head_frame(_season(spark, landing, as_of).unnumbered_games)


def longest_win_streaks(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Longest run of consecutive wins of each team."""
    return longest_win_streaks_frame(_season(spark, landing, as_of).unnumbered_games)


def attendance_by_weekday(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Average reported crowd per park and local weekday."""
    return attendance_by_weekday_frame(_season(spark, landing, as_of).unnumbered_games)


def attendance_by_month(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Home crowds per team and local calendar month."""
    return attendance_by_month_frame(_season(spark, landing, as_of).unnumbered_games)


def cumulative_attendance(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Running season total of home attendance per team."""
    return cumulative_attendance_frame(_season(spark, landing, as_of).unnumbered_games)


def rolling_attendance(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Seven-game moving average of reported home crowds per team."""
    return rolling_attendance_frame(_season(spark, landing, as_of).unnumbered_games)


def top_crowds_per_venue(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """The three largest crowds at each park."""
    return top_crowds_per_venue_frame(_season(spark, landing, as_of).unnumbered_games)


def top_games_by_attendance(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """The hundred best-attended games."""
    return top_games_by_attendance_frame(_season(spark, landing, as_of).unnumbered_games)


def over_capacity_games(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Games that drew more than the park's listed capacity."""
    s = _season(spark, landing, as_of)
    return over_capacity_games_frame(s.unnumbered_games, s.unnumbered_venues)


def canceled_games(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Canceled (0-0) games with their notes."""
    return canceled_games_frame(_season(spark, landing, as_of).unnumbered_games)


def doubleheader_days(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Home teams' days with two or more games."""
    return doubleheader_days_frame(_season(spark, landing, as_of).unnumbered_games)


def promotion_lift(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """How much promotion days raise each home team's average reported crowd."""
    s = _season(spark, landing, as_of)
    return promotion_lift_frame(s.unnumbered_games, s.promotions)


def revenue_by_team(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Total revenue and revenue per attendee of each home team's games with revenue."""
    s = _season(spark, landing, as_of)
    return revenue_by_team_frame(s.unnumbered_games, s.revenue)


def opponent_draw(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Visiting teams' draw relative to the home team's usual crowd."""
    return opponent_draw_frame(_season(spark, landing, as_of).unnumbered_games)


def day_night_split(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Average reported crowd of day and night games per park."""
    return day_night_split_frame(_season(spark, landing, as_of).unnumbered_games)


def neutral_site_summary(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Games at neutral sites: how many, how well attended, how many clubs."""
    s = _season(spark, landing, as_of)
    return neutral_site_summary_frame(s.unnumbered_games, s.unnumbered_venues)


def rest_days(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Days since each team's previous game."""
    return rest_days_frame(_season(spark, landing, as_of).unnumbered_games)


def series_detection(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Consecutive home games against one opponent at one park, grouped into series."""
    return series_detection_frame(_season(spark, landing, as_of).unnumbered_games)


def makeup_games(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Makeup games of postponed dates, found through the notes."""
    return makeup_games_frame(_season(spark, landing, as_of).unnumbered_games)


def attendance_percentile_in_venue(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Percent rank of each reported crowd among its park's crowds."""
    return attendance_percentile_in_venue_frame(_season(spark, landing, as_of).unnumbered_games)


def attendance_histogram(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Reported crowds in buckets of five thousand."""
    return attendance_histogram_frame(_season(spark, landing, as_of).unnumbered_games)


def attendance_anomalies(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Crowds more than three standard deviations from their park's mean."""
    return attendance_anomalies_frame(_season(spark, landing, as_of).unnumbered_games)


def league_summary(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Teams, home games and crowds per league index document."""
    s = _season(spark, landing, as_of)
    return league_summary_frame(s.unnumbered_games, s.team_index)


def weekday_month_pivot(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Mean reported crowd by local month, one column per weekday."""
    return weekday_month_pivot_frame(_season(spark, landing, as_of).unnumbered_games)


def attendance_rollup(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Attendance totals rolled up from team-month to month to season."""
    return attendance_rollup_frame(_season(spark, landing, as_of).unnumbered_games)


def fill_rate_by_zone(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Average fill rate of games by the time zone of their park."""
    s = _season(spark, landing, as_of)
    return fill_rate_by_zone_frame(s.unnumbered_games, s.unnumbered_venues, s.zone_lookup)


def team_game_log(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Every team's game-by-game log, home and away."""
    return team_game_log_frame(_season(spark, landing, as_of).unnumbered_games)


def local_date_shift_games(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Games whose local date differs from their UTC date."""
    return local_date_shift_games_frame(_season(spark, landing, as_of).unnumbered_games)
