"""Schedule snapshots -> the games table.

Every game appears in the schedules of both of its teams, once per fetch.  A
snapshot is *settled* when the game started at least five hours before the
schedule was fetched; earlier snapshots show the game unplayed and are
ignored.  From each settled competition of a rostered schedule comes a
*candidate*: the competitor whose abbreviation is the schedule's is the team,
the other the opponent.  Home-side candidates become game rows: per game the
earliest-fetched one wins; ties go to the row that landed first (file, then
row), and within it to the last competition.

Before anything is written the build checks every settled rostered
competition, home and away alike: its venue name must match a venue record,
that venue must have a known time zone, and it must hold exactly two
competitors, exactly one of them the schedule's team, both with a score.

Plan: one scan of ``schedule_events`` with the roster filter and the settled
filter pushed before the ``posexplode``; small lookups broadcast behind a size
check; one shuffle by ``game_id`` that both picks the winning candidate and
folds the check flags; the per-game result is staged, checked, numbered in
(fetched_at, game_id) order and given venue-local time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import integer_text, join_notes, local_iso, local_weekday, parse_instant
from turnstile.operators import DataCheckError, assign_ids, fail_on_rows, join_small
from turnstile.session import stage

# A game counts as played once this long has passed since its start.
SETTLE_BUFFER = dt.timedelta(hours=5)

SHAPE_PROBLEMS = ["competitors_not_two", "no_match", "several_match", "missing_score"]

PAYLOAD = [
    "game_dt",
    "short_name",
    "headlines",
    "attendance",
    "neutral_site",
    "team_id",
    "team_abbr",
    "score",
    "opponent_team_id",
    "opponent_team_abbr",
    "opponent_score",
]


def as_timestamp(value) -> Column:
    """A literal instant from a datetime or ISO text (``2026-09-15T00:00:00Z``)."""
    if isinstance(value, str):
        return parse_instant(F.lit(value))
    return F.lit(value).cast("timestamp")


def competitions(schedule_events: DataFrame) -> DataFrame:
    """One row per competition of each snapshot, with its 0-based position ``comp_pos``
    (and the snapshot's ``landing_pos`` when the scan carries it)."""
    carried = ["landing_pos"] if "landing_pos" in schedule_events.columns else []
    start = F.col("start_dt") if "start_dt" in schedule_events.columns else parse_instant(F.col("event.date"))
    return schedule_events.select(
        *carried,
        "schedule_abbr",
        "fetched_at",
        integer_text(F.col("event.id")).alias("game_id"),
        start.alias("game_dt"),
        F.col("event.shortName").alias("short_name"),
        F.posexplode(F.col("event.competitions")).alias("comp_pos", "comp"),
    ).withColumn("comp_pos", F.col("comp_pos").cast("int"))


def settled_snapshots(schedule_events: DataFrame, team_abbrs: DataFrame | None, as_of=None) -> DataFrame:
    """Snapshots of rostered schedules fetched at or before ``as_of`` and settled when fetched."""
    rows = schedule_events
    if as_of is not None:
        rows = rows.where(F.col("fetched_at") <= as_of_column(as_of))
    if team_abbrs is not None:
        rows = join_small(rows, team_abbrs.select(F.col("abbr").alias("schedule_abbr")), "schedule_abbr", "left_semi")
    rows = rows.withColumn("start_dt", parse_instant(F.col("event.date")))
    return rows.where(F.col("start_dt") + F.lit(SETTLE_BUFFER) <= F.col("fetched_at"))


def as_of_column(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_timestamp(as_of)


def candidates(settled: DataFrame) -> DataFrame:
    """Settled competitions seen from the schedule's team, with the shape-check flags."""
    return from_own_side(competitions(settled))


def from_own_side(comps: DataFrame, *kept: str) -> DataFrame:
    """The rows of ``competitions`` with the schedule's team as ``team``, the other as opponent, and the shape-check flags.

    Columns named in ``kept`` are carried along.
    """
    competitors = F.col("comp.competitors")
    own = F.col("schedule_abbr")
    matches = F.filter(competitors, lambda c: c["team"]["abbreviation"] == own)
    others = F.filter(competitors, lambda c: ~c["team"]["abbreviation"].eqNullSafe(own))
    team = F.get(matches, 0)
    opp = F.get(others, 0)
    n_comp = F.coalesce(F.size(competitors), F.lit(0))
    n_match = F.coalesce(F.size(matches), F.lit(0))
    missing_score = F.coalesce(F.exists(competitors, lambda c: c["score"]["value"].isNull()), F.lit(False))
    carried = ["landing_pos"] if "landing_pos" in comps.columns else []
    return comps.select(
        *carried,
        *kept,
        "schedule_abbr",
        "fetched_at",
        "game_id",
        "comp_pos",
        "game_dt",
        "short_name",
        F.col("comp.notes.headline").alias("headlines"),
        F.col("comp.venue.fullName").alias("venue_name"),
        F.col("comp.attendance").alias("attendance"),
        F.col("comp.neutralSite").alias("neutral_site"),
        F.coalesce(team["homeAway"] == F.lit("home"), F.lit(False)).alias("home"),
        integer_text(team["id"]).alias("team_id"),
        team["team"]["abbreviation"].alias("team_abbr"),
        team["score"]["value"].cast("int").alias("score"),
        integer_text(opp["id"]).alias("opponent_team_id"),
        opp["team"]["abbreviation"].alias("opponent_team_abbr"),
        opp["score"]["value"].cast("int").alias("opponent_score"),
        (n_comp != 2).alias("competitors_not_two"),
        (n_match == 0).alias("no_match"),
        (n_match > 1).alias("several_match"),
        missing_score.alias("missing_score"),
    )


def with_venue_and_zone(cands: DataFrame, name_lookup: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Resolve venue names to ids (unknown -> null) and ids to zones (invalid -> zone_ok false)."""
    resolved = join_small(cands, name_lookup, "venue_name", "left")
    zoned = join_small(resolved, zone_lookup, "venue_id", "left")
    return zoned.withColumn("zone_ok", F.coalesce(F.col("zone_known"), F.lit(False))).drop("zone_known")


def candidate_order(latest: bool = False) -> Column:
    """Sort key of a game's candidates: the first one wins, or with ``latest`` the last one.

    Candidates are ordered by fetch, then by landing row (file, then row).
    Within a row the last competition wins either way.
    """
    return F.struct(
        F.unix_micros(F.col("fetched_at")).alias("o_fetch"),
        F.col("landing_pos.file").alias("o_file"),
        F.col("landing_pos.row").alias("o_row"),
        (F.col("comp_pos") if latest else -F.col("comp_pos")).alias("o_comp"),
    )


def winning_candidate(latest: bool = False, among: Column | None = None) -> Column:
    """Aggregate: a game's first home candidate in ``candidate_order``, or with ``latest`` the last, of those ``among`` holds for."""
    payload = PAYLOAD + ["venue_id", "timezone", "fetched_at"]
    eligible = F.col("home") if among is None else F.col("home") & among
    wins = F.max if latest else F.min
    return wins(F.when(eligible, F.struct(candidate_order(latest).alias("o"), *[F.col(c) for c in payload])))


def per_game(resolved: DataFrame, *more: Column, latest: bool = False) -> DataFrame:
    """Fold candidates by game_id: the winning home candidate and the check counts.

    Check counts and ``more`` aggregates cover every candidate, home or away.
    """
    checks = [
        F.sum(F.col(p).cast("int")).alias(f"n_{p}") for p in SHAPE_PROBLEMS
    ] + [
        F.sum(F.col("venue_id").isNull().cast("int")).alias("n_unknown_venue"),
        F.sum((F.col("venue_id").isNotNull() & ~F.col("zone_ok")).cast("int")).alias("n_no_zone"),
        F.min(F.when(F.col("venue_id").isNull(), F.coalesce(F.col("venue_name"), F.lit("<null>")))).alias("unknown_name"),
        F.min(F.when(F.col("venue_id").isNotNull() & ~F.col("zone_ok"), F.col("venue_id"))).alias("zoneless_venue"),
    ]
    first_fetch = F.min(F.when(F.col("home"), F.col("fetched_at"))).alias("first_fetch")
    return resolved.groupBy("game_id").agg(winning_candidate(latest).alias("pick"), first_fetch, *checks, *more)


def breaks_rule() -> Column:
    """Whether a candidate with its venue and zone breaks a rule of the build."""
    broken = F.col("venue_id").isNull() | ~F.col("zone_ok")
    for problem in SHAPE_PROBLEMS:
        broken = broken | F.col(problem)
    return broken


def check_games(folded: DataFrame) -> None:
    """Fail the build on any broken settled competition (folded by ``per_game``)."""
    problem = (
        (F.col("n_unknown_venue") > 0)
        | (F.col("n_no_zone") > 0)
        | (F.col("n_competitors_not_two") > 0)
        | (F.col("n_no_match") > 0)
        | (F.col("n_several_match") > 0)
        | (F.col("n_missing_score") > 0)
    )
    offenders = folded.where(problem).select(
        "game_id",
        "unknown_name",
        "zoneless_venue",
        *[f"n_{p}" for p in SHAPE_PROBLEMS],
    )
    fail_on_rows(
        offenders,
        "settled schedule rows break the games build (unknown venue, venue without a valid "
        "zone, or not two competitors with exactly one matching and both scored)",
    )


def outcome_columns(frame: DataFrame) -> DataFrame:
    """winner / canceled: 0-0 is canceled with no winner; else a higher home score wins."""
    zero_zero = (F.col("score") == 0) & (F.col("opponent_score") == 0)
    return frame.withColumn(
        "winner", F.when(zero_zero, F.lit(None).cast("boolean")).otherwise(F.col("score") > F.col("opponent_score"))
    ).withColumn("canceled", zero_zero)


GAME_COLUMNS = [
    "game_id",
    "game_dt",
    "short_name",
    "notes",
    "venue_id",
    "game_dt_local",
    "game_dt_dow",
    "attendance",
    "neutral_site",
    "team_id",
    "team_abbr",
    "score",
    "opponent_team_id",
    "opponent_team_abbr",
    "opponent_score",
    "winner",
    "canceled",
]


def game_rows(folded: DataFrame) -> DataFrame:
    """Winning home candidates as game rows (no id yet), with ``first_fetch``: the fetch
    time of the game's first settled home candidate, which orders ids."""
    picked = folded.where(F.col("pick").isNotNull() & F.col("game_id").isNotNull()).select(
        "game_id", "first_fetch", "pick.*"
    ).drop("o")
    picked = picked.withColumn("notes", join_notes(F.col("headlines")))
    local = picked.withColumn("game_dt_local", local_iso(F.col("game_dt"), F.col("timezone"))).withColumn(
        "game_dt_dow", local_weekday(F.col("game_dt"), F.col("timezone"))
    )
    return outcome_columns(local).select(*GAME_COLUMNS, "first_fetch")


def fold_settled(
    schedule_events: DataFrame,
    team_abbrs: DataFrame,
    name_lookup: DataFrame,
    zone_lookup: DataFrame,
    as_of=None,
    latest: bool = False,
) -> DataFrame:
    """Staged per-game fold of the settled rostered candidates (see ``per_game``).

    Away-side candidates can only break a rule, so faultless ones are checked
    in the scan and neither sorted nor shuffled.
    """
    settled = settled_snapshots(schedule_events, team_abbrs, as_of)
    resolved = with_venue_and_zone(candidates(settled), name_lookup, zone_lookup)
    return stage(per_game(resolved.where(F.col("home") | breaks_rule()), latest=latest), "games-fold")


def checked_games(
    schedule_events: DataFrame,
    team_abbrs: DataFrame,
    name_lookup: DataFrame,
    zone_lookup: DataFrame,
    as_of=None,
    latest: bool = False,
) -> DataFrame:
    """The rows of ``games_build`` without ``id`` but with ``first_fetch``."""
    folded = fold_settled(schedule_events, team_abbrs, name_lookup, zone_lookup, as_of, latest)
    check_games(folded)
    return game_rows(folded)


def away_side_games(
    schedule_events: DataFrame, team_abbrs: DataFrame, name_lookup: DataFrame, zone_lookup: DataFrame, as_of=None
) -> DataFrame:
    """Games that only the away team's schedules show as played, told from the home side, without ``id``.

    They are what ``games_build`` misses: no home-side candidate was settled.
    The same checks apply, and of several away-side candidates the same one wins.
    """
    resolved = with_venue_and_zone(candidates(settled_snapshots(schedule_events, team_abbrs, as_of)), name_lookup, zone_lookup)
    turned = {f"{to}{name}": F.col(f"{of}{name}") for to, of in (("team", "opponent_team"), ("opponent_team", "team")) for name in ("_id", "_abbr")}
    turned |= {"score": F.col("opponent_score"), "opponent_score": F.col("score")}
    away = resolved.withColumns({**turned, "seen_at_home": F.col("home"), "home": ~F.col("home")})
    folded = stage(per_game(away, F.max("seen_at_home").alias("seen_at_home")), "away-fold")
    check_games(folded)
    return game_rows(folded.where(~F.col("seen_at_home"))).drop("first_fetch")


def games_build(
    schedule_events: DataFrame,
    team_abbrs: DataFrame,
    name_lookup: DataFrame,
    zone_lookup: DataFrame,
    as_of=None,
    latest: bool = False,
) -> DataFrame:
    """The checked games table, ids ranking rows by (fetched_at, game_id).

    ``as_of`` limits the snapshots to those fetched by then (None: all).  With
    ``latest`` the latest settled snapshot of a game wins instead of the first.
    Raises ``DataCheckError`` when a settled rostered row breaks a rule.
    """
    rows = checked_games(schedule_events, team_abbrs, name_lookup, zone_lookup, as_of, latest)
    return assign_ids(rows, ["first_fetch", "game_id"]).select("id", *GAME_COLUMNS)


__all__ = [
    "DataCheckError",
    "GAME_COLUMNS",
    "SETTLE_BUFFER",
    "as_timestamp",
    "away_side_games",
    "candidates",
    "check_games",
    "checked_games",
    "competitions",
    "fold_settled",
    "game_rows",
    "games_build",
    "outcome_columns",
    "per_game",
    "settled_snapshots",
    "with_venue_and_zone",
]
