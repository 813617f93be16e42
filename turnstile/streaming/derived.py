"""Streaming results maintained from the games changelog.

Each job reads the ingest changelog as a file stream (finished batches only)
and keeps a running aggregate of *signed* contributions: a
retracted game row subtracts exactly what it once added.  Results are written
per micro-batch in update mode; the current value of a key is its row from
the latest batch.  Every stream keeps its progress in its own checkpoint, so
a rerun with the same root resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions import integer_text, local_date, promo_label, ratio, utc_wall_time
from turnstile.operators import join_small
from turnstile.plans.season import Season
from turnstile.plans.reports import sides
from turnstile.session import new_scratch_path
from turnstile.streaming.ingest import CHANGELOG_SCHEMA, ingest, schedule_stream
from turnstile.streaming.sinks import read_batches, read_latest, run_to_end, write_batch


def changelog_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ingest changelog as a stream; the sink's log keeps unfinished batches out."""
    return spark.readStream.schema(CHANGELOG_SCHEMA).parquet(f"{root.rstrip('/')}/changes")


def _run_update(stream: DataFrame, root: str, name: str) -> str:
    out = f"{root}/{name}"
    run_to_end(
        stream.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, out, i)),
        f"{root}/_checkpoints/{name}",
    )
    return out


def _run_append(stream: DataFrame, root: str, name: str) -> str:
    out = f"{root}/{name}"
    run_to_end(
        stream.writeStream.outputMode("append").foreachBatch(lambda df, i: write_batch(df, out, i)),
        f"{root}/_checkpoints/{name}",
    )
    return out


def _ingested(spark: SparkSession, landing: str, root: str | None) -> str:
    return ingest(spark, landing, root)


# ---------------------------------------------------------------- venue and day totals

VENUE_DAY_SCHEMA = "venue_id bigint, local_date date, n_games bigint, total_attendance bigint"


def venue_day_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("venue_id", local_date(F.col("game_dt_local")).alias("local_date")).agg(
        F.sum("sign").cast("bigint").alias("n_games"),
        F.sum(F.col("sign") * F.col("attendance")).cast("bigint").alias("total_attendance"),
    )


def stream_venue_day_attendance(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Running crowd totals per park and local day as games stream in."""
    root = _ingested(spark, landing, root)
    out = _run_update(venue_day_totals(changelog_stream(spark, root)), root, "venue_day_attendance")
    rows = read_latest(spark, out, VENUE_DAY_SCHEMA, ["venue_id", "local_date"])
    return rows.where(F.col("n_games") > 0)


# ---------------------------------------------------------------- first results per fetch day

RESULTS_PER_DAY_SCHEMA = "day date, n_games bigint"


def new_results_per_day(changes: DataFrame) -> DataFrame:
    """Games whose result first appeared on each UTC day, by a one-day window on fetch time."""
    window = F.window("fetched_at", "1 day")
    return changes.groupBy(window.alias("w")).agg(F.sum("sign").cast("bigint").alias("n_games")).select(
        utc_wall_time(F.col("w.start")).cast("date").alias("day"), "n_games"
    )


def stream_new_results_per_day(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Per UTC day, the games whose result first appeared in a schedule fetched that day."""
    root = _ingested(spark, landing, root)
    out = _run_update(new_results_per_day(changelog_stream(spark, root)), root, "new_results_per_day")
    rows = read_latest(spark, out, RESULTS_PER_DAY_SCHEMA, ["day"])
    return rows.where(F.col("n_games") > 0)


# ---------------------------------------------------------------- standings

STANDINGS_PARTS_SCHEMA = (
    "team_id bigint, wins bigint, losses bigint, ties bigint, runs_for bigint, runs_against bigint"
)


def standings_parts(changes: DataFrame) -> DataFrame:
    s = sides(changes.where(F.col("canceled") == F.lit(False)).withColumn("sgn", F.col("sign")), carry=("sgn",))
    return s.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.sum(F.when(F.col("own_score") > F.col("other_score"), F.col("sgn")).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(F.when(F.col("own_score") < F.col("other_score"), F.col("sgn")).otherwise(0)).cast("bigint").alias("losses"),
        F.sum(F.when(F.col("own_score") == F.col("other_score"), F.col("sgn")).otherwise(0)).cast("bigint").alias("ties"),
        F.sum(F.col("sgn") * F.col("own_score")).cast("bigint").alias("runs_for"),
        F.sum(F.col("sgn") * F.col("other_score")).cast("bigint").alias("runs_against"),
    )


def stream_team_standings(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Live standings maintained from the streaming games table."""
    root = _ingested(spark, landing, root)
    stream = standings_parts(changelog_stream(spark, root))
    out = _run_update(stream, root, "team_standings")
    parts = read_latest(spark, out, STANDINGS_PARTS_SCHEMA, ["team_id"])
    gp = F.col("wins") + F.col("losses") + F.col("ties")
    teams = Season(spark, landing, None).unnumbered_teams.select("team_id", "abbr")
    named = join_small(parts.where(gp > 0), teams, "team_id", "left")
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


# ---------------------------------------------------------------- promotion matches

PROMOTION_MATCH_COLUMNS = [
    "id",
    "venue_id",
    "name",
    "game_dt_local",
    "game_dt_dow",
    "event",
    "attendance",
    "capacity",
    "attenance_pct",
    "team_abbr",
    "opponent_team_abbr",
    "winner",
    "score",
    "opponent_score",
    "run_diff",
]
PROMOTION_MATCH_SCHEMA = (
    "sign int, game_id bigint, id bigint, venue_id bigint, name string, game_dt_local string, "
    "game_dt_dow string, event string, attendance int, capacity int, attenance_pct double, "
    "team_abbr string, opponent_team_abbr string, winner boolean, score int, opponent_score int, run_diff int"
)


def promotion_matches(changes: DataFrame, promotions: DataFrame, venues: DataFrame) -> DataFrame:
    """Signed matches of streamed game rows with static promotions (team and local date)."""
    g = changes.select(
        "sign",
        "game_id",
        F.col("team_abbr").alias("g_team_abbr"),
        local_date(F.col("game_dt_local")).alias("local_date"),
        "game_dt_local",
        "game_dt_dow",
        "attendance",
        "opponent_team_abbr",
        "winner",
        "score",
        "opponent_score",
    )
    cond = (g["g_team_abbr"] == promotions["team_abbr"]) & (g["local_date"] == promotions["game_date_local"])
    matched = g.join(promotions, cond)
    withv = join_small(matched, venues.select("venue_id", "name", "capacity"), "venue_id")
    return withv.select(
        "sign",
        "game_id",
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
    )


def stream_promotion_matches(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Promotions matched to their games as results stream in."""
    root = _ingested(spark, landing, root)
    season = Season(spark, landing, None)
    stream = promotion_matches(changelog_stream(spark, root), season.promotions, season.unnumbered_venues)
    out = _run_append(stream, root, "promotion_matches")
    rows = read_batches(spark, out, PROMOTION_MATCH_SCHEMA).drop("batch_id")
    keep = [c for c in rows.columns if c != "sign"]
    net = rows.groupBy(*keep).agg(F.sum("sign").alias("net"))
    return net.where(F.col("net") > 0).select(*PROMOTION_MATCH_COLUMNS)


# ---------------------------------------------------------------- exact repeats

DEDUP_SCHEMA = "row_hash string, schedule_abbr string, fetched_at timestamp, game_id bigint, n_copies bigint"


def snapshot_copies(stream: DataFrame) -> DataFrame:
    """Copies of each distinct whole snapshot row, keyed by a SHA-256 of the full row."""
    whole = F.to_json(F.struct(*[F.col(c) for c in schemas.SCHEDULE_EVENTS.fieldNames()]))
    return stream.groupBy(
        F.sha2(whole, 256).alias("row_hash"),
        "schedule_abbr",
        "fetched_at",
        integer_text(F.col("event.id")).alias("game_id"),
    ).agg(F.count(F.lit(1)).alias("n_copies"))


def stream_snapshot_dedup(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Drop exact repeated landings from the schedule stream, counting copies."""
    root = (root or new_scratch_path(spark, "stream")).rstrip("/")
    stream = schedule_stream(spark, landing).drop("landing_pos")
    out = _run_update(snapshot_copies(stream), root, "snapshot_dedup")
    rows = read_latest(spark, out, DEDUP_SCHEMA, ["row_hash", "schedule_abbr", "fetched_at", "game_id"])
    return rows.select("schedule_abbr", "fetched_at", "game_id", "n_copies")


__all__ = [
    "stream_new_results_per_day",
    "stream_promotion_matches",
    "stream_snapshot_dedup",
    "stream_team_standings",
    "stream_venue_day_attendance",
]
