"""Stream schedule snapshots into the games table.

The stream reads landed snapshots with a declared schema, keeps settled
competitions of rostered schedules, resolves venue and zone against static
lookups (broadcast behind a size check) and remembers for every game the
home-side candidate that wins so far, by the order of the games build.  A
better candidate retracts the stored row and inserts the new one.  Games are
dealt over a fixed number of groups with one state entry each, so that one
Python call compares many games at once and the state stays compressed.

The changes are appended by Spark's file sink, whose log names the files of
finished batches only.  Whoever reads them, as a table or as a stream, sees
every change once, whatever a stopped run left behind.  A candidate that breaks the
rules of the games build fails its task, so its batch is never stored.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from turnstile import schemas
from turnstile.functions import join_notes, local_iso, local_weekday
from turnstile.operators import DataCheckError
from turnstile.plans import games as gb
from turnstile.plans.season import Season
from turnstile.session import new_scratch_path, ship_with_tasks
from turnstile.sources.landing import landing_position
from turnstile.streaming.sinks import run_to_end

# What a candidate tells about its game, carried through the state as one JSON text.
GAME_FACTS = (
    "game_us bigint, short_name string, notes string, venue_id bigint, timezone string, attendance int, "
    "neutral_site boolean, team_id bigint, team_abbr string, score int, opponent_team_id bigint, "
    "opponent_team_abbr string, opponent_score int"
)
CANDIDATE_ORDER = ["o_fetch", "o_file", "o_row", "o_comp"]
# Groups that games are dealt over by a hash of their id.
GAME_GROUPS = 4096
# The winning candidates of one group of games, as the bytes of a Parquet file.
STATE_SCHEMA = "winners binary"
CHANGE_SCHEMA = "game_id bigint, sign int, fetched_us bigint, facts string"

# Games table columns carried by the changelog (the stored table without id).
CHANGELOG_SCHEMA = (
    "sign int, game_id bigint, game_dt timestamp, short_name string, notes string, venue_id bigint, "
    "game_dt_local string, game_dt_dow string, attendance int, neutral_site boolean, team_id bigint, "
    "team_abbr string, score int, opponent_team_id bigint, opponent_team_abbr string, "
    "opponent_score int, winner boolean, canceled boolean, fetched_at timestamp"
)


ship_with_tasks(sys.modules[__name__])


def schedule_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed schedule snapshots as a stream (a glob, so a single landed file also works)."""
    base = landing.rstrip("/")
    reader = spark.readStream.schema(schemas.SCHEDULE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(f"{base}/[s]chedule_events.parquet")
        .withColumn("landing_pos", landing_position())
    )


def first_candidates(candidates: pa.Table) -> pa.Table:
    """Each game's first row in candidate order; of equal ones a stored row stays."""
    ordered = candidates.sort_by([(name, "ascending") for name in ("game_id", *CANDIDATE_ORDER, "new")])
    games = ordered["game_id"].to_numpy()
    return ordered.filter(pa.array(np.append(True, games[1:] != games[:-1])))


def marked(candidates: pa.Table, new: int) -> pa.Table:
    """The candidates with the columns that are compared and kept, and whether they are ``new``."""
    kept = candidates.select(["game_id", *CANDIDATE_ORDER, "facts"])
    return kept.append_column("new", pa.array(np.full(len(kept), new, "int8")))


def keep_winners(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State function of one group of games: emits -old and +new for every game whose stored candidate is beaten."""
    stored = [marked(pq.read_table(io.BytesIO(state.get[0])), 0)] if state.exists else []
    found = []
    for frame in frames:
        if frame["problems"].any():
            broken = sorted(set(frame.loc[frame["problems"] > 0, "game_id"]))[:5]
            raise DataCheckError(f"settled schedule rows of games {broken} break the games build")
        found.append(marked(pa.table({name: pa.array(frame[name]) for name in ["game_id", *CANDIDATE_ORDER, "facts"]}), 1))
    best = first_candidates(pa.concat_tables(stored + found, promote_options="permissive"))
    won = best.filter(pc.equal(best["new"], 1))
    if not len(won):
        return
    packed = io.BytesIO()
    pq.write_table(best.drop_columns("new"), packed, compression="zstd", use_dictionary=["o_file"], write_statistics=False)
    state.update((packed.getvalue(),))
    changes = [(1, won)] + [(-1, old.filter(pc.is_in(old["game_id"], won["game_id"].combine_chunks()))) for old in stored]
    for sign, rows in changes:
        told = pd.DataFrame({"game_id": rows["game_id"].to_numpy(), "sign": sign, "fetched_us": rows["o_fetch"].to_numpy(), "facts": rows["facts"].to_pandas()})
        if len(told):
            yield told


def candidate_stream(stream: DataFrame, season: Season) -> DataFrame:
    """Settled rostered candidates that can win or break a rule: game and its group, order key, facts, number of problems."""
    settled = gb.settled_snapshots(stream, season.team_abbrs, None)
    resolved = gb.with_venue_and_zone(gb.candidates(settled), season.name_lookup, season.zone_lookup)
    problems = sum(
        F.col(p).cast("int") for p in gb.SHAPE_PROBLEMS
    ) + F.col("venue_id").isNull().cast("int") + (F.col("venue_id").isNotNull() & ~F.col("zone_ok")).cast("int")
    known = resolved.withColumns({"game_us": F.unix_micros("game_dt"), "notes": join_notes(F.col("headlines"))})
    return known.withColumn("problems", problems).where("game_id IS NOT NULL AND (home OR problems > 0)").select(
        F.pmod(F.xxhash64("game_id"), F.lit(GAME_GROUPS)).alias("game_group"),
        "game_id",
        "problems",
        gb.candidate_order().alias("order"),
        F.to_json(F.struct(*[part.split()[0] for part in GAME_FACTS.split(", ")])).alias("facts"),
    ).select("game_group", "game_id", "problems", "order.*", "facts")


def changelog_rows(changes: DataFrame) -> DataFrame:
    """Signed changelog rows with the games table's derived columns (local time, outcome)."""
    told = changes.select(
        "game_id", "sign", F.timestamp_micros("fetched_us").alias("fetched_at"), F.from_json("facts", GAME_FACTS).alias("facts")
    ).select("game_id", "sign", "fetched_at", "facts.*")
    told = told.withColumn("game_dt", F.timestamp_micros("game_us"))
    local = told.withColumn("game_dt_local", local_iso(F.col("game_dt"), F.col("timezone"))).withColumn(
        "game_dt_dow", local_weekday(F.col("game_dt"), F.col("timezone"))
    )
    return gb.outcome_columns(local).select(*[c.split()[0] for c in CHANGELOG_SCHEMA.split(", ")])


def ingest(
    spark: SparkSession, landing: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Run the ingest stream over all snapshots available now; returns the stream root.

    ``root`` holds ``changes`` (the changelog) and ``_checkpoints``; running
    again with the same root resumes from the checkpoint.
    """
    root = (root or new_scratch_path(spark, "stream")).rstrip("/")
    found = candidate_stream(schedule_stream(spark, landing, max_files_per_trigger), Season(spark, landing, None))
    changes = found.groupBy("game_group").applyInPandasWithState(
        keep_winners, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    run_to_end(changelog_rows(changes).writeStream.format("parquet").option("path", f"{root}/changes"), f"{root}/_checkpoints/ingest")
    return root


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{root.rstrip('/')}/changes")


def current_games(spark: SparkSession, root: str) -> DataFrame:
    """The games table as the changelog leaves it: rows inserted and not retracted."""
    log = read_changelog(spark, root)
    cols = [c.split()[0] for c in CHANGELOG_SCHEMA.split(", ") if not c.startswith("sign")]
    net = log.groupBy(*cols).agg(F.sum("sign").alias("net"))
    return net.where(F.col("net") > 0).select(*[c for c in gb.GAME_COLUMNS])


def stream_games_ingest(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Stream snapshots into the games table, first settled snapshot per game winning."""
    return current_games(spark, ingest(spark, landing, root))
