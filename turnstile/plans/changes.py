"""What changed in the games table between two refreshes, and copies kept up to date from it.

Copies of the games table elsewhere need not be sent whole again: a change set
holds one row per game that was added, removed or corrected, and applying it
to the old state gives the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import games
from turnstile.plans.games import GAME_COLUMNS
from turnstile.plans.season import Season
from turnstile.session import new_scratch_path, stage

VALUES = [name for name in GAME_COLUMNS if name != "game_id"]


def game_states(season: Season, before, after) -> tuple[DataFrame, DataFrame]:
    """The games table as of two instants, the latest settled snapshot of each game counting.

    Both states come from one scan and one shuffle of the snapshots.  The
    checks of the games build cover the later state, which holds every
    snapshot of the earlier one.
    """
    first, second = games.as_timestamp(before), games.as_timestamp(after)
    settled = games.settled_snapshots(season.schedule_events, season.team_abbrs, F.greatest(first, second))
    resolved = games.with_venue_and_zone(games.candidates(settled), season.name_lookup, season.zone_lookup)
    seen = [games.winning_candidate(True, F.col("fetched_at") <= at).alias(name) for name, at in (("before", first), ("after", second))]
    folded = stage(games.per_game(resolved, *seen, latest=True), "game-states")
    games.check_games(folded)
    old, new = (games.game_rows(folded.withColumn("pick", F.col(name))).select(*GAME_COLUMNS) for name in ("before", "after"))
    return old, new


def compare_games(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per game that was ``added``, ``removed`` or ``changed`` between two states of the games table.

    Nulls equal nulls.  The games columns hold the values of ``after``, for
    removed games those of ``before``; ``changed_columns`` names what differs
    in a changed game, in the order of the table's columns.
    """
    old, new = (state.select("game_id", F.struct(*VALUES).alias(side)) for state, side in ((before, "old"), (after, "new")))
    both = old.join(new, "game_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_join(F.array(*[F.when(~F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}")), v) for v in VALUES]), ",")
    found = both.select(change.alias("change"), differing.alias("differing"), "game_id", F.coalesce("new", "old").alias("now"))
    return found.where("change != 'changed' OR differing != ''").select(
        "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"), "game_id", "now.*"
    )


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """The state a change set leads to, from a copy of the state it starts at."""
    kept = copy.select(*GAME_COLUMNS).join(changes.select("game_id"), "game_id", "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").select(*GAME_COLUMNS))


def games_changes(spark: SparkSession, landing: str, before=None, after=None, out: str | None = None) -> DataFrame:
    """Write the change set between the games tables as of two instants, and a copy brought up to date by it.

    ``<out>/changes`` holds the change set, which is returned, and
    ``<out>/games`` the copy.  ``before`` may be the later instant.
    """
    if before is None or after is None:
        raise ValueError("games_changes needs two instants, before and after")
    root = (out or new_scratch_path(spark, "games-changes")).rstrip("/")
    old, new = game_states(Season(spark, landing), before, after)
    compare_games(old, new).write.mode("errorifexists").parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    apply_changes(old, changes).write.mode("errorifexists").parquet(f"{root}/games")
    return changes
