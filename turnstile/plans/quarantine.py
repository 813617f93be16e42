"""Loads that go on past faulty schedule entries.

The games build stops at the first settled competition that breaks a rule.
Here such competitions are set aside whole, with the reason, and everything
else loads.  Once the hand-kept venues are completed a replay loads what now
passes, from what was set aside alone.  Games once stored never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from turnstile import schemas
from turnstile.plans import games
from turnstile.plans.season import Season
from turnstile.plans.store import Store
from turnstile.session import new_scratch_path

STORED_GAMES = StructType([f for f in schemas.GAMES if f.name != "id"] + [StructField("replayed", BooleanType())])
SET_ASIDE = StructType([
    StructField("schedule_abbr", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landing_pos", StructType([StructField("file", StringType()), StructField("row", LongType())])),
    StructField("game_id", LongType()),
    StructField("game_dt", TimestampType()),
    StructField("short_name", StringType()),
    StructField("comp_pos", IntegerType()),
    StructField("comp", schemas.EVENT["competitions"].dataType.elementType),
    StructField("reason", StringType()),
])


class QuarantineStore(Store):
    """Stored ``games`` and the competitions ``set_aside``."""

    def schema(self, table: str) -> StructType:
        return STORED_GAMES if table == "games" else SET_ASIDE

    def read_or_empty(self, table: str) -> DataFrame:
        found = self.read(table)
        return self.spark.createDataFrame([], self.schema(table)) if found is None else found


def judged(competitions: DataFrame, name_lookup: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Settled competitions with the rules they break in ``reason`` (empty: none)."""
    rows = games.with_venue_and_zone(games.from_own_side(competitions, "comp"), name_lookup, zone_lookup)
    known = F.col("venue_id").isNotNull()
    rules = {
        "venue": ~known,
        "zone": known & ~F.col("zone_ok"),
        "competitors": F.col("competitors_not_two") | F.col("no_match") | F.col("several_match"),
        "scores": F.col("missing_score"),
    }
    return rows.withColumn("reason", F.array_join(F.array(*[F.when(broken, name) for name, broken in rules.items()]), ","))


def load_sound_games(store: QuarantineStore, rows: DataFrame, replayed: bool) -> None:
    """Add the games of faultless competitions, the earliest home-side one counting, unless they are stored."""
    found = games.game_rows(games.per_game(rows.where("reason = ''"))).drop("first_fetch")
    new = found.join(store.read_or_empty("games").select("game_id"), "game_id", "left_anti")
    store.write("games", new.withColumn("replayed", F.lit(replayed)), max(1, store.generation("games")))


def load_past_faults(store: QuarantineStore, season: Season) -> None:
    """Load the season's games and set faulty competitions aside, in place of those of earlier loads.

    The schedules are scanned twice, as the faulty competitions are few but
    kept whole.
    """
    settled = games.settled_snapshots(season.schedule_events, season.team_abbrs, season.as_of)
    rows = judged(games.competitions(settled), season.name_lookup, season.zone_lookup)
    store.replace("set_aside", rows.where("reason != ''"))
    load_sound_games(store, rows, replayed=False)


def replay(store: QuarantineStore, season: Season) -> None:
    """Load what was set aside and passes by now; the rest stays aside with its present reason.  Reads no schedules."""
    rows = judged(store.read_or_empty("set_aside").drop("reason"), season.name_lookup, season.zone_lookup)
    load_sound_games(store, rows, replayed=True)
    store.replace("set_aside", rows.where("reason != ''"))


def quarantine_load(spark: SparkSession, landing: str, store: str | None = None, as_of=None) -> DataFrame:
    """Load games past faulty schedule entries, which are set aside; returns the stored games."""
    target = QuarantineStore(spark, store or new_scratch_path(spark, "quarantine"))
    load_past_faults(target, Season(spark, landing, as_of))
    return target.read_or_empty("games")


def quarantine_replay(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Load the competitions of ``store`` that were set aside and now pass; returns the stored games."""
    target = QuarantineStore(spark, store)
    replay(target, Season(spark, landing))
    return target.read_or_empty("games")
