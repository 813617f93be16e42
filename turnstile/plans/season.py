"""One season's inputs and builds, read from a landing folder.

``Season`` reads each landed dataset once per job with its declared schema and
memoises the builds that later steps share (roster, teams, venue records,
lookups, games).  Small dimension results are persisted; the games table is
staged by its build.  Jobs that return no surrogate ids take the unnumbered
tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import dimensions, games, hand
from turnstile.sources import landing as landed


def _keep(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class Season:
    """Landed inputs of one season and the tables built from them.

    Schedule snapshots fetched after ``as_of`` are left out; without it all count.
    ``source`` is the module that reads ``landing``: ``sources.landing`` for
    Parquet tables or ``sources.files`` for raw files.  With ``all_seasons``
    the snapshots of earlier seasons count too (Parquet tables only).
    """

    def __init__(self, spark: SparkSession, landing: str, as_of=None, source=landed, all_seasons: bool = False):
        self.spark = spark
        self.landing = landing
        self.as_of = as_of
        self.source = source
        self.all_seasons = all_seasons

    # ------------------------------------------------------------ raw inputs
    @cached_property
    def team_index(self) -> DataFrame:
        return self.source.read_team_index(self.spark, self.landing)

    @cached_property
    def team_docs(self) -> DataFrame:
        return self.source.read_team_docs(self.spark, self.landing)

    @cached_property
    def schedule_events(self) -> DataFrame:
        scan = self.source.read_all_schedule_events if self.all_seasons else self.source.read_schedule_events
        return scan(self.spark, self.landing, with_position=True)

    def hand(self, name: str) -> DataFrame:
        return self.source.read_hand_file(self.spark, self.landing, name)

    # ------------------------------------------------------------ dimensions
    @cached_property
    def roster(self) -> DataFrame:
        return _keep(dimensions.roster_abbrs(self.team_index))

    @cached_property
    def teams(self) -> DataFrame:
        return _keep(dimensions.teams_build(self.team_docs, self.roster))

    @cached_property
    def unnumbered_teams(self) -> DataFrame:
        return _keep(dimensions.team_rows(self.team_docs, self.roster).drop(*dimensions.DOC_ORDER))

    @cached_property
    def team_abbrs(self) -> DataFrame:
        return _keep(self.unnumbered_teams.where("abbr is not null").select("abbr").distinct())

    @cached_property
    def venue_records(self) -> DataFrame:
        return _keep(dimensions.venue_records(self.team_docs, self.roster, self.hand("hand_venues")))

    @cached_property
    def venues(self) -> DataFrame:
        return _keep(dimensions.venues_build(self.venue_records))

    @cached_property
    def unnumbered_venues(self) -> DataFrame:
        return _keep(dimensions.venue_rows(self.venue_records).select(*dimensions.VENUE_COLUMNS))

    @cached_property
    def name_lookup(self) -> DataFrame:
        return _keep(dimensions.venue_name_lookup(self.venue_records))

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return _keep(dimensions.venue_zone_lookup(self.hand("venue_zones")))

    # ------------------------------------------------------------ facts
    @cached_property
    def games(self) -> DataFrame:
        return games.games_build(
            self.schedule_events, self.team_abbrs, self.name_lookup, self.zone_lookup, self.as_of
        )

    @cached_property
    def unnumbered_games(self) -> DataFrame:
        """The games table without ``id``, which saves a range shuffle, a sort and a write."""
        return games.checked_games(
            self.schedule_events, self.team_abbrs, self.name_lookup, self.zone_lookup, self.as_of
        ).drop("first_fetch")

    @cached_property
    def ordered_games(self) -> DataFrame:
        """The games table with what orders its ids in their place, for loads that number new games only."""
        rows = games.checked_games(self.schedule_events, self.team_abbrs, self.name_lookup, self.zone_lookup, self.as_of)
        return rows.withColumn("id", F.struct("first_fetch", "game_id")).drop("first_fetch")

    def games_latest(self) -> DataFrame:
        return games.games_build(
            self.schedule_events, self.team_abbrs, self.name_lookup, self.zone_lookup, self.as_of, latest=True
        )

    @cached_property
    def promotions(self) -> DataFrame:
        return hand.promotions_load(self.hand("promotions"))

    @cached_property
    def revenue(self) -> DataFrame:
        return hand.revenue_load(self.hand("game_revenue"))
