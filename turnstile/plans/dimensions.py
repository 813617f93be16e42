"""Roster, teams, venues and time zones from the landed documents.

* The roster is every abbreviation listed under the first league of the first
  sport of each league index document; other sports and leagues are ignored.
* Team detail documents count only when requested for a rostered
  abbreviation.  Their load order is (fetched_at, doc_id): the first document
  of a team wins.
* Venue records come from rostered team documents in load order, then from
  the hand-kept neutral sites in file order.  Venue 1 is reported as indoor by
  the feed although it has no roof, so its team-document records are
  corrected.  The first record of a venue id wins for the venues table; the
  last record with a given name wins for name lookups.
* A venue's zone is its last listing in the hand-kept zone file.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import flag_text, integer_text
from turnstile.operators import assign_ids, first_per_key, join_small, last_per_key

# Venue ids whose feed values are known to be wrong, with the corrected values.
VENUE_OVERRIDES = {1: {"indoor": False}}

# Order of venue records: team documents before hand-kept rows.
RECORD_ORDER = ["source_rank", "fetched_at", "doc_id", "file_order"]
DOC_ORDER = ["fetched_at", "doc_id"]


def roster_rows(team_index: DataFrame) -> DataFrame:
    """One row per entry of ``sports[0].leagues[0].teams``: doc_id, fetched_at, pos, abbr."""
    league = F.get(F.get(F.col("sports"), 0)["leagues"], 0)["teams"]
    return team_index.select(
        "doc_id", "fetched_at", F.posexplode(league).alias("pos", "entry")
    ).select(
        "doc_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.team.abbreviation").alias("abbr"),
    )


def roster_abbrs(team_index: DataFrame) -> DataFrame:
    """Distinct rostered abbreviations (column ``abbr``)."""
    return roster_rows(team_index).where(F.col("abbr").isNotNull()).select("abbr").distinct()


def rostered_team_docs(team_docs: DataFrame, roster: DataFrame) -> DataFrame:
    """Team documents requested for a rostered abbreviation (exact, case-sensitive)."""
    return join_small(
        team_docs, roster.withColumnRenamed("abbr", "request_abbr"), "request_abbr", "left_semi"
    )


def team_rows(team_docs: DataFrame, roster: DataFrame) -> DataFrame:
    """Kept team rows (one per integer team id, first document in load order), not yet numbered."""
    docs = rostered_team_docs(team_docs, roster).select(
        "fetched_at",
        "doc_id",
        integer_text(F.col("team.id")).alias("team_id"),
        F.col("team.name").alias("name"),
        F.col("team.abbreviation").alias("abbr"),
        F.col("team.displayName").alias("full_name"),
        F.col("team.location").alias("location"),
        integer_text(F.col("team.franchise.venue.id")).alias("venue_id"),
    ).where(F.col("team_id").isNotNull())
    return first_per_key(docs, ["team_id"], DOC_ORDER)


def teams_build(team_docs: DataFrame, roster: DataFrame) -> DataFrame:
    """The teams table: one row per integer team id, the first document in load order winning."""
    return assign_ids(team_rows(team_docs, roster), DOC_ORDER).drop("fetched_at", "doc_id")


def _apply_overrides(records: DataFrame) -> DataFrame:
    for venue_id, values in VENUE_OVERRIDES.items():
        for column, value in values.items():
            records = records.withColumn(
                column,
                F.when(F.col("venue_id") == F.lit(venue_id), F.lit(value)).otherwise(F.col(column)),
            )
    return records


def team_doc_venue_records(team_docs: DataFrame, roster: DataFrame) -> DataFrame:
    """Venue records of rostered team documents, corrected, in load order."""
    venue = F.col("team.franchise.venue")
    records = rostered_team_docs(team_docs, roster).select(
        F.lit(0).alias("source_rank"),
        "fetched_at",
        "doc_id",
        F.lit(None).cast("struct<file:string,row:bigint>").alias("file_order"),
        integer_text(venue["id"]).alias("venue_id"),
        venue["fullName"].alias("name"),
        venue["capacity"].alias("capacity"),
        venue["indoor"].alias("indoor"),
        venue["grass"].alias("grass"),
        venue["address"]["city"].alias("city"),
        venue["address"]["state"].alias("state"),
        venue["address"]["zipCode"].alias("zipcode"),
    )
    return _apply_overrides(records)


def hand_venue_records(hand_venues: DataFrame) -> DataFrame:
    """Hand-kept neutral sites cast from text, in file order (not corrected)."""
    return hand_venues.select(
        F.lit(1).alias("source_rank"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("doc_id"),
        "file_order",
        integer_text(F.col("venue_id")).alias("venue_id"),
        "name",
        integer_text(F.col("capacity"), "int").alias("capacity"),
        flag_text(F.col("indoor")).alias("indoor"),
        flag_text(F.col("grass")).alias("grass"),
        "city",
        "state",
        "zipcode",
    )


def venue_records(team_docs: DataFrame, roster: DataFrame, hand_venues: DataFrame) -> DataFrame:
    """All venue records with a venue id, in record order (see ``RECORD_ORDER``)."""
    records = team_doc_venue_records(team_docs, roster).unionByName(hand_venue_records(hand_venues))
    return records.where(F.col("venue_id").isNotNull())


VENUE_COLUMNS = ["venue_id", "name", "capacity", "indoor", "grass", "city", "state", "zipcode"]


def venue_rows(records: DataFrame) -> DataFrame:
    """The first record of each venue id, not yet numbered."""
    return first_per_key(records, ["venue_id"], RECORD_ORDER).select(*RECORD_ORDER, *VENUE_COLUMNS)


def venues_build(records: DataFrame) -> DataFrame:
    """The venues table: the first record of each venue id, ids in record order."""
    return assign_ids(venue_rows(records), RECORD_ORDER).select("id", *VENUE_COLUMNS)


def venue_name_lookup(records: DataFrame) -> DataFrame:
    """Name -> venue_id, the last record with that exact name winning."""
    named = records.where(F.col("name").isNotNull()).select(*RECORD_ORDER, "name", "venue_id")
    return last_per_key(named, ["name"], RECORD_ORDER).select(
        F.col("name").alias("venue_name"), "venue_id"
    )


def known_zones(spark: SparkSession) -> DataFrame:
    """IANA zone names known to the runtime, legacy aliases such as US/Eastern included.

    A fixed catalogue of a few hundred names, independent of the data.
    """
    names = sorted(zoneinfo.available_timezones())
    return spark.createDataFrame([(n,) for n in names], "timezone string")


def zone_listings(venue_zones: DataFrame) -> DataFrame:
    """Zone file rows with an integer venue id: venue_id, timezone, file_order."""
    return venue_zones.select(
        integer_text(F.col("venue_id")).alias("venue_id"), "city", "timezone", "file_order"
    ).where(F.col("venue_id").isNotNull())


def venue_zone_lookup(venue_zones: DataFrame) -> DataFrame:
    """venue_id -> timezone (last listing wins) and whether the zone name is known."""
    spark = venue_zones.sparkSession
    last = last_per_key(zone_listings(venue_zones), ["venue_id"], ["file_order"])
    known = known_zones(spark).withColumn("zone_known", F.lit(True))
    # The zone catalogue is a fixed list of a few hundred names: bounded by construction.
    return last.select("venue_id", "timezone").join(F.broadcast(known), "timezone", "left").select(
        "venue_id", "timezone", F.coalesce(F.col("zone_known"), F.lit(False)).alias("zone_known")
    )
