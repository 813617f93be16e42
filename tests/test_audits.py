"""Audits on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from turnstile import schemas
from turnstile.plans import audits, dimensions
from turnstile.plans.hand import promotions_load


def hand(spark, name, rows):
    """A hand-kept file as read from landing: declared text columns plus file order."""
    declared = schemas.HAND_FILES[name]
    with_pos = spark.createDataFrame(
        [tuple(r) + (i,) for i, r in enumerate(rows)], StructType(declared.fields + [StructField("__i", LongType())])
    )
    return with_pos.select(
        *schemas.HAND_FILES[name].fieldNames(),
        F.struct(F.lit("file-a").alias("file"), F.col("__i").alias("row")).alias("file_order"),
    )


def test_hand_tables_validate(spark):
    # Made-up hand-kept rows with one problem of each kind.
    files = {
        "hand_venues": hand(
            spark,
            "hand_venues",
            [
                ("-1", "Site A", "20000", "True", "False", "A", "", ""),
                ("", "Site B", "x", "yes", "1", "B", "", ""),
                ("-1", "Site A again", "21000", "False", "0", "A", "", ""),
            ],
        ),
        "venue_zones": hand(
            spark,
            "venue_zones",
            [("1", "X", "US/Eastern"), ("2", "Y", "Mars/Base"), ("1", "X", "America/Chicago"), ("a", "Z", "UTC")],
        ),
        "promotions": hand(
            spark,
            "promotions",
            [
                ("1", "AAA", "2026-07-04", "Fireworks", ""),
                ("1", "AAA", "2026-07-04", "Fireworks", "Later"),
                ("1", "AAA", "2026-02-30", "Cap Day", None),
                ("", "AAA", "2026-07-05", "Hat", None),
            ],
        ),
        "game_revenue": hand(spark, "game_revenue", [("10", "100.0"), ("10", "5"), ("11", "1.5"), ("x", "")]),
    }
    got = {
        (r.table_name, r.row_number, r.column_name, r.problem)
        for r in audits.hand_tables_validate_frame(files, dimensions.known_zones(spark)).collect()
    }
    assert got == {
        ("hand_venues", 2, "venue_id", "missing_key"),
        ("hand_venues", 2, "capacity", "bad_integer"),
        ("hand_venues", 2, "indoor", "bad_boolean"),
        ("hand_venues", 3, "venue_id", "duplicate_key"),
        ("venue_zones", 2, "timezone", "bad_zone"),
        ("venue_zones", 1, "venue_id", "superseded"),
        ("venue_zones", 4, "venue_id", "bad_integer"),
        ("promotions", 2, "team_abbr", "duplicate_key"),
        ("promotions", 3, "game_date_local", "bad_date"),
        ("promotions", 4, "venue_id", "missing_key"),
        ("game_revenue", 2, "game_id", "duplicate_key"),
        ("game_revenue", 3, "revenue", "bad_integer"),
        ("game_revenue", 4, "game_id", "bad_integer"),
    }


def test_promotions_without_game_nearest_date(spark):
    # Made-up promotions and games of one team.
    promos = promotions_load(
        hand(
            spark,
            "promotions",
            [
                ("1", "AAA", "2026-07-04", "On a game day", None),
                ("1", "AAA", "2026-07-06", "Between, tie", None),
                ("1", "AAA", "2026-07-09", "After", None),
                ("1", "BBB", "2026-07-04", "No games", None),
                ("1", "AAA", "", "No date", None),
            ],
        )
    )
    games = spark.createDataFrame(
        [("AAA", "2026-07-04T19:05:00-04:00"), ("AAA", "2026-07-08T19:05:00-04:00")], "team_abbr string, game_dt_local string"
    )
    got = {r.event: r.nearest_game_date for r in audits.promotions_without_game_frame(promos, games).collect()}
    assert got == {
        "Between, tie": dt.date(2026, 7, 4),
        "After": dt.date(2026, 7, 8),
        "No games": None,
        "No date": None,
    }


def test_venue_capacity_history_versions(spark):
    # Made-up venue records of successive team document fetches.
    t = [dt.datetime(2026, 3, d) for d in (1, 2, 3, 4)]
    records = spark.createDataFrame(
        [
            (0, t[0], 1, 7, "Park", 100, False, True),
            (0, t[1], 2, 7, "Park", 100, False, True),
            (0, t[2], 3, 7, "Park", 120, False, True),
            (0, t[3], 4, 7, "Park", 100, False, True),
        ],
        "source_rank int, fetched_at timestamp, doc_id long, venue_id long, name string, capacity int, indoor boolean, grass boolean",
    )
    got = [(r.version, r.valid_from, r.valid_to, r.capacity) for r in audits.venue_capacity_history_frame(records).orderBy("version").collect()]
    assert got == [(1, t[0], t[2], 100), (2, t[2], t[3], 120), (3, t[3], None, 100)]


def found(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


# Made-up records of parks, as they are read from team documents.
RECORDS = (
    "source_rank int, fetched_at timestamp, doc_id long, file_order struct<file string, row long>, venue_id long,"
    " name string, capacity int, indoor boolean, grass boolean"
)


def test_venue_lookup_audit(spark):
    day = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    records = spark.createDataFrame(
        [
            (0, day[0], 1, None, 1, "Old Park", 100, False, True),
            (0, day[1], 2, None, 2, "Shared Name", 100, False, True),
            (0, day[2], 3, None, 3, "Shared Name", 100, False, True),
            (0, day[2], 4, None, 4, None, 100, False, True),
        ],
        RECORDS,
    )
    played = spark.createDataFrame([("Old Park",), ("Shared Name",), ("Shared Name",), ("Nowhere",), (None,)], "venue_name string")
    got = found(audits.venue_lookup_audit_frame(played, records), "venue_name", "problem", "n_rows", "n_venue_ids", "resolved_venue_id")
    assert got == sorted(
        [("Shared Name", "ambiguous", 2, 2, 3), ("Nowhere", "unknown", 1, 0, None), (None, "unknown", 1, 0, None)], key=repr
    )


def test_zone_coverage_audit(spark):
    # Made-up zone listings: park 2 listed twice, 3 with a zone that doesn't exist, 4 not listed, 9 not a park.
    listed = [("1", "A", "UTC"), ("2", "B", "US/Eastern"), ("2", "B", "UTC"), ("3", "C", "Mars/Base"), ("9", "D", "UTC"), ("x", "E", "UTC")]
    zones = hand(spark, "venue_zones", listed)
    parks = spark.createDataFrame([(1,), (2,), (3,), (4,)], "venue_id long")
    got = found(audits.zone_coverage_audit_frame(parks, zones, dimensions.known_zones(spark)), "venue_id", "problem", "timezone", "n_listings")
    assert got == [
        (2, "relisted", "UTC", 2), (3, "invalid_zone", "Mars/Base", 1), (4, "no_zone", None, 0), (9, "no_venue", "UTC", 1),
    ]


def test_roster_coverage_audit(spark):
    # Made-up teams: BBB has no document, CCC is not on the roster, and DDD's document names another team.
    roster = spark.createDataFrame([("AAA",), ("BBB",), ("DDD",)], "abbr string")
    docs = spark.createDataFrame(
        [("AAA", ("AAA",)), ("CCC", ("CCC",)), ("CCC", ("CCC",)), ("DDD", ("EEE",)), ("DDD", (None,))],
        "request_abbr string, team struct<abbreviation string>",
    )
    teams = spark.createDataFrame([("AAA",), ("DDD",), (None,)], "abbr string")
    schedules = spark.createDataFrame([("AAA",), ("FFF",), ("FFF",), ("FFF",)], "schedule_abbr string")
    assert found(audits.roster_coverage_audit_frame(roster, docs, teams, schedules), "abbr", "problem", "n_rows") == [
        ("BBB", "no_team_doc", 0),
        ("CCC", "doc_not_on_roster", 2),
        ("DDD", "abbr_mismatch", 2),
        ("DDD", "no_schedule", 0),
        ("FFF", "schedule_not_on_roster", 3),
    ]


def test_competitor_shape_audit(spark):
    # Made-up schedule rows: game 1 is faulty in two fetches, once in two ways; game 2 is in order.
    day = [dt.datetime(2026, 5, d) for d in (1, 2)]
    rows = spark.createDataFrame(
        [(1, day[1], True, True, False, False), (1, day[0], True, False, False, False), (2, day[0], False, False, False, False)],
        "game_id long, fetched_at timestamp, competitors_not_two boolean, no_match boolean, several_match boolean, missing_score boolean",
    )
    assert found(audits.competitor_shape_audit_frame(rows), "game_id", "problem", "n_rows", "first_fetched_at") == [
        (1, "competitors_not_two", 2, day[0]),
        (1, "no_match", 1, day[1]),
    ]


def test_orphan_reference_audit(spark):
    # Made-up tables in which each reference dangles once; nulls refer to nothing.
    teams = spark.createDataFrame([(1, "AAA", 10), (2, "BBB", 11), (3, None, None)], "team_id long, abbr string, venue_id long")
    venues = spark.createDataFrame([(10,)], "venue_id long")
    games = spark.createDataFrame([(100, 1, 2), (101, 8, 1), (102, 8, 9)], "game_id long, team_id long, opponent_team_id long")
    promotions = spark.createDataFrame([(10, "AAA"), (12, "CCC"), (None, None)], "venue_id long, team_abbr string")
    revenue = spark.createDataFrame([(100,), (200,), (None,)], "game_id long")
    got = found(audits.orphan_reference_audit_frame(teams, venues, games, promotions, revenue), "relation", "key_value", "n_rows")
    assert got == [
        ("game_opponent", "9", 1),
        ("game_team", "8", 2),
        ("promotion_team", "CCC", 1),
        ("promotion_venue", "12", 1),
        ("revenue_game", "200", 1),
        ("team_venue", "11", 1),
    ]


def test_shared_park_tenants(spark):
    teams = spark.createDataFrame([("BBB", 1), ("AAA", 1), ("CCC", 2), ("DDD", None), ("EEE", None)], "abbr string, venue_id long")
    venues = spark.createDataFrame([(1, "Both"), (2, "One")], "venue_id long, name string")
    got = audits.shared_park_tenants_frame(venues, teams).collect()
    assert [tuple(row) for row in got] == [(1, "Both", 2, ["AAA", "BBB"])]


def test_snapshot_revisions(spark):
    # Made-up snapshots: game 1 was corrected, game 2 repeats itself, and game 3 differs only on the away team's side.
    day = [dt.datetime(2026, 5, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame(
        [
            (1, True, day[2], ("f", 3), 0, 1200, 3, 1),
            (1, True, day[0], ("f", 1), 0, None, 2, 1),
            (1, True, day[1], ("f", 2), 0, 900, 3, 1),
            (2, True, day[0], ("f", 4), 0, 500, 1, 0),
            (2, True, day[1], ("f", 5), 0, 500, 1, 0),
            (3, True, day[0], ("f", 6), 0, 700, 4, 0),
            (3, False, day[1], ("g", 1), 0, 701, 0, 4),
        ],
        "game_id long, home boolean, fetched_at timestamp, landing_pos struct<file string, row long>, comp_pos int,"
        " attendance int, score int, opponent_score int",
    )
    got = [tuple(row) for row in audits.snapshot_revisions_frame(rows).collect()]
    assert got == [(1, 3, day[0], day[2], None, 1200, 2, 3, 1, 1)]
