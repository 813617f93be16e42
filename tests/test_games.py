"""Games build rules on small made-up schedule snapshots."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from turnstile import schemas
from turnstile.operators import DataCheckError
from turnstile.plans import games
from turnstile.session import stage

UTC = dt.timezone.utc


def side(team_id, abbr, home_away, score):
    return (str(team_id), home_away, (abbr,), None if score is None else (float(score),))


def comp(attendance, venue, competitors, notes=None, neutral=False):
    return (attendance, neutral, (venue,), None if notes is None else [(n,) for n in notes], competitors)


def event(game_id, start, comps, short="AWY @ HOM"):
    return (str(game_id), start, short, comps)


def snapshots(spark, rows):
    """Rows of (schedule_abbr, fetched_at, event); landing order is list order."""
    df = spark.createDataFrame(
        [(a, f, e, i) for i, (a, f, e) in enumerate(rows)],
        StructType(schemas.SCHEDULE_EVENTS.fields + [StructField("row", LongType())]),
    )
    return df.withColumn("landing_pos", F.struct(F.lit("landing").alias("file"), F.col("row").alias("row"))).drop("row")


@pytest.fixture()
def lookups(spark):
    abbrs = spark.createDataFrame([("HOM",), ("AWY",)], "abbr string")
    names = spark.createDataFrame([("Home Park", 1), ("Away Park", 2)], "venue_name string, venue_id long")
    zones = spark.createDataFrame(
        [(1, "US/Pacific", True), (2, "US/Eastern", True)], "venue_id long, timezone string, zone_known boolean"
    )
    return abbrs, names, zones


def build(spark, rows, lookups, as_of=None):
    abbrs, names, zones = lookups
    return games.games_build(snapshots(spark, rows), abbrs, names, zones, as_of).orderBy("game_id").collect()


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def played(game_id, home_score, away_score, attendance=1000, venue="Home Park", home_first=True, start="2023-04-02T01:40Z"):
    sides = [side(10, "HOM", "home", home_score), side(20, "AWY", "away", away_score)]
    if not home_first:
        sides.reverse()
    return event(game_id, start, [comp(attendance, venue, sides)])


def test_local_time_outcome_and_pivot(spark, lookups):
    rows = [
        ("HOM", at("2023-04-03T00:00:00"), played(1, 5, 3)),
        ("HOM", at("2023-04-03T00:00:00"), played(2, 2, 4, home_first=False)),
        ("HOM", at("2023-04-03T00:00:00"), played(3, 3, 3)),
        ("HOM", at("2023-04-03T00:00:00"), played(4, 0, 0, attendance=0)),
        ("AWY", at("2023-04-03T00:00:00"), played(1, 5, 3)),
    ]
    out = build(spark, rows, lookups)
    assert [(r.game_id, r.winner, r.canceled) for r in out] == [
        (1, True, False), (2, False, False), (3, False, False), (4, None, True)
    ]
    first = out[0]
    assert (first.team_id, first.team_abbr, first.opponent_team_id, first.opponent_team_abbr) == (10, "HOM", 20, "AWY")
    assert (first.game_dt_local, first.game_dt_dow) == ("2023-04-01T18:40:00-07:00", "Saturday")
    assert out[1].score == 2 and out[1].opponent_score == 4


def test_settled_boundary_and_as_of(spark, lookups):
    rows = [
        ("HOM", at("2023-04-02T06:40:00"), played(1, 1, 0)),
        ("HOM", at("2023-04-02T06:39:00"), played(2, 1, 0)),
        ("HOM", at("2023-05-01T00:00:00"), played(3, 1, 0)),
    ]
    assert [r.game_id for r in build(spark, rows, lookups)] == [1, 3]
    assert [r.game_id for r in build(spark, rows, lookups, as_of="2023-04-30T00:00:00Z")] == [1]


def test_earliest_snapshot_wins_and_ties_take_first_landed_row(spark, lookups):
    rows = [
        ("HOM", at("2023-04-05T00:00:00"), played(1, 5, 3, attendance=900)),
        ("HOM", at("2023-04-03T00:00:00"), played(1, 5, 3, attendance=800)),
        ("HOM", at("2023-04-03T00:00:00"), played(1, 5, 3, attendance=700)),
    ]
    (row,) = build(spark, rows, lookups)
    assert row.attendance == 800 and row.id == 1


def test_ties_go_to_first_file_then_last_competition(spark, lookups):
    sides = [side(10, "HOM", "home", 5), side(20, "AWY", "away", 3)]
    twice = event(1, "2023-04-02T01:40Z", [comp(n, "Home Park", sides) for n in (500, 600)])
    fetched = at("2023-04-03T00:00:00")
    landed = snapshots(spark, [("HOM", fetched, played(1, 5, 3, attendance=400)), ("HOM", fetched, twice)])
    # The second row lies in a file whose name sorts first.
    file = F.when(F.col("landing_pos.row") == 0, "part-2").otherwise("part-1")
    landed = landed.withColumn("landing_pos", F.col("landing_pos").withField("file", file))
    (first,) = games.games_build(landed, *lookups).collect()
    (last,) = games.games_build(landed, *lookups, latest=True).collect()
    assert (first.attendance, last.attendance) == (600, 400)


def test_ids_follow_first_fetch_then_game_id(spark, lookups):
    rows = [
        ("HOM", at("2023-04-04T00:00:00"), played(7, 1, 0)),
        ("HOM", at("2023-04-03T00:00:00"), played(9, 1, 0)),
        ("HOM", at("2023-04-03T00:00:00"), played(8, 1, 0)),
    ]
    assert [(r.game_id, r.id) for r in build(spark, rows, lookups)] == [(7, 3), (8, 1), (9, 2)]


def test_notes_join(spark, lookups):
    sides = [side(10, "HOM", "home", 1), side(20, "AWY", "away", 0)]
    rows = [("HOM", at("2023-04-03T00:00:00"), event(1, "2023-04-02T01:40Z", [comp(5, "Home Park", sides, notes=[" a", "b"])]))]
    assert build(spark, rows, lookups)[0].notes == " a\nb"


def test_unknown_venue_fails_only_when_settled(spark, lookups):
    future = [("AWY", at("2023-04-02T02:00:00"), played(1, 0, 0, venue="Nowhere"))]
    assert build(spark, future, lookups) == []
    settled_away = [("AWY", at("2023-04-03T00:00:00"), played(1, 1, 0, venue="Nowhere"))]
    with pytest.raises(DataCheckError):
        build(spark, settled_away, lookups)


def test_venue_without_valid_zone_fails(spark, lookups):
    abbrs, names, zones = lookups
    names = names.union(spark.createDataFrame([("Zoneless", 3)], names.schema))
    rows = [("HOM", at("2023-04-03T00:00:00"), played(1, 1, 0, venue="Zoneless"))]
    with pytest.raises(DataCheckError):
        build(spark, rows, (abbrs, names, zones))
    bad_zone = zones.union(spark.createDataFrame([(3, "Mars/Olympus", False)], zones.schema))
    with pytest.raises(DataCheckError):
        build(spark, rows, (abbrs, names, bad_zone))


@pytest.mark.parametrize(
    "competitors",
    [
        [side(10, "HOM", "home", 1)],
        [side(10, "HOM", "home", 1), side(20, "AWY", "away", 0), side(30, "XTR", "away", 0)],
        [side(10, "XXX", "home", 1), side(20, "AWY", "away", 0)],
        [side(10, "HOM", "home", 1), side(20, "HOM", "away", 0)],
        [side(10, "HOM", "home", None), side(20, "AWY", "away", 0)],
    ],
)
def test_competitor_rules(spark, lookups, competitors):
    rows = [("HOM", at("2023-04-03T00:00:00"), event(1, "2023-04-02T01:40Z", [comp(5, "Home Park", competitors)]))]
    with pytest.raises(DataCheckError):
        build(spark, rows, lookups)


def test_unrostered_schedules_are_ignored(spark, lookups):
    rows = [("ZZZ", at("2023-04-03T00:00:00"), played(1, 1, 0, venue="Nowhere"))]
    assert build(spark, rows, lookups) == []


def test_no_settled_games_gives_empty_table_with_schema(spark, lookups):
    abbrs, names, zones = lookups
    out = games.games_build(snapshots(spark, []), abbrs, names, zones)
    assert out.count() == 0
    assert out.columns == schemas.GAMES.fieldNames()


def test_faultless_away_candidates_are_not_folded(spark, lookups):
    late = at("2023-04-03T12:00")
    rows = [("HOM", late, played(1, 3, 2)), ("AWY", late, played(1, 3, 2)), ("AWY", late, played(2, 5, 4))]
    folded = games.fold_settled(snapshots(spark, rows), *lookups)
    assert [row.game_id for row in folded.collect()] == [1]
    with pytest.raises(DataCheckError):
        build(spark, [*rows, ("AWY", late, played(3, 5, 4, venue="Nowhere"))], lookups)


def test_staged_tables_are_packed_tightly(spark):
    files = stage(spark.range(10), "packed").inputFiles()
    packed = {pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).compression for file in files}
    assert packed == {"ZSTD"}
