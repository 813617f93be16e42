"""Change sets, coming games, downloads to make, faulty entries set aside, and imported game logs.

All schedules, games and log lines here are made up for the tests.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F
from test_games import at, comp, event, lookups, played, side, snapshots

from turnstile.plans import ahead, changes, history, quarantine, store

__all__ = ["lookups"]


def season_of(spark, rows, lookups, **more):
    abbrs, names, zones = lookups
    return SimpleNamespace(schedule_events=snapshots(spark, rows), team_abbrs=abbrs, name_lookup=names, zone_lookup=zones, as_of=None, **more)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changes_lead_from_one_state_to_the_other(spark, lookups):
    rows = [
        ("HOM", at("2023-04-03T00:00:00"), played(1, 5, 3, attendance=900)),
        ("HOM", at("2023-04-03T00:00:00"), played(2, 5, 3)),
        ("HOM", at("2023-04-05T00:00:00"), played(1, 0, 0, attendance=None)),
        ("HOM", at("2023-04-05T00:00:00"), played(2, 5, 3)),
        ("HOM", at("2023-04-05T00:00:00"), played(3, 2, 1)),
        ("AWY", at("2023-04-05T00:00:00"), played(4, 2, 1)),
    ]
    season = season_of(spark, rows, lookups)
    old, new = changes.game_states(season, "2023-04-04T00:00:00Z", "2023-04-06T00:00:00Z")
    found = changes.compare_games(old, new)
    assert {(r.game_id, r.change, r.changed_columns, r.attendance) for r in found.collect()} == {
        (1, "changed", "attendance,score,opponent_score,winner,canceled", None), (3, "added", None, 1000)
    }
    assert same(changes.apply_changes(old, found), new)
    back = changes.compare_games(new, old)
    assert {(r.game_id, r.change, r.attendance) for r in back.collect()} == {(1, "changed", 900), (3, "removed", 1000)}
    assert same(changes.apply_changes(new, back), old)
    assert changes.compare_games(new, new).count() == 0


def test_coming_games_follow_the_latest_snapshot(spark, lookups):
    sides = [side(20, "AWY", "away", None), side(10, "HOM", "home", None)]
    rows = [
        ("HOM", at("2023-04-01T00:00:00"), event(1, "2023-04-09T02:00Z", [comp(0, "Home Park", sides)])),
        ("AWY", at("2023-04-02T00:00:00"), event(1, "2023-04-10T02:00Z", [comp(0, "Away Park", sides), comp(0, "Home Park", sides)])),
        ("HOM", at("2023-04-02T00:00:00"), event(1, "2023-04-11T02:00Z", [comp(0, "Home Park", sides)])),  # landed later
        ("HOM", at("2023-04-01T00:00:00"), event(2, "2023-04-09T02:00Z", [comp(0, "Home Park", sides)])),
        ("HOM", at("2023-04-02T00:00:00"), event(2, "2023-04-09T02:00Z", None)),  # postponed
        ("HOM", at("2023-04-01T00:00:00"), event(3, "2023-04-09T02:00Z", [comp(0, "Home Park", sides)])),
        ("HOM", at("2023-04-02T00:00:00"), event(3, "2023-04-02T02:00Z", [comp(0, "Home Park", sides)])),  # moved into the past
        ("AWY", at("2023-04-02T00:00:00"), event(4, "2023-04-09T02:00Z", [comp(0, "To Be Determined", sides)])),
        ("OTH", at("2023-04-02T00:00:00"), event(5, "2023-04-09T02:00Z", [comp(0, "Home Park", sides)])),  # no rostered schedule
        ("HOM", at("2023-04-04T00:00:00"), event(6, "2023-04-09T02:00Z", [comp(0, "Home Park", sides)])),  # not fetched yet
    ]
    found = ahead.coming_games(season_of(spark, rows, lookups), "2023-04-03T00:00:00Z").orderBy("game_id").collect()
    assert [(r.game_id, r.venue_id, r.game_dt_local, r.team_id, r.team_abbr, r.opponent_team_abbr) for r in found] == [
        (1, 1, "2023-04-09T19:00:00-07:00", 10, "HOM", "AWY"), (4, None, None, 10, "HOM", "AWY")
    ]


def test_promotions_of_a_day_keep_their_order(spark):
    lines = [("1", "HOM", "2023-04-09", "Cap Night", ""), ("1", "HOM", "2023-04-09", "Bat Day", "Bats"), ("1", "HOM", "2023-04-09", "Cap Night", "again")]
    rows = spark.createDataFrame([(*line, i) for i, line in enumerate(lines)], "venue_id string, team_abbr string, game_date_local string, event string, short_desc string, n long")
    text = rows.withColumn("file_order", F.struct(F.lit("file").alias("file"), F.col("n").alias("row"))).drop("n")
    assert [(r.team_abbr, str(r.day), r.promotions) for r in ahead.promotion_days(text).collect()] == [("HOM", "2023-04-09", "Cap Night\nBats")]


def test_schedules_due_for_a_download(spark, lookups):
    teams = spark.createDataFrame([("HOM",), ("AWY",), ("NEW",)], "abbr string")
    rows = [
        ("HOM", at("2023-04-01T00:00:00"), played(1, 0, 0)),  # fetched before it was over
        ("AWY", at("2023-04-03T00:00:00"), played(1, 5, 3, start="2023-04-02T02:00Z")),  # over, but not on the home team's schedule
        ("HOM", at("2023-04-01T00:00:00"), played(2, 0, 0, start="2023-03-30T02:00Z")),  # settled
        ("HOM", at("2023-04-01T00:00:00"), event(3, "2023-03-30T02:00Z", None)),  # settled without a competition: no result
        ("AWY", at("2023-03-01T00:00:00"), played(3, 0, 0, start="2023-03-31T02:00Z")),
        ("HOM", at("2023-04-01T00:00:00"), played(4, 0, 0, start="2023-04-05T22:00Z")),  # not over yet
        ("HOM", at("2023-04-09T00:00:00"), played(1, 5, 3)),  # not fetched yet
    ]
    season = season_of(spark, rows + rows[:2], lookups)
    season.team_abbrs = teams
    found = ahead.due_fetches(season, "2023-04-06T00:00:00Z").orderBy("schedule_abbr").collect()
    assert [tuple(r) for r in found] == [
        ("HOM", 2, at("2023-03-31T02:00:00").replace(tzinfo=None), at("2023-04-01T00:00:00").replace(tzinfo=None)), ("NEW", 0, None, None)
    ]


def test_faulty_entries_are_set_aside_and_replayed(spark, lookups, tmp_path):
    fetched = at("2023-04-03T00:00:00")
    one_side = event(3, "2023-04-02T01:40Z", [comp(1, "Home Park", [side(10, "HOM", "home", None)])])
    rows = [
        ("HOM", fetched, played(1, 5, 3)), ("HOM", fetched, played(2, 5, 3, venue="New Park")), ("HOM", fetched, one_side),
        ("HOM", fetched, played(4, 5, 3, attendance=1, venue="New Park")), ("HOM", at("2023-04-04T00:00:00"), played(4, 5, 3, attendance=2)),
    ]
    season, kept = season_of(spark, rows + rows, lookups), quarantine.QuarantineStore(spark, str(tmp_path))

    def stored():
        return [(r.game_id, r.attendance, r.replayed) for r in kept.read("games").orderBy("game_id").collect()]

    quarantine.load_past_faults(kept, season)
    assert stored() == [(1, 1000, False), (4, 2, False)]
    assert {(r.game_id, r.reason, len(r.comp.competitors)) for r in kept.read("set_aside").collect()} == {
        (2, "venue", 2), (3, "competitors,scores", 1), (4, "venue", 2)
    }
    names = season.name_lookup.union(spark.createDataFrame([("New Park", 2)], "venue_name string, venue_id long"))
    completed = SimpleNamespace(name_lookup=names, zone_lookup=season.zone_lookup)
    for _ in range(2):
        quarantine.replay(kept, completed)
        assert stored() == [(1, 1000, False), (2, 1000, True), (4, 2, False)]
        assert {r.game_id for r in kept.read("set_aside").collect()} == {3}


def test_game_log_meets_the_feed(spark, tmp_path):
    games = spark.createDataFrame(
        [(7, "2024-05-01T19:00:00-04:00", 2, "HOM", "AWY", 20), (8, "2024-05-01T13:00:00-04:00", 1, "HOM", "AWY", 10), (9, "2024-05-02T13:00:00-04:00", 3, "HOM", None, 30)],
        "game_id long, game_dt_local string, game_dt long, team_abbr string, opponent_team_abbr string, attendance int",
    )
    lines = [("2024-05-01", "HOM", "AWY", 2, 21), ("2024-05-02", "HOM", None, 1, None), ("2023-05-01", "HOM", "AWY", 1, 5)]
    log = spark.createDataFrame(lines, "local_date string, team_abbr string, opponent_team_abbr string, game_number int, attendance int")
    store.write_csv(log, f"{tmp_path}/log")
    found = history.merge_game_log(games, history.read_game_log(spark, f"{tmp_path}/log"))
    assert {(str(r.local_date), r.opponent_team_abbr, r.game_number, r.game_id, r.feed_attendance, r.log_attendance) for r in found.collect()} == {
        ("2024-05-01", "AWY", 1, 8, 10, None), ("2024-05-01", "AWY", 2, 7, 20, 21), ("2024-05-02", None, 1, 9, 30, None), ("2023-05-01", "AWY", 1, None, None, 5)
    }
