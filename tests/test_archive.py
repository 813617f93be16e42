"""Seasons stored apart, compacted schedules, games known from the away side, and pace against earlier seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from test_games import at, build, lookups, played, snapshots

from turnstile.plans import archive, builds, games
from turnstile.plans.season import Season

GAMES = "game_id long, team_id long, game_dt_local string, attendance int"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pace_equals_plain_comparison(spark):
    # Made-up home games: one team with three seasons, 29 February included, one with a single season.
    days = ["2023-02-28", "2023-03-01", "2024-02-29", "2024-02-29", "2024-07-01", "2025-02-28", "2025-03-01", "2025-12-31"]
    rows = [(i, 1, f"{day}T18:00:00-05:00", None if i == 1 else 100 * i) for i, day in enumerate(days)]
    rows.append((99, 2, "2025-05-05T18:00:00-05:00", 7))
    expected = {}
    for _, team, local, _ in rows:
        year, day = local[:4], local[5:10]

        def upto(season, team=team, day=day):
            found = [r for r in rows if r[1] == team and r[2][:4] == season and r[2][5:10] <= day]
            return len(found), sum(r[3] or 0 for r in found)

        for prior in {r[2][:4] for r in rows if r[1] == team and r[2][:4] < year}:
            (n, total), (before, crowd) = upto(year), upto(prior)
            expected[team, local[:10], int(prior)] = (int(year), n, total, before, crowd, total / crowd if crowd else None)
    found = archive.attendance_pace_frame(spark.createDataFrame(rows, GAMES)).collect()
    assert {
        (r.team_id, str(r.local_date), r.prior_season): (
            r.season, r.games_to_date, r.attendance_to_date, r.prior_games_to_date, r.prior_attendance_to_date, r.pace
        )
        for r in found
    } == expected
    assert len(found) == len(expected)


def test_compacted_schedules_give_the_same_games(spark, lookups):
    rows = [("HOM", at(f"2023-04-0{day}T00:00:00"), played(1, *score, attendance=crowd)) for day, score, crowd in [
        (1, (0, 0), 0), (3, (5, 3), 900), (4, (5, 3), 950), (5, (5, 3), 900), (5, (5, 3), 900)]]
    landed = snapshots(spark, rows)
    compacted = archive.compact_schedules(landed.drop("landing_pos"))
    states = sorted((r.settled, r.first_fetched_at.day, r.last_fetched_at.day, r.n_snapshots) for r in compacted.collect())
    assert states == [(False, 1, 1, 1), (True, 3, 5, 3), (True, 4, 4, 1)]
    again = compacted.select("schedule_abbr", F.col("first_fetched_at").alias("fetched_at"), "event")
    again = again.withColumn("landing_pos", F.struct(F.lit("file").alias("file"), F.lit(0).cast("long").alias("row")))
    for as_of in (None, "2023-04-02T00:00:00Z", "2023-04-04T12:00:00Z"):
        assert games.games_build(again, *lookups, as_of).collect() == games.games_build(landed, *lookups, as_of).collect()


def test_away_side_fills_the_gaps(spark, lookups):
    fetched = at("2023-04-03T00:00:00")
    rows = [("AWY", fetched, played(1, 5, 3)), ("AWY", fetched, played(2, 2, 4)), ("HOM", fetched, played(2, 2, 4)), ("AWY", fetched, played(3, 0, 0))]
    found = games.away_side_games(snapshots(spark, rows), *lookups).orderBy("game_id").collect()
    assert [(r.game_id, r.team_id, r.team_abbr, r.score, r.opponent_team_id, r.opponent_score, r.winner, r.canceled) for r in found] == [
        (1, 10, "HOM", 5, 20, 3, True, False), (3, 10, "HOM", 0, 20, 0, None, True)
    ]


def test_away_side_and_home_side_hold_every_settled_game(spark, small):
    season = Season(spark, small)
    home, away = season.unnumbered_games.select("game_id"), builds.away_side_recovery(spark, small).select("game_id")
    settled = games.candidates(games.settled_snapshots(season.schedule_events, season.team_abbrs)).select("game_id").distinct()
    assert away.count() > 0 and _same(home.unionByName(away), settled)


def test_one_season_is_rebuilt_alone(spark, small, tmp_path):
    stored = archive.season_archive(spark, small, str(tmp_path), season=2025)
    expected = archive.season_games(spark, small).select(stored.columns).persist()
    assert _same(stored, expected) and {r.season for r in stored.select("season").distinct().collect()} == {2024, 2025, 2026}
    kept = archive.Archive(spark, str(tmp_path))
    kept.replace("season=2024", expected.where("season = 2024").limit(3))
    kept.replace("season=1999", expected.limit(2).withColumn("season", F.lit(1999)))
    # What a stopped rebuild leaves: files without the mark of a finished write.
    part = expected.where("season = 2025").limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    part.parquet(f"{tmp_path}/season=2025/gen=9/load=000000-stopped")
    assert _same(kept.read_all().where("season = 2025"), expected.where("season = 2025"))
    archive.rebuild_season(spark, small, kept, 2025, as_of=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    counts = {r.season: r["count"] for r in kept.read_all().groupBy("season").count().collect()}
    assert counts == {1999: 2, 2024: 3, 2025: expected.where("season = 2025").count(), 2026: expected.where("season = 2026").count()}
