"""Reports in team order equal plain loops when one team or park holds most games.  The games are made up."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest

from turnstile.plans import reports

COLUMNS = (
    "game_id long, game_dt timestamp, venue_id long, team_id long, opponent_team_id long, score int, opponent_score int, "
    "attendance int, canceled boolean, team_abbr string, opponent_team_abbr string, winner boolean, game_dt_local string"
)


@pytest.fixture(scope="module")
def games(spark):
    r = Random(4)
    start = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        team = 1 if r.random() < 0.8 else r.randint(2, 5)
        score, other = r.randint(0, 3), r.randint(0, 2)
        when = start + dt.timedelta(hours=r.randint(0, 4000))
        rows.append((i, when, team, team, 9, score, other, r.choice([0, 100, 200, 300, r.randint(1, 999)]), score == other == 0, "A", "B", score > other, ""))
    return rows, spark.createDataFrame(rows, COLUMNS).repartition(6)


def test_rolling_average(games, monkeypatch):
    monkeypatch.setattr(reports, "ROLLING_BLOCK", 50)
    rows, table = games
    expected = {}
    for team in range(1, 6):
        crowds = [(row[0], row[7]) for row in sorted(rows, key=lambda row: (row[1], row[0])) if row[3] == team and row[7] > 0]
        for at, (game_id, _) in enumerate(crowds):
            window = [crowd for _, crowd in crowds[max(0, at - 6) : at + 1]]
            expected[game_id] = (len(window), sum(window) / len(window))
    found = reports.rolling_attendance_frame(table).collect()
    assert {r.game_id: (r.window_games, r.rolling_avg) for r in found} == expected and len(found) == len(expected)


def test_percentile_in_venue(games):
    rows, table = games
    crowds = {venue: [row[7] for row in rows if row[2] == venue and row[7] > 0] for venue in range(1, 6)}
    expected = {row[0]: sum(c < row[7] for c in crowds[row[2]]) / (len(crowds[row[2]]) - 1) for row in rows if row[7] > 0}
    found = reports.attendance_percentile_in_venue_frame(table).collect()
    assert {r.game_id: r.pct_rank for r in found} == expected and len(found) == len(expected)


def test_longest_streak(games):
    rows, table = games
    expected = {}
    for team in (*range(1, 6), 9):
        best, run = (0, None, None), []
        for row in sorted(rows, key=lambda row: (row[1], row[0])):
            if row[8] or team not in (row[3], row[4]):
                continue
            own, other = (row[5], row[6]) if row[3] == team else (row[6], row[5])
            run = [*run, row[1]] if own > other else []
            if len(run) > best[0]:
                best = (len(run), run[0], run[-1])
        expected[team] = best
    found = reports.longest_win_streaks_frame(table).collect()

    def utc(instant):
        return instant and instant.astimezone(dt.timezone.utc)

    assert {r.team_id: (r.longest_win_streak, utc(r.streak_start), utc(r.streak_end)) for r in found} == expected
