"""The six views on made-up games, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from turnstile.plans import views

GAMES = "id long, game_id long, game_dt timestamp, game_dt_local string, game_dt_dow string, venue_id int, team_id int, team_abbr string, opponent_team_abbr string, attendance int, score int, opponent_score int, winner boolean, canceled boolean"


@pytest.fixture(scope="module")
def tables(spark):
    # Park 1 has two tenants, park 2 has no seats on record, park 3 has no tenant.
    venues = spark.createDataFrame([(1, "Twin Park", 100), (2, "Bare Field", 0), (3, "Neutral", 50)], "venue_id int, name string, capacity int")
    teams = spark.createDataFrame([(10, "Ants", "ANT", 1), (11, "Bees", "BEE", 1), (12, "Cats", "CAT", 2)], "team_id int, name string, abbr string, venue_id int")

    def game(i, day, hour, venue, team, abbr, attendance, score, other, canceled=False):
        at = datetime(2026, 5, day, hour)
        won = None if canceled else score > other
        return (i, 100 + i, at, f"2026-05-{day:02}T{hour:02}:00:00-04:00", "Friday", venue, team, abbr, "DOG", attendance, score, other, won, canceled)

    games = spark.createDataFrame(
        [
            game(1, 1, 13, 1, 10, "ANT", 0, 3, 1),  # first game of a doubleheader, its crowd counted with the second
            game(2, 1, 19, 1, 10, "ANT", 80, 2, 5),
            game(3, 2, 19, 1, 10, "ANT", 0, 0, 0, canceled=True),
            game(4, 3, 19, 2, 12, "CAT", 40, 1, 0),
            game(5, 4, 19, 3, 12, "CAT", 25, 1, 0),
        ],
        GAMES,
    )
    return games, venues, teams


def test_daily_ratio_has_a_row_for_each_tenant(tables):
    rows = [(r.game_dt.day, r.abbr, r.attendance, r.attendance_ratio) for r in views.attendance_ratio_daily_frame(*tables).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, "ANT", 0, 0.0), (1, "BEE", 0, 0.0), (1, "ANT", 80, 0.8), (1, "BEE", 80, 0.8), (2, "ANT", 0, 0.0), (2, "BEE", 0, 0.0), (3, "CAT", 40, None)],
        key=str,
    )


def test_average_ratio_counts_empty_and_canceled_games(tables):
    rows = {r.abbr: r.attendance_ratio for r in views.attendance_ratio_avg_frame(*tables).collect()}
    assert rows == {"ANT": pytest.approx(80 / 3 / 100), "BEE": pytest.approx(80 / 3 / 100), "CAT": None}


def test_extremes_leave_out_empty_games(tables):
    rows = {r.abbr: (r.min_attendance, r.max_attendance, r.min_attendance_ratio) for r in views.min_max_attendance_ratio_frame(*tables).collect()}
    assert rows == {"ANT": (80, 80, 0.8), "BEE": (80, 80, 0.8), "CAT": (40, 40, None)}


def test_promotions_match_every_game_of_the_local_day(spark, tables):
    games, venues, _ = tables
    promotions = spark.createDataFrame(
        [(1, 1, "ANT", date(2026, 5, 1), "Fireworks after the game", "Fireworks"), (2, 1, "ANT", date(2026, 5, 9), "No game", "")],
        "id long, venue_id int, team_abbr string, game_date_local date, event string, short_desc string",
    )
    rows = views.events_and_scores_frame(promotions, games, venues).collect()
    assert [(r.event, r.attendance, r.run_diff, r.winner) for r in rows] == [("Fireworks", 0, 2, True), ("Fireworks", 80, -3, False)]
