"""Column functions: instants, venue-local time, notes, flags, ratios."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from turnstile.functions import (
    blank_to_null,
    flag_text,
    integer_text,
    join_notes,
    local_iso,
    local_weekday,
    parse_instant,
    promo_label,
    ratio,
    revenue_text,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-07-05T18:05Z", dt.datetime(2026, 7, 5, 18, 5)),
        ("2026-07-05T18:05:07Z", dt.datetime(2026, 7, 5, 18, 5, 7)),
        ("2026-07-05T18:05:00+00:00", dt.datetime(2026, 7, 5, 18, 5)),
        ("2026-07-05T18:05-04:00", dt.datetime(2026, 7, 5, 22, 5)),
        ("2026-07-05T18:05", None),
        ("not a date", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    assert _one(spark, parse_instant, text) == expected


CASES = [
    ("2023-04-02T01:40:00", "US/Pacific", "2023-04-01T18:40:00-07:00", "Saturday"),
    ("2023-11-05T05:30:00", "US/Eastern", "2023-11-05T01:30:00-04:00", "Sunday"),
    ("2023-11-05T06:30:00", "US/Eastern", "2023-11-05T01:30:00-05:00", "Sunday"),
    ("2023-01-10T12:00:00", "Europe/London", "2023-01-10T12:00:00+00:00", "Tuesday"),
    ("2023-01-10T12:00:00", "Asia/Kolkata", "2023-01-10T17:30:00+05:30", "Tuesday"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_local_time_ignores_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = [(utc + "Z", zone) for utc, zone, _, _ in CASES]
        df = spark.createDataFrame(rows, "s string, z string").select(
            local_iso(parse_instant(F.col("s")), F.col("z")).alias("iso"),
            local_weekday(parse_instant(F.col("s")), F.col("z")).alias("dow"),
        )
        got = [(r["iso"], r["dow"]) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(iso, dow) for _, _, iso, dow in CASES]


def test_local_iso_agrees_with_zoneinfo(spark):
    zones = ["US/Eastern", "US/Central", "America/Phoenix", "Europe/London", "Pacific/Honolulu", "Asia/Tokyo"]
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    instants = [start + dt.timedelta(hours=7 * i + 0.5) for i in range(0, 1000, 7)]
    rows = [(i.strftime("%Y-%m-%dT%H:%M:%SZ"), z) for i in instants for z in zones]
    df = spark.createDataFrame(rows, "s string, z string").select(
        "s", "z", local_iso(parse_instant(F.col("s")), F.col("z")).alias("iso"),
        local_weekday(parse_instant(F.col("s")), F.col("z")).alias("dow"),
    )
    for r in df.collect():
        ref = dt.datetime.strptime(r["s"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(r["z"]))
        assert r["iso"] == ref.isoformat()
        assert r["dow"] == ref.strftime("%A")


def test_join_notes(spark):
    rows = [(None,), ([],), ([" ", ""],), ([" a", "b"],), (["x", None, "y"],), (["\n\t"],)]
    df = spark.createDataFrame(rows, "h array<string>").select(join_notes(F.col("h")).alias("n"))
    assert [r["n"] for r in df.collect()] == [None, None, None, " a\nb", "x\ny", None]


def test_text_helpers(spark):
    assert _one(spark, blank_to_null, "") is None
    assert _one(spark, blank_to_null, " ") == " "
    assert [_one(spark, flag_text, v) for v in ["True", "1", "False", "0", "true", "", None]] == [
        True, True, False, False, None, None, None
    ]
    assert [_one(spark, integer_text, v) for v in ["12", " -3 ", "12.0", "x", ""]] == [12, -3, None, None, None]
    assert [_one(spark, revenue_text, v) for v in ["811107.0", "811107", "8.5", "", "abc"]] == [811107, 811107, None, None, None]


def test_promo_label_and_ratio(spark):
    df = spark.createDataFrame([("", "E"), (None, "E"), (" ", "E"), ("S", "E")], "s string, e string")
    assert [r[0] for r in df.select(promo_label(F.col("s"), F.col("e"))).collect()] == ["E", "E", " ", "S"]
    df = spark.createDataFrame([(900, 400), (900, 0), (None, 5), (5, None)], "a int, b int")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [2.25, None, None, None]


def test_cumulative_attendance_matches_plain_window(spark):
    from pyspark.sql import Window

    from turnstile.plans.reports import cumulative_attendance_frame

    # Made-up games: two teams, several per day, some without attendance.
    rows = []
    for i in range(60):
        day = dt.datetime(2026, 4, 1 + i // 5, 12 + i % 5)
        rows.append((i, 1 if i % 3 else 2, day, None if i % 7 == 0 else 1000 + i))
    games = spark.createDataFrame(rows, "game_id long, team_id long, game_dt timestamp, attendance int")
    w = Window.partitionBy("team_id").orderBy("game_dt", "game_id")
    expected = games.select(
        "game_id",
        "team_id",
        "game_dt",
        "attendance",
        F.row_number().over(w).cast("int").alias("game_number"),
        F.sum("attendance").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative_attendance"),
    )
    got = cumulative_attendance_frame(games)
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/London", "Europe/Berlin", "America/New_York"])
def test_local_iso_is_right_around_clock_changes_in_any_session_zone(spark, session_zone):
    from datetime import datetime, timedelta, timezone
    from zoneinfo import ZoneInfo

    zones = ["US/Pacific", "America/New_York", "Europe/London", "Asia/Kolkata", "America/St_Johns"]
    starts = [datetime(2026, m, d, 0, 10, tzinfo=timezone.utc) for m, d in ((3, 8), (3, 29), (10, 25), (11, 1))]
    instants = [start + timedelta(hours=h) for start in starts for h in range(0, 24, 1)]
    rows = [(i.strftime("%Y-%m-%dT%H:%MZ"), zone) for i in instants for zone in zones]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame(rows, "text string, zone string")
        got = df.select("text", "zone", local_iso(parse_instant(F.col("text")), F.col("zone")).alias("local")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for row in got:
        expected = datetime.fromisoformat(row.text).astimezone(ZoneInfo(row.zone)).isoformat()
        assert row.local == expected, (row, expected)
