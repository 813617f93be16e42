"""Raw JSON and CSV files: what they hold arrives unchanged, whatever their layout.  All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest

from turnstile import schemas
from turnstile.plans import store
from turnstile.plans.season import Season
from turnstile.sources import files

ROWS = [
    ["1", 'say "hi", all', "two\nlines", " kept "],
    ["2", None, "Ñandú\r\nCRLF inside", None],
    ["3", ",", '"', "last"],
]
NAMES = ["id", "a", "b", "c"]


def csv_text(rows, names, order, end):
    def field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    lines = [",".join(names[i] for i in order)] + [",".join(field(row[i]) for i in order) for row in rows]
    return end.join(lines) + end


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("order", [[0, 1, 2, 3], [2, 0, 3, 1]])
def test_csv_layout_does_not_matter(spark, tmp_path, end, order):
    path = tmp_path / "table.csv"
    path.write_bytes(csv_text(ROWS, NAMES, order, end).encode())
    read = files.read_headed_csv(spark, str(path), NAMES)
    assert [list(row)[:4] for row in read.orderBy("file_order").collect()] == ROWS
    assert [row.id for row in read.select("id", "file_order").orderBy("file_order").collect()] == ["1", "2", "3"]


def test_csv_with_wrong_header_or_ragged_rows_fails(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("id,a,extra\n1,2,3\n")
    with pytest.raises(ValueError, match="extra"):
        files.read_headed_csv(spark, str(path), ["id", "a"])
    with pytest.raises(ValueError, match="missing"):
        files.read_headed_csv(spark, str(path), ["id", "a", "extra", "b"])
    for row in ("1", "1,2,3,4"):
        path.write_text(f"id,a,extra\n1,2,3\n{row}\n")
        with pytest.raises(Exception, match="MALFORMED|malformed|FAILED_READ"):
            files.read_headed_csv(spark, str(path), ["id", "a", "extra"]).select("id").collect()


def game(number, home, away, start, attendance, reverse=False):
    """An event with fields in either order."""
    sides = [
        {"id": "10", "homeAway": "home", "team": {"abbreviation": "HOM"}, "score": {"value": home}},
        {"id": "20", "homeAway": "away", "team": {"abbreviation": "AWY"}, "score": {"value": away}},
    ]
    notes = [{"headline": 'Makeup, "rain"\nGame 2 – Ñ '}]
    comp = {"attendance": attendance, "venue": {"fullName": "Home Park"}, "notes": notes, "competitors": sides}
    event = {"id": str(number), "date": start, "shortName": "AWY @ HOM", "competitions": [comp]}
    return dict(reversed(event.items())) if reverse else event


def write_feed(folder, events):
    """A feed of two teams with a home park each, its hand-kept files with blank fields."""
    teams = [{"team": {"abbreviation": abbr}} for abbr in ("HOM", "AWY")]
    docs = {
        "team_index": [{"doc_id": 1, "fetched_at": "2026-03-01T00:00:00Z", "sports": [{"leagues": [{"teams": teams}]}]}],
        "team_docs": [
            {"doc_id": i, "fetched_at": "2026-03-01T00:00:00.000001Z", "request_abbr": abbr, "team": {
                "id": number, "abbreviation": abbr, "franchise": {"venue": {"id": park, "fullName": name, "capacity": 1000}}}}
            for i, (abbr, number, park, name) in enumerate([("HOM", "10", "7", "Home Park"), ("AWY", "20", "8", "Away Park")])
        ],
        "schedules": [{"schedule_abbr": "HOM", "fetched_at": "2026-05-01T00:00:00+00:00", "events": events}],
    }
    hand = {
        "hand_venues": ["-1,Far Field,,True,False,Ñu,,"],
        "venue_zones": ["7,,US/Pacific", "8,,US/Eastern"],
        "promotions": ['7,HOM,2026-04-01,"Hats, ""free""",'],
        "game_revenue": ["1,500.0", "1,600"],
    }
    for name, found in docs.items():
        (folder / name).mkdir(parents=True)
        (folder / name / "part-1.json").write_text("\n".join(json.dumps(doc, ensure_ascii=False) for doc in found), encoding="utf-8")
    for name, lines in hand.items():
        header = ",".join(schemas.HAND_FILES[name].fieldNames())
        (folder / f"{name}.csv").write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def test_refresh_from_raw_files(spark, tmp_path):
    first = game(1, 5.0, 3.0, "2026-04-02T01:40Z", 900)
    write_feed(tmp_path / "feed", [first, game(2, 0.0, 0.0, "2026-04-03T01:40Z", 0, reverse=True), game(1, 5.0, 3.0, "2026-04-02T01:40Z", 800)])
    target = str(tmp_path / "store")
    report = {r.table_name: r.rows_added for r in store.feed_files_refresh(spark, str(tmp_path / "feed"), target).collect()}
    assert report == {"teams": 2, "venues": 3, "games": 2, "promotions": 1, "revenue": 1}
    games = store.Store(spark, target).read("games").orderBy("id").collect()
    assert [(g.game_id, g.attendance, g.canceled, g.game_dt_local) for g in games] == [
        (1, 900, False, "2026-04-01T18:40:00-07:00"), (2, 0, True, "2026-04-02T18:40:00-07:00")
    ]
    assert games[0].notes == 'Makeup, "rain"\nGame 2 – Ñ '
    assert spark.table("events_and_scores").select("event", "run_diff").collect() == [('Hats, "free"', 2)]
    assert spark.table("revenue_with_attendance").first().revenue == 500
    venue = store.Store(spark, target).read("venues").where("venue_id = -1").first()
    assert (venue.capacity, venue.state, venue.city) == (None, "", "Ñu")

    again = store.feed_files_refresh(spark, str(tmp_path / "feed"), target)
    assert {r.rows_added for r in again.collect()} == {0}
    write_feed(tmp_path / "new", [game(1, 5.0, 3.0, "2026-04-02T01:40Z", 700)])
    store.feed_files_refresh(spark, str(tmp_path / "new"), target, reload=True)
    assert [g.attendance for g in spark.read.parquet(f"{target}/games").collect()] == [700]


def test_unreadable_document_fails(spark, tmp_path):
    write_feed(tmp_path, [])
    (tmp_path / "team_docs" / "part-2.json").write_text('{"doc_id": "one"}\n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        Season(spark, str(tmp_path), source=files).teams.collect()


def test_csv_tables_load_again_adds_nothing(spark, small, tmp_path):
    out = store.export_csv(spark, small, str(tmp_path / "csv"))
    (tmp_path / "csv" / "promotions").write_text("event,venue_id,team_abbr,short_desc,game_date_local\r\nHats,1,RVN,,2026-05-01\r\n")
    (tmp_path / "csv" / "revenue").write_text("revenue,game_id\n5.0,1\n")
    target = str(tmp_path / "store")
    first = {r.table_name: r.rows_added for r in store.csv_tables_load(spark, out, target).collect()}
    season = Season(spark, small)
    assert first == {"teams": season.teams.count(), "venues": season.venues.count(), "games": season.games.count(), "promotions": 1, "revenue": 1}
    stored = store.Store(spark, target).read("games")
    assert stored.exceptAll(season.games).count() == 0
    assert {r.rows_added for r in store.csv_tables_load(spark, out, target).collect()} == {0}
