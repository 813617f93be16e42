"""Store laws: idempotent loads, resumable runs, reloads, merges and CSV round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.plans import builds, games, store
from turnstile.sources import files


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_twice_adds_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="store-")
    first = {r.table_name: (r.rows_added, r.rows_total) for r in store.tables_load(spark, small, root).collect()}
    assert all(added == total for added, total in first.values())
    games_after_first = store.Store(spark, root).read("games").collect()
    second = {r.table_name: (r.rows_added, r.rows_total) for r in store.tables_load(spark, small, root).collect()}
    assert all(added == 0 for added, _ in second.values())
    assert {t: v[1] for t, v in first.items()} == {t: v[1] for t, v in second.items()}
    assert sorted(store.Store(spark, root).read("games").collect()) == sorted(games_after_first)
    assert spark.table("attendance_ratio_avg").count() > 0


def test_interrupted_load_resumes_without_gaps(spark, small):
    root = tempfile.mkdtemp(prefix="store-")
    target = store.Store(spark, root)
    season_games = builds.games_build(spark, small)
    partial = season_games.where("id <= 40")
    store.insert_or_ignore(target, "games", partial)
    store.tables_load(spark, small, root)
    assert _same(target.read("games"), season_games)


def test_incremental_load_equals_single_build(spark, small):
    root = tempfile.mkdtemp(prefix="store-")
    stored = store.incremental_games_load(spark, small, root, as_ofs=("2026-06-01T00:00:00Z", None))
    assert _same(stored, builds.games_build(spark, small))


def test_reload_rebuilds_ids_from_one(spark, small):
    root = tempfile.mkdtemp(prefix="store-")
    store.incremental_games_load(spark, small, root, as_ofs=("2026-06-01T00:00:00Z",))
    reloaded = store.reload_tables(spark, small, root)
    assert _same(reloaded, builds.games_build(spark, small))
    for table in store.TABLE_ORDER:
        assert len([name for name in os.listdir(f"{root}/{table}") if name.startswith("gen=")]) == 1


def test_upsert_keeps_ids_and_is_idempotent(spark, small):
    root = tempfile.mkdtemp(prefix="store-")
    once = sorted(store.games_upsert_latest(spark, small, root).collect())
    twice = store.games_upsert_latest(spark, small, root)
    assert sorted(twice.collect()) == once
    built = builds.games_build(spark, small)
    assert _same(twice.select("id", "game_id"), built.select("id", "game_id"))


def test_csv_export_round_trips(spark, small):
    out = tempfile.mkdtemp(prefix="export-")
    expected = builds.games_build(spark, small).drop("id")
    assert _same(store.flat_csv_export(spark, small, out), expected)
    assert _same(store.flat_csv_export(spark, small, out), expected)
    # Reading the plain folder gives one export, and so does a stop just before the new one was in place.
    assert files.read_headed_csv(spark, f"{out}/games", expected.columns).count() == expected.count()
    os.rename(f"{out}/games", f"{out}/_replaced/games-000009")
    assert _same(store.read_export(spark, out, "games"), expected)


def test_leftovers_of_stopped_writes_are_ignored(spark, small):
    root = tempfile.mkdtemp(prefix="store-")
    target = store.Store(spark, root)
    games = builds.games_build(spark, small)
    part = games.where("id % 40 < 20")
    # What a stopped load and a stopped reload leave: part files without the mark of a finished write.
    for gen in (1, 2):
        folder = f"{root}/games/gen={gen}/load=000000-stopped"
        part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert target.read("games") is None
    store.tables_load(spark, small, root)
    assert _same(target.read("games"), games)
    store.reload_tables(spark, small, root)
    assert _same(target.read("games"), games)


def test_first_load_numbers_only_batches_with_gaps(spark, tmp_path, monkeypatch):
    rows = spark.range(1, 6).select("id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.GAMES if f.name != "id"])
    numbered = []
    assign = store.assign_ids
    monkeypatch.setattr(store, "assign_ids", lambda df, *order: numbered.append(1) or assign(df, *order))
    for name, batch, calls in (("whole", rows, 0), ("gaps", rows.where("id != 2"), 1)):
        target = store.Store(spark, str(tmp_path / name))
        n = batch.count()
        assert store.insert_or_ignore(target, "games", batch) == (n, n)
        assert sorted(r.id for r in target.read("games").collect()) == list(range(1, n + 1))
        assert len(numbered) == calls


def test_later_loads_number_new_games_only(spark, small, tmp_path, monkeypatch):
    numbered = []
    assign = games.assign_ids
    monkeypatch.setattr(games, "assign_ids", lambda *given: numbered.append(1) or assign(*given))
    for _ in range(2):
        store.tables_load(spark, small, str(tmp_path / "store"))
    # The first load takes the ids of the build, and the second one finds every game stored.
    assert len(numbered) == 1
