"""Streams give the batch results whatever the arrival order and batching, and resume."""

from __future__ import annotations

import glob
import io
import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from turnstile.plans import builds, reports, views
from turnstile.plans import games as gb
from turnstile.plans.season import Season
from turnstile.streaming import derived, ingest

OTHER_TABLES = ["team_index", "team_docs", "hand_venues", "venue_zones", "promotions", "game_revenue"]


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_landing(source: str, parts: int, keep: int | None = None, into: str | None = None) -> str:
    """A landing folder whose schedule snapshots are split into ``parts`` files in shuffled order.

    Later-fetched rows go into earlier files, so late snapshots arrive first.
    """
    target = into or tempfile.mkdtemp(prefix="landing-")
    for name in OTHER_TABLES:
        dst = os.path.join(target, f"{name}.parquet")
        if not os.path.exists(dst):
            shutil.copy(os.path.join(source, f"{name}.parquet"), dst)
    table = pq.read_table(os.path.join(source, "schedule_events.parquet"))
    table = table.sort_by([("fetched_at", "descending")])
    folder = os.path.join(target, "schedule_events.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if keep is None else keep):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return target


@pytest.fixture(scope="module")
def shuffled(small):
    return split_landing(small, 4)


def test_ingest_matches_batch_build_in_any_order(spark, shuffled):
    root = ingest.ingest(spark, shuffled, max_files_per_trigger=1)
    streamed = ingest.current_games(spark, root)
    assert _same(streamed, builds.games_build(spark, shuffled, as_of=None).drop("id"))


def test_ingest_resumes_from_checkpoint(spark, small):
    landing = split_landing(small, 4, keep=2)
    root = tempfile.mkdtemp(prefix="stream-")
    ingest.ingest(spark, landing, root, max_files_per_trigger=1)
    split_landing(small, 4, into=landing)
    ingest.ingest(spark, landing, root, max_files_per_trigger=1)
    assert _same(ingest.current_games(spark, root), builds.games_build(spark, landing, as_of=None).drop("id"))


class StoredState:
    """The state of one group of games between two batches."""

    exists = False

    def update(self, value: tuple) -> None:
        self.get, self.exists = value, True


def test_one_call_compares_many_games():
    def batch(*rows):
        facts = pd.DataFrame(rows, columns=["game_id", "o_fetch", "facts"])
        return facts.assign(game_group=7, problems=0, o_file="a", o_row=0, o_comp=0)

    def changes(*frames):
        found = [f.itertuples(index=False, name=None) for f in ingest.keep_winners((7,), iter(frames), state)]
        return sorted(row for rows in found for row in rows)

    state = StoredState()
    assert changes(batch((1, 50, "a"), (2, 50, "b")), batch((1, 40, "c"))) == [(1, 1, 40, "c"), (2, 1, 50, "b")]
    assert changes(batch((1, 40, "c"), (2, 60, "late"))) == []
    assert changes(batch((2, 30, "d"), (3, 70, "e"))) == [(2, -1, 50, "b"), (2, 1, 30, "d"), (3, 1, 70, "e")]


def test_state_spends_no_dictionary_on_distinct_facts():
    state = StoredState()
    batch = pd.DataFrame({"game_id": range(50), "o_fetch": 1, "o_file": "a", "o_row": 0, "o_comp": 0, "facts": map(str, range(50)), "problems": 0})
    assert sum(map(len, ingest.keep_winners((7,), iter([batch]), state))) == 50
    group = pq.ParquetFile(io.BytesIO(state.get[0])).metadata.row_group(0)
    packed = {group.column(i).path_in_schema for i in range(group.num_columns) if group.column(i).has_dictionary_page}
    assert packed == {"o_file"}


def test_games_share_state_entries(spark, small, monkeypatch):
    monkeypatch.setattr(ingest, "GAME_GROUPS", 3)
    found = ingest.candidate_stream(Season(spark, small).schedule_events, Season(spark, small))
    n_games, n_groups = found.agg(F.countDistinct("game_id"), F.countDistinct("game_group")).first()
    assert n_games > n_groups == 3


def test_broken_rows_stop_the_stream(spark, small):
    landing = split_landing(small, 1)
    # A hand-kept zone list without any zone, made up for the test.
    zones = os.path.join(landing, "venue_zones.parquet")
    empty = pq.read_table(zones).slice(0, 0)
    os.chmod(zones, 0o644)
    pq.write_table(empty, zones)
    with pytest.raises(Exception, match="break the games build"):
        ingest.ingest(spark, landing)


def test_derived_streams_match_batch_despite_leftovers(spark, shuffled):
    season = Season(spark, shuffled, None)
    games = season.games
    root = ingest.ingest(spark, shuffled, max_files_per_trigger=1)
    # What a stopped write leaves: a part file that the sink's log does not name.
    part = max(glob.glob(f"{root}/changes/*.parquet"), key=os.path.getsize)
    shutil.copy(part, f"{root}/changes/part-99999-stopped.parquet")
    assert _same(ingest.current_games(spark, root), games.drop("id"))
    standings = derived.stream_team_standings(spark, shuffled, root)
    assert _same(standings, reports.team_standings_frame(games, season.teams))
    matches = derived.stream_promotion_matches(spark, shuffled, root)
    assert _same(matches, views.events_and_scores_frame(season.promotions, games, season.venues))
    home = gb.candidates(gb.settled_snapshots(season.schedule_events, season.team_abbrs)).where("home")
    seen = home.groupBy("game_id").agg(F.min("fetched_at").alias("seen")).groupBy(F.to_date("seen").alias("day"))
    assert _same(derived.stream_new_results_per_day(spark, shuffled, root), seen.agg(F.count(F.lit(1)).alias("n_games")))
    venue_day = derived.stream_venue_day_attendance(spark, shuffled, root)
    expected = games.groupBy("venue_id", F.to_date(F.substring("game_dt_local", 1, 10)).alias("local_date")).agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("attendance").cast("bigint").alias("total_attendance")
    )
    assert _same(venue_day, expected)


def test_snapshot_dedup_counts_every_copy(spark, small):
    out = derived.stream_snapshot_dedup(spark, small)
    raw = spark.read.parquet(f"{small}/schedule_events.parquet")
    assert out.count() == raw.distinct().count()
    assert out.agg(F.sum("n_copies")).first()[0] == raw.count()


def test_streams_number_no_teams_or_venues(spark, small, monkeypatch, tmp_path):
    def numbered(season):
        raise AssertionError("numbered although no id is shown")

    for table in ("teams", "venues"):
        monkeypatch.setattr(Season, table, property(numbered))
    for run in (derived.stream_team_standings, derived.stream_promotion_matches):
        assert run(spark, small, str(tmp_path)).count() > 0
