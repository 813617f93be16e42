"""Physical plan checks: built-in expressions only, broadcast lookups, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.plans import games, views
from turnstile.operators import first_per_key
from turnstile.plans.hand import PROMOTION_KEY, promotion_rows
from turnstile.plans.season import Season


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_games_fold_uses_builtins_and_broadcast_lookups(spark, small):
    s = Season(spark, small)
    settled = games.settled_snapshots(s.schedule_events, s.team_abbrs, s.as_of)
    resolved = games.with_venue_and_zone(games.candidates(settled), s.name_lookup, s.zone_lookup)
    plan = plan_text(games.per_game(resolved))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "ReadSchema" in plan or "FileScan" in plan


def test_schedule_scan_reads_only_needed_leaves(spark, small):
    s = Season(spark, small)
    df = s.schedule_events.select("fetched_at", F.col("event.date"))
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "competitions" not in scan


def test_first_listing_dedup_is_limited_before_the_shuffle(spark, small):
    rows = promotion_rows(Season(spark, small).hand("promotions"))
    plan = plan_text(first_per_key(rows, PROMOTION_KEY, ["file_order"]))
    assert "WindowGroupLimit" in plan


def test_views_broadcast_dimensions(spark, small):
    s = Season(spark, small)
    plan = plan_text(views.attendance_ratio_avg_frame(s.games, s.venues, s.teams))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan
