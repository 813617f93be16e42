"""Every job by name: ``name -> function(spark, landing)``.

Used by the command line (``python -m turnstile``) and the test suite.
"""

from __future__ import annotations

from turnstile.plans import ahead, archive, audits, builds, estimates, graphs, models, quarantine, reports, store, views
from turnstile.streaming import derived, ingest

JOBS = {
    "team_roster": builds.team_roster,
    "teams_build": builds.teams_build,
    "venues_build": builds.venues_build,
    "games_build": builds.games_build,
    "promotions_load": builds.promotions_load,
    "revenue_load": builds.revenue_load,
    "schedule_flatten": builds.schedule_flatten,
    "away_side_recovery": builds.away_side_recovery,
    "season_archive": archive.season_archive,
    "schedule_compaction": archive.schedule_compaction,
    "attendance_pace": archive.attendance_pace,
    "upcoming_games": ahead.upcoming_games,
    "refetch_plan": ahead.refetch_plan,
    "quarantine_load": quarantine.quarantine_load,
}
JOBS.update({name: getattr(views, name) for name in views.VIEW_NAMES})
JOBS.update(
    {
        name: getattr(reports, name)
        for name in [
            "venue_season_summary",
            "team_standings",
            "home_away_split",
            "head_to_head",
            "longest_win_streaks",
            "attendance_by_weekday",
            "attendance_by_month",
            "cumulative_attendance",
            "rolling_attendance",
            "top_crowds_per_venue",
            "top_games_by_attendance",
            "over_capacity_games",
            "canceled_games",
            "doubleheader_days",
            "promotion_lift",
            "revenue_by_team",
            "opponent_draw",
            "day_night_split",
            "neutral_site_summary",
            "rest_days",
            "series_detection",
            "makeup_games",
            "attendance_percentile_in_venue",
            "attendance_histogram",
            "attendance_anomalies",
            "league_summary",
            "weekday_month_pivot",
            "attendance_rollup",
            "fill_rate_by_zone",
            "team_game_log",
            "local_date_shift_games",
        ]
    }
)
JOBS.update(
    {
        "tables_load": store.tables_load,
        "full_refresh": store.full_refresh,
        "incremental_games_load": store.incremental_games_load,
        "reload_tables": store.reload_tables,
        "games_upsert_latest": store.games_upsert_latest,
        "flat_csv_export": store.flat_csv_export,
        "feed_files_refresh": store.feed_files_refresh,
        "csv_tables_load": store.csv_tables_load,
    }
)
JOBS.update(
    {
        "stream_games_ingest": ingest.stream_games_ingest,
        "stream_venue_day_attendance": derived.stream_venue_day_attendance,
        "stream_new_results_per_day": derived.stream_new_results_per_day,
        "stream_team_standings": derived.stream_team_standings,
        "stream_promotion_matches": derived.stream_promotion_matches,
        "stream_snapshot_dedup": derived.stream_snapshot_dedup,
    }
)
JOBS.update(
    {
        name: getattr(audits, name)
        for name in [
            "hand_tables_validate",
            "venue_lookup_audit",
            "zone_coverage_audit",
            "roster_coverage_audit",
            "competitor_shape_audit",
            "orphan_reference_audit",
            "promotions_without_game",
            "shared_park_tenants",
            "venue_capacity_history",
            "snapshot_revisions",
        ]
    }
)
JOBS.update(
    {
        "approx_attendance_quantiles": estimates.approx_attendance_quantiles,
        "approx_distinct_games_per_venue": estimates.approx_distinct_games_per_venue,
        "sampled_venue_mean_attendance": estimates.sampled_venue_mean_attendance,
        "connected_schedules": graphs.connected_schedules,
        "win_graph_rank": graphs.win_graph_rank,
        "bradley_terry_strength": graphs.bradley_terry_strength,
        "attendance_forecast": models.attendance_forecast,
        "home_win_model": models.home_win_model,
        "venue_clusters": models.venue_clusters,
    }
)
