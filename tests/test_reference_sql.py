"""Each query with reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import pytest

import oracle
from turnstile.catalog import JOBS
from turnstile.plans.sql import available, reference_sql

ORDERED = {
    "attendance_ratio_daily": ["game_dt"],
    "attendance_ratio_avg": ["attendance_ratio"],
    "min_max_attendance_ratio": ["min_attendance_ratio"],
    "missing_attendance_data": ["game_dt"],
    "events_and_scores": ["venue_id", "game_dt_local"],
    "canceled_games": ["game_dt"],
}


@pytest.fixture(scope="module")
def con(small):
    return oracle.duck(small)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, small, con, name):
    df = JOBS[name](spark, small)
    oracle.assert_same_rows(df, con, reference_sql(name), ordered_by=ORDERED.get(name))
