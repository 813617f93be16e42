"""Graph results against brute force, sketches within their bounds, models' output shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from turnstile.plans import estimates, graphs, models
from turnstile.plans.season import Season
from turnstile.session import stage


def test_components_against_union_find(spark):
    # Made-up edges: two separate groups and a self-contained pair.
    rows = [(1, 2), (2, 3), (5, 6), (7, 8), (3, 1)]
    games = spark.createDataFrame(rows, "team_id long, opponent_team_id long")
    out = {r.team_id: (r.component_id, r.n_teams) for r in graphs.connected_schedules_frame(games).collect()}
    assert out == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2), 7: (7, 2), 8: (7, 2)}


def test_pagerank_against_power_iteration(spark):
    # Made-up results: 0 beats 1 twice, 1 beats 2, 2 beats 0, 3 never wins, 4 never loses.
    rows = [(0, 1, 3, 1), (0, 1, 2, 0), (1, 2, 4, 1), (2, 0, 5, 2), (3, 4, 1, 6), (0, 3, 2, 2)]
    games = spark.createDataFrame(rows, "team_id long, opponent_team_id long, score int, opponent_score int").withColumn(
        "canceled", F.lit(False)
    )
    got = {r.team_id: r.rank for r in graphs.win_graph_rank_frame(games).collect()}
    nodes = [0, 1, 2, 3, 4]
    m = np.zeros((5, 5))
    for h, a, s, o in rows:
        if s != o:
            w, l = (h, a) if s > o else (a, h)
            m[l, w] += 1
    out = m.sum(1)
    rank = np.full(5, 0.2)
    for _ in range(3000):
        flow = sum(rank[u] * m[u] / out[u] for u in range(5) if out[u] > 0)
        rank = 0.15 / 5 + 0.85 * (flow + rank[out == 0].sum() / 5)
    for n in nodes:
        assert abs(got[n] - rank[n]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_quantiles_within_rank_error(spark, small):
    games = Season(spark, small).games
    approx = estimates.approx_attendance_quantiles_frame(games).toPandas().set_index("venue_id")
    exact = games.where("attendance > 0").select("venue_id", "attendance").toPandas()
    for venue, grp in exact.groupby("venue_id"):
        values = np.sort(grp.attendance.values)
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = approx.loc[venue, col]
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_distinct_estimate_close(spark, small):
    season = Season(spark, small)
    approx = estimates.approx_distinct_games_per_venue_frame(season.schedule_events).toPandas()
    comps = season.schedule_events.select("event.id", F.explode("event.competitions").alias("c"))
    exact = comps.groupBy(F.col("c.venue.fullName").alias("venue_name")).agg(
        F.countDistinct("id").alias("n")
    ).toPandas()
    merged = approx.merge(exact, on="venue_name", how="outer")
    merged = merged[merged.venue_name.notna()]
    assert ((merged.approx_games - merged.n).abs() <= 0.05 * merged.n + 1).mean() >= 0.95


def test_distinct_counts_need_little_memory_for_names_with_few_games(spark):
    landed = spark.range(6000).selectExpr(
        "named_struct('id', if(id % 3 = 0, null, string(id)), 'competitions',"
        " array(named_struct('venue', named_struct('fullName', if(id < 3000, 'park ' || string(id div 6), null))))) AS event"
    )
    counted = estimates.approx_distinct_games_per_venue_frame(landed)
    # A fixed set of registers for each name would take 13 kB, however few its games are.
    assert "approx_count_distinct" not in counted._jdf.queryExecution().executedPlan().toString()
    rows = {row.venue_name: (row.n_rows, row.approx_games) for row in counted.collect()}
    assert len(rows) == 501 and rows["park 7"] == (6, 4)
    assert rows[None][0] == 3000 and abs(rows[None][1] - 2000) <= 100


def test_sample_is_plausible(spark, small):
    games = Season(spark, small).games
    sample = estimates.sampled_venue_mean_attendance_frame(games).toPandas()
    total = games.where("attendance > 0").count()
    assert 0.05 * total < sample.n_sampled.sum() < 0.15 * total


def test_models_score_every_test_game(spark, small):
    season = Season(spark, small)
    games = season.games
    forecast = models.attendance_forecast_frame(games, season.venues)
    late = games.where("attendance > 0 and game_dt >= timestamp'2026-08-01 00:00:00'")
    assert forecast.count() == late.count()
    p = models.home_win_frame(games).toPandas()
    assert p.p_home_win.between(0, 1).all()
    clusters = models.venue_clusters_frame(games, season.venues).toPandas()
    assert isinstance(clusters, pd.DataFrame) and clusters.cluster.nunique() <= models.VENUE_CLUSTERS


@pytest.fixture(scope="module")
def late_season(spark, medium):
    season = Season(spark, medium)
    columns = "game_id", "team_id", "opponent_team_id", "venue_id", "attendance", "game_dt", "game_dt_dow", "canceled", "winner"
    return stage(season.unnumbered_games.select(*columns), "test-games"), season.unnumbered_venues


@pytest.mark.parametrize(("weekend", "limit"), [(1, 0.98), (2, 0.8)])
def test_forecast_beats_the_mean_crowd_of_each_team(late_season, weekend, limit):
    """With crowds as they are, and with those of Saturdays and Sundays doubled."""
    games, venues = late_season
    crowd = F.when(F.col("game_dt_dow").isin("Saturday", "Sunday"), weekend).otherwise(1) * F.col("attendance")
    games = games.withColumn("attendance", crowd)
    rows = games.where("attendance > 0").join(models.attendance_forecast_frame(games, venues), "game_id", "left").toPandas()
    late = rows.game_dt >= pd.Timestamp(models.LATE_SEASON_FROM).tz_localize(None)
    known, asked = rows[~late], rows[late]
    mean = asked.team_id.map(known.groupby("team_id").attendance.mean()).fillna(known.attendance.mean())
    assert len(asked) >= 1000
    assert (asked.predicted_attendance - asked.attendance).abs().mean() <= limit * (mean - asked.attendance).abs().mean()


@pytest.mark.parametrize(("ranked", "limit"), [(False, 1.02), (True, 0.6)])
def test_home_win_model_learns_strength_where_there_is_any(late_season, ranked, limit):
    """With results as they are, and with the smaller ``team_id`` winning every game."""
    games = late_season[0].where("NOT canceled")
    if ranked:
        games = games.withColumn("winner", F.col("team_id") < F.col("opponent_team_id"))
    rows = games.join(models.home_win_frame(games), "game_id", "left").toPandas()
    late = rows.game_dt >= pd.Timestamp(models.LATE_SEASON_FROM).tz_localize(None)
    won = rows.winner.fillna(False).astype(bool)
    assert late.sum() >= 1000

    def loss(chance):
        chance = np.clip(chance, 0.001, 0.999)
        return -np.log(np.where(won[late], chance, 1 - chance)).mean()

    assert loss(rows.p_home_win[late]) <= limit * loss(won[~late].mean())


def test_bradley_terry_against_mm(spark):
    # Made-up round robin: every pair meets three times with mixed results, one tie.
    results = [
        (1, 2, 3, 1), (2, 1, 2, 4), (1, 2, 0, 5),
        (1, 3, 6, 2), (3, 1, 1, 0), (1, 3, 2, 2),
        (2, 3, 4, 3), (3, 2, 5, 1), (2, 3, 2, 3),
        (7, 8, 1, 0), (8, 7, 2, 1),
    ]
    games = spark.createDataFrame(results, "team_id long, opponent_team_id long, score int, opponent_score int").withColumn(
        "canceled", F.lit(False)
    )
    got = {r.team_id: r.strength for r in graphs.bradley_terry_frame(games).collect()}
    teams = [1, 2, 3]
    w = {t: 0.0 for t in teams}
    n = {}
    for h, a, s, o in results[:9]:
        c = 1.0 if s > o else 0.5 if s == o else 0.0
        w[h] += c
        w[a] += 1 - c
        n[(h, a)] = n.get((h, a), 0) + 1
        n[(a, h)] = n.get((a, h), 0) + 1
    st = {t: 1.0 for t in teams}
    for _ in range(20000):
        st = {i: w[i] / sum(n.get((i, j), 0) / (st[i] + st[j]) for j in teams if j != i) for i in teams}
        gm = np.exp(np.mean(np.log(list(st.values()))))
        st = {i: v / gm for i, v in st.items()}
    for t in teams:
        assert abs(got[t] - st[t]) / st[t] < 1e-5
    # 7 and 8 each won once: their strengths exist and are equal.
    assert abs(got[7] - 1.0) < 1e-6 and abs(got[8] - 1.0) < 1e-6


def test_bradley_terry_without_maximum_gives_null(spark):
    # Made-up results where team 5 never loses to the rest of its component.
    games = spark.createDataFrame(
        [(5, 6, 3, 1), (6, 5, 0, 2), (6, 9, 2, 1), (9, 6, 3, 1)], "team_id long, opponent_team_id long, score int, opponent_score int"
    ).withColumn("canceled", F.lit(False))
    got = {r.team_id: r.strength for r in graphs.bradley_terry_frame(games).collect()}
    assert got == {5: None, 6: None, 9: None}


def test_bradley_terry_fit_has_one_coefficient_a_team_and_few_blocks(spark, monkeypatch):
    """Each round adds up a gradient as long as the coefficients for every block."""
    from pyspark.ml.classification import LogisticRegression

    fit, models_made = LogisticRegression.fit, []
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: models_made.append(fit(self, rows)) or models_made[-1])
    # Made-up results: 1 and 2 split two games, 2 and 3 tie, and 4 is listed as its own opponent.
    rows = [(1, 2, 3, 1), (2, 1, 2, 0), (2, 3, 1, 1), (4, 4, 2, 1)]
    games = spark.createDataFrame(rows, "team_id long, opponent_team_id long, score int, opponent_score int").withColumn(
        "canceled", F.lit(False)
    )
    got = {r.team_id: r.strength for r in graphs.bradley_terry_frame(games).collect()}
    assert got == pytest.approx({1: 1, 2: 1, 3: 1, 4: 1})
    assert models_made[0].numFeatures == 4 and models_made[0].getMaxBlockSizeInMB() >= 64
    alone = {r.team_id: r.strength for r in graphs.bradley_terry_frame(games.where("team_id = 4")).collect()}
    assert alone == {4: 1}
