"""Learned models on the season: crowd forecast, home-win probability, venue clusters.

Models are fitted with Spark ML on the executors; features are built with
DataFrame expressions.  Training rows precede a split instant and test rows
follow it, so no test result leaks into a fit.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators import join_small
from turnstile.plans.games import as_timestamp
from turnstile.plans.reports import month_of, played, sides
from turnstile.plans.season import Season

# Games starting at or after this instant are forecast; earlier ones train.
LATE_SEASON_FROM = "2026-08-01T00:00:00Z"
# Even games that every team is given before its strength is worked out.
PRIOR_GAMES = 20
# Number of demand clusters of parks.
VENUE_CLUSTERS = 4
CLUSTER_SEED = 7
# Rounds after which the clustering stops even if clusters still move; it settles in far fewer.
CLUSTER_ROUNDS = 300


def attendance_forecast_frame(games: DataFrame, venues: DataFrame, split=LATE_SEASON_FROM) -> DataFrame:
    """Predicted crowd of every reported game from ``split`` on, learned from the games before it.

    A park fills to the median share of its capacity that crowds reached on
    the same local weekday; without a capacity the weekday's median crowd is
    predicted.
    """
    seats = venues.select("venue_id", F.when(F.col("capacity") > 0, F.col("capacity")).alias("capacity"))
    rows = join_small(games.where("attendance > 0"), seats, "venue_id", "left")
    before = F.col("game_dt") < F.lit(split).cast("timestamp")
    middle = (
        F.percentile_approx(F.col("attendance") / F.col("capacity"), 0.5, 10_000).alias("fill"),
        F.percentile_approx("attendance", 0.5, 10_000).alias("crowd"),
    )
    learned = rows.where(before).groupBy("game_dt_dow").agg(*middle)
    overall = rows.where(before).agg(*middle).first()
    found = join_small(rows.where(~before), learned, "game_dt_dow", "left")
    by_seats = F.col("capacity") * F.coalesce("fill", F.lit(overall["fill"]).cast("double"))
    by_crowd = F.coalesce("crowd", F.lit(overall["crowd"]).cast("long")).cast("double")
    return found.select("game_id", F.coalesce(by_seats, by_crowd).alias("predicted_attendance"))


def attendance_forecast(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Forecast late-season crowds from capacity and weekday."""
    season = Season(spark, landing, as_of)
    return attendance_forecast_frame(season.unnumbered_games, season.unnumbered_venues)


def home_win_frame(games: DataFrame, split=LATE_SEASON_FROM) -> DataFrame:
    """Probability of a home win for every game from ``split`` on, learned from the games before it.

    A team's strength is the log-odds of its win rate, drawn towards even by
    ``PRIOR_GAMES``.  Logistic regression on the difference of strengths finds
    how much they tell: next to nothing where results are chance.
    """
    rows = games.where("NOT canceled").select(
        "game_id", "team_id", "opponent_team_id", F.coalesce("winner", F.lit(False)).cast("double").alias("won"),
        (F.col("game_dt") < F.lit(split).cast("timestamp")).alias("known"),
    )
    known = rows.where("known")
    sides = known.select(F.col("team_id").alias("team"), "won").unionByName(
        known.select(F.col("opponent_team_id").alias("team"), (1 - F.col("won")).alias("won"))
    )
    wins, losses = F.sum("won") + PRIOR_GAMES / 2, F.sum(1 - F.col("won")) + PRIOR_GAMES / 2
    strength = sides.groupBy("team").agg(F.log(wins / losses).alias("strength"))
    home = strength.select(F.col("team").alias("team_id"), F.col("strength").alias("home"))
    away = strength.select(F.col("team").alias("opponent_team_id"), F.col("strength").alias("away"))
    lead = F.coalesce("home", F.lit(0.0)) - F.coalesce("away", F.lit(0.0))
    rated = join_small(join_small(rows, home, "team_id", "left"), away, "opponent_team_id", "left").withColumn("lead", lead)
    data = VectorAssembler(inputCols=["lead"], outputCol="features").transform(rated)
    model = LogisticRegression(labelCol="won", maxIter=100).fit(data.where("known"))
    chance = 1 / (1 + F.exp(-(F.lit(float(model.intercept)) + F.lit(float(model.coefficients[0])) * F.col("lead"))))
    return rated.where("NOT known").select("game_id", chance.alias("p_home_win"))


def home_win_model(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Chance of a home win for late-season games."""
    return home_win_frame(Season(spark, landing, as_of).unnumbered_games)


def venue_profiles(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Per park: mean fill rate per local month and per weekday (missing cells take the park mean)."""
    g = join_small(games.where(F.col("attendance") > 0), venues.select("venue_id", "capacity"), "venue_id")
    g = g.where(F.col("capacity") > 0).withColumn("fill", F.col("attendance") / F.col("capacity"))
    g = g.withColumn("month", F.concat(F.lit("m"), F.substring("game_dt_local", 6, 2)))
    by_month = g.groupBy("venue_id").pivot("month", [f"m{m:02d}" for m in range(1, 13)]).agg(F.avg("fill"))
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    by_day = g.groupBy("venue_id").pivot("game_dt_dow", days).agg(F.avg("fill"))
    overall = g.groupBy("venue_id").agg(F.avg("fill").alias("avg_fill_rate"), F.count(F.lit(1)).alias("n_games"))
    prof = overall.join(by_month, "venue_id").join(by_day, "venue_id")
    cells = [f"m{m:02d}" for m in range(1, 13)] + days
    return prof.select(
        "venue_id", "avg_fill_rate", "n_games", *[F.coalesce(F.col(c), F.col("avg_fill_rate")).alias(c) for c in cells]
    ), cells


def venue_clusters_frame(games: DataFrame, venues: DataFrame, k: int = VENUE_CLUSTERS, rounds: int = CLUSTER_ROUNDS) -> DataFrame:
    """Cluster of each park; warns if the clusters were still moving after ``rounds`` rounds."""
    prof, cells = venue_profiles(games, venues)
    stages = [
        VectorAssembler(inputCols=cells, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=CLUSTER_SEED, maxIter=rounds),
    ]
    model = Pipeline(stages=stages).fit(prof)
    if model.stages[-1].summary.numIter >= rounds:
        warnings.warn(f"the clusters of parks were still moving after {rounds} rounds", stacklevel=2)
    return model.transform(prof).select(
        "venue_id", F.col("cluster").cast("int").alias("cluster"), "n_games", "avg_fill_rate"
    )


def venue_clusters(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Cluster parks by their monthly and weekday fill-rate profiles."""
    s = Season(spark, landing, as_of)
    return venue_clusters_frame(s.unnumbered_games, s.unnumbered_venues)
