"""Approximate and sampled statistics.

Exact per-park quantiles and distinct counts need every value of a group in
one place; sketches bound the memory per group instead: ``percentile_approx``
(a mergeable quantile summary) and ``hll_sketch_agg`` (a HyperLogLog that
lists its values until they outgrow it, so that the many names with few games
take little memory), both with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans.season import Season

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# The distinct-count sketch has 2 ** DISTINCT_LOG_REGISTERS registers: a relative standard deviation below 0.01.
DISTINCT_LOG_REGISTERS = 14
# Share of games drawn by the sampled estimate, and its fixed seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260915


def approx_attendance_quantiles_frame(games: DataFrame) -> DataFrame:
    q = F.percentile_approx("attendance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = games.where(F.col("attendance") > 0).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_games"), q.alias("q")
    )
    return per.select(
        "venue_id",
        "n_games",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_attendance_quantiles(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reported crowds per park."""
    return approx_attendance_quantiles_frame(Season(spark, landing, as_of).unnumbered_games)


def approx_distinct_games_per_venue_frame(schedule_events: DataFrame) -> DataFrame:
    comps = schedule_events.select(F.col("event.id").alias("event_id"), F.explode("event.competitions").alias("c"))
    return comps.groupBy(F.col("c.venue.fullName").alias("venue_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", DISTINCT_LOG_REGISTERS)).alias("approx_games"),
    )


def approx_distinct_games_per_venue(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate distinct games per venue name over every landed competition."""
    return approx_distinct_games_per_venue_frame(Season(spark, landing).schedule_events)


def sampled_venue_mean_attendance_frame(games: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    sample = games.where(F.col("attendance") > 0).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_sampled"), F.avg("attendance").alias("est_mean")
    )


def sampled_venue_mean_attendance(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Each park's mean reported crowd estimated from a ten percent Bernoulli sample of games."""
    return sampled_venue_mean_attendance_frame(Season(spark, landing, as_of).unnumbered_games)
