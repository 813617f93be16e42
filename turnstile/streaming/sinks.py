"""Idempotent micro-batch sinks.

Each attempt to write a micro-batch gets a folder of its own,
``batch_id=<n>/attempt=<id>``, and counts once it is complete.  A batch that is
replayed after a restart is skipped if a complete attempt exists, and written
anew if the last one was stopped midway, so no row is lost or stored twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.session import complete_folders


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>`` unless that was done before."""
    folder = f"{path}/batch_id={batch_id}"
    if not complete_folders(df.sparkSession, f"{folder}/attempt=*"):
        df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All completely written batches with their ``batch_id``; empty when nothing was written."""
    folders = complete_folders(spark, f"{path}/batch_id=*/attempt=*")
    if not folders:
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", path).parquet(*folders).drop("attempt")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep each key's row of the highest batch (the running aggregate's current value)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The current value of every key of a running aggregate whose batches were written to ``path``.

    A batch holds a key once, so a single batch is read as it is.
    """
    rows = read_batches(spark, path, schema)
    if len(complete_folders(spark, f"{path}/batch_id=*/attempt=*")) == 1:
        return rows.drop("batch_id")
    return latest_per_key(rows, keys)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
