"""Scans of the landing zone.

The landing folder holds one Parquet dataset per input: the three feed
document sets (``team_index``, ``team_docs``, ``schedule_events``) with
nested structs, and the four hand-kept files (``hand_venues``,
``venue_zones``, ``promotions``, ``game_revenue``) as CSV text, every column
a string.  All scans use declared schemas so that only the needed leaves are
read (nested column pruning) and filters reach the Parquet reader.

Hand-kept files carry a meaning in their row order ("the first listing
counts").  ``read_hand_file`` exposes it as ``file_order`` built from the
file path and the row index inside the file, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas


def table_path(landing: str, name: str) -> str:
    """Path of one landed dataset (a ``.parquet`` file or folder) inside ``landing``."""
    return f"{landing.rstrip('/')}/{name}.parquet"


def read_team_index(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(schemas.TEAM_INDEX).parquet(table_path(landing, "team_index"))


def read_team_docs(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(schemas.TEAM_DOCS).parquet(table_path(landing, "team_docs"))


def read_schedule_events(
    spark: SparkSession, landing: str, with_position: bool = False, table: str = "schedule_events"
) -> DataFrame:
    """Schedule snapshots; ``with_position`` adds ``landing_pos`` = (file path, row index)."""
    scan = spark.read.schema(schemas.SCHEDULE_EVENTS).parquet(table_path(landing, table))
    if with_position:
        scan = scan.withColumn("landing_pos", landing_position())
    return scan


def read_all_schedule_events(spark: SparkSession, landing: str, with_position: bool = False) -> DataFrame:
    """Snapshots of earlier seasons (``past_schedule_events``), followed by those of ``schedule_events``."""
    scans = []
    for rank, name in enumerate(("past_schedule_events", "schedule_events")):
        scan = spark.read.schema(schemas.SCHEDULE_EVENTS).parquet(table_path(landing, name))
        if with_position:
            file = F.concat(F.lit(f"{rank} "), F.col("_metadata.file_path"))
            scan = scan.withColumn("landing_pos", landing_position().withField("file", file))
        scans.append(scan)
    return scans[0].unionByName(scans[1])


def landing_position():
    """Where a row sits in the landing zone: (file path, row index within the file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_hand_file(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """A hand-kept CSV-text table with ``file_order`` = (file path, row index).

    Fails when the file has a column that its declared schema lacks.
    """
    declared = schemas.HAND_FILES[name]
    path = table_path(landing, name)
    raw = spark.read.parquet(path)
    unknown = sorted(set(raw.columns) - set(declared.fieldNames()))
    if unknown:
        raise ValueError(f"{name}: columns not in the table: {', '.join(unknown)}")
    scan = spark.read.schema(declared).parquet(path)
    return scan.select(*declared.fieldNames(), landing_position().alias("file_order"))
