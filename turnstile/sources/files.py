"""Raw files as the feed and the hand-kept folder deliver them.

The folder holds ``team_index``, ``team_docs`` and ``schedules`` with JSON
documents, one a line in any number of files, and one headed CSV file for each
hand-kept table (``hand_venues.csv``, ...).  A document tells when it was
fetched (``fetched_at``, ISO text with an offset); a schedule names its team
(``schedule_abbr``) and lists its ``events``.  The functions return the same
tables as those of ``landing``, so every build runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from turnstile import schemas
from turnstile.functions import parse_instant

SCHEDULE_DOCS = StructType(
    [StructField(name, StringType()) for name in ("schedule_abbr", "fetched_at")]
    + [StructField("events", ArrayType(schemas.EVENT))]
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # With CRLF the last field keeps its CR, which is taken off below; the parser's own detection would change line breaks inside quotes.
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Every file needs the same header, and every row as many fields.  Fields
    # are only counted if all are parsed.
    "enforceSchema": "false",
    "columnPruning": "false",
    "mode": "FAILFAST",
}


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON documents with a declared schema; ``fetched_at`` becomes an instant.

    The order of fields doesn't matter and absent ones are null.  A document
    that is not JSON, or has a field of another type, stops the run.
    """
    text_time = StructType([StructField("fetched_at", StringType()) if f.name == "fetched_at" else f for f in schema])
    return spark.read.schema(text_time).option("mode", "FAILFAST").json(path).withColumn("fetched_at", parse_instant(F.col("fetched_at")))


def read_team_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, f"{folder.rstrip('/')}/team_index", schemas.TEAM_INDEX)


def read_team_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, f"{folder.rstrip('/')}/team_docs", schemas.TEAM_DOCS)


def read_schedule_events(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    """One row per event of each schedule; its position is the file and the place in the document."""
    docs = read_documents(spark, f"{folder.rstrip('/')}/schedules", SCHEDULE_DOCS)
    carried = [F.col("_metadata.file_path").alias("file")] if with_position else []
    rows = docs.select(*carried, "schedule_abbr", "fetched_at", F.posexplode("events").alias("row", "event"))
    if with_position:
        position = F.struct("file", F.col("row").cast("long").alias("row")).alias("landing_pos")
        return rows.select("schedule_abbr", "fetched_at", "event", position)
    return rows.select("schedule_abbr", "fetched_at", "event")


def read_headed_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The text of headed CSV with ``file_order``; fields are bound to ``columns`` by the header.

    An empty field is null, quoted or not, and a doubled quote inside quotes
    is one quote.  Commas and line breaks inside quotes belong to the
    value, lines end in LF or CRLF, and nothing is trimmed.  Raises
    ``ValueError`` if the header lacks one of ``columns`` or names another;
    a row with more or fewer fields than the header stops the run.
    """
    rows = spark.read.options(**CSV_OPTIONS).csv(path)
    last = rows.columns[-1]
    if last.endswith("\r"):
        value = F.nullif(F.regexp_replace(F.col(f"`{last}`"), r"\r\z", ""), F.lit(""))
        rows = rows.withColumn(last, value).withColumnRenamed(last, last[:-1])
    missing, unknown = sorted(set(columns) - set(rows.columns)), sorted(set(rows.columns) - set(columns))
    if missing or unknown:
        raise ValueError(f"{path}: missing columns {missing}, unknown columns {unknown}")
    # A file with quoted line breaks is read by one task from its start, so ids rise with its rows.
    order = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    return rows.select(*columns, order.alias("file_order"))


def read_hand_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A hand-kept table from ``<name>.csv``; a blank field is an empty text there, never null."""
    columns = schemas.HAND_FILES[name].fieldNames()
    rows = read_headed_csv(spark, f"{folder.rstrip('/')}/{name}.csv", columns)
    return rows.withColumns({column: F.coalesce(column, F.lit("")) for column in columns})
