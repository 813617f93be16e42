"""The table store: idempotent loads, reloads, merges and CSV exports.

Layout: every write gets a folder of its own,
``<root>/<table>/gen=<n>/load=<m>-<id>/``, and counts only once it is complete,
so whatever a stopped run left behind is ignored.  Readers take the complete
loads of the highest generation that has any.  A load adds to the current
generation; a reload or a merge writes a new one, which replaces the old tables
for readers the moment it is complete.  Whatever it replaces is then moved to
``_replaced``, which no reader of the folder sees, so a DataFrame read before
has to be read anew.  Nothing is deleted: remove the ``_replaced`` folders by
hand once nobody needs them.

Loads are insert-or-ignore: batch rows whose key is already stored are
skipped (keys compare null-safely), stored rows are never updated, and new
rows get ids continuing after the stored maximum in the batch's own id order.
A load stopped midway is finished by running it again, with the same ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from turnstile import schemas
from turnstile.functions import parse_instant
from turnstile.operators import assign_ids, first_per_key
from turnstile.plans import hand, views
from turnstile.plans.season import Season
from turnstile.session import complete_folders, found_folders, move_folder, new_scratch_path
from turnstile.sources import files as raw_files
from turnstile.sources import landing as landed

TABLE_ORDER = ["teams", "venues", "games", "promotions", "revenue"]
GEN = "gen"


class Store:
    """Parquet tables under ``root``, one folder per table, in generations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> StructType:
        return schemas.TABLES[table]

    def loads(self, table: str, gen: str = "*") -> list[str]:
        """Folders of the complete loads of ``table``."""
        return complete_folders(self.spark, f"{self.path(table)}/{GEN}={gen}/load=*")

    def generation(self, table: str) -> int:
        """Current generation of ``table`` (0 when it does not exist yet)."""
        return max((int(load.rpartition(f"/{GEN}=")[2].split("/")[0]) for load in self.loads(table)), default=0)

    def read(self, table: str) -> DataFrame | None:
        """The current generation of ``table`` with its declared columns, or None."""
        gen = self.generation(table)
        if gen == 0:
            return None
        return self.spark.read.schema(self.schema(table)).parquet(*self.loads(table, str(gen)))

    def write(self, table: str, rows: DataFrame, gen: int) -> None:
        """Add ``rows`` to generation ``gen`` of ``table``, all or none of them."""
        columns = self.schema(table).fieldNames()
        load = f"{len(self.loads(table, str(gen))):06d}-{uuid.uuid4().hex}"
        rows.select(*columns).write.mode("errorifexists").parquet(f"{self.path(table)}/{GEN}={gen}/load={load}")


    def replace(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as a new generation of ``table`` and set the earlier ones aside."""
        gen = self.generation(table) + 1
        # A stopped run may have left files under this number.
        self._set_aside(table, lambda other: other >= gen)
        self.write(table, rows, gen)
        self._set_aside(table, lambda other: other < gen)

    def _set_aside(self, table: str, chosen: Callable[[int], bool]) -> None:
        for folder in found_folders(self.spark, f"{self.path(table)}/{GEN}=*"):
            name = folder.rpartition("/")[2]
            if chosen(int(name.partition("=")[2])):
                move_folder(self.spark, folder, f"{self.path(table)}/_replaced/{name}-{uuid.uuid4().hex}")


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def numbered_from_one(batch: DataFrame) -> bool:
    """Whether the ids of ``batch`` are 1, 2, ... without a gap, as the builds assign them."""
    ids = batch.agg(F.count("id"), F.count(F.lit(1)), F.min("id"), F.max("id"), F.sum("id")).first()
    n = ids[1]
    return n == 0 or tuple(ids) == (n, n, 1, n, n * (n + 1) // 2)


def insert_or_ignore(store: Store, table: str, batch: DataFrame) -> tuple[int, int]:
    """Append batch rows whose key is not stored; returns (rows_added, rows_total).

    ``batch`` carries its own ``id`` column giving the order of new rows.
    """
    keys = schemas.TABLE_KEYS[table]
    gen = store.generation(table)
    stored = store.read(table)
    if stored is None:
        new = batch
        start = 0
        stored_count = 0
        gen = 1
    else:
        stored_keys = stored.select(*keys)
        new = batch.join(stored_keys, _null_safe_keys(batch, stored_keys, keys), "left_anti")
        agg = stored.agg(F.max("id"), F.count(F.lit(1))).first()
        start = int(agg[0] or 0)
        stored_count = int(agg[1])
    if stored is None and numbered_from_one(batch):
        numbered = batch
    else:
        numbered = assign_ids(new.withColumnRenamed("id", "batch_id"), ["batch_id"], start).drop("batch_id")
    added = numbered.count()
    if added or stored is None:
        store.write(table, numbered, gen)
    return added, stored_count + added


def default_store(spark: SparkSession, store: str | None) -> Store:
    return Store(spark, store if store else new_scratch_path(spark, "store"))


def register_stored_views(store: Store) -> list[str]:
    """Register the six views over the stored tables, under their names."""
    t = {name: store.read(name) for name in TABLE_ORDER}
    return views.register_views(t["teams"], t["venues"], t["games"], t["promotions"], t["revenue"])


def load_tables(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    as_of=None,
    reload: bool = False,
    source=landed,
) -> tuple[Store, list[tuple[str, int, int]]]:
    """Build and load the five tables in order (teams, venues, games, promotions, revenue).

    With ``reload`` each table is rebuilt without reading what was stored.
    ``source`` is the module that reads ``landing`` (see ``Season``).  A failing games build stops the load after teams
    and venues were stored.  Returns the store and (table, added, total) rows.
    """
    target = default_store(spark, store)
    season = Season(spark, landing, as_of, source)
    builders = {
        "teams": lambda: season.teams,
        "venues": lambda: season.venues,
        "games": lambda: season.games if reload or target.generation("games") == 0 else season.ordered_games,
        "promotions": lambda: season.promotions,
        "revenue": lambda: season.revenue,
    }
    report = []
    for table in TABLE_ORDER:
        rows = builders[table]()
        if reload:
            target.replace(table, rows)
            n = target.read(table).count()
            report.append((table, n, n))
        else:
            added, total = insert_or_ignore(target, table, rows)
            report.append((table, added, total))
    register_stored_views(target)
    return target, report


REPORT_SCHEMA = "table_name string, rows_added bigint, rows_total bigint"


def tables_load(spark: SparkSession, landing: str, store: str | None = None, as_of=None) -> DataFrame:
    """Load the five tables insert-or-ignore and register the six views; rows added per table."""
    _, report = load_tables(spark, landing, store, as_of)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def full_refresh(spark: SparkSession, landing: str, store: str | None = None, as_of=None) -> DataFrame:
    """Landed documents -> teams, venues, checked games -> idempotent load -> six views."""
    return tables_load(spark, landing, store, as_of)


def feed_files_refresh(
    spark: SparkSession, files: str, store: str | None = None, as_of=None, reload: bool = False
) -> DataFrame:
    """``full_refresh`` from raw JSON documents and headed CSV files (see ``sources.files``).

    A later run finds the store at the same path and adds what is new; with
    ``reload`` it rebuilds the tables instead.
    """
    _, report = load_tables(spark, files, store, as_of, reload, source=raw_files)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table from its headed CSV in ``folder``, the first listing of a key winning, with ids in file order.

    ``teams``, ``venues`` and ``games`` are exports, ``promotions`` and
    ``revenue`` hand-kept text.
    """
    path = f"{folder.rstrip('/')}/{table}"
    if table == "promotions":
        return hand.promotions_load(raw_files.read_headed_csv(spark, path, schemas.PROMOTIONS_TEXT.fieldNames()))
    if table == "revenue":
        return hand.revenue_load(raw_files.read_headed_csv(spark, path, schemas.GAME_REVENUE_TEXT.fieldNames()))
    rows = first_per_key(read_csv_as(spark, path, _without_id(schemas.TABLES[table])), schemas.TABLE_KEYS[table], ["file_order"])
    return assign_ids(rows, ["file_order"]).drop("file_order")


def csv_tables_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the five tables insert-or-ignore from headed CSV alone and register the six views; rows added per table."""
    target = default_store(spark, store)
    report = [(table, *insert_or_ignore(target, table, csv_table(spark, folder, table))) for table in TABLE_ORDER]
    register_stored_views(target)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def incremental_games_load(
    spark: SparkSession, landing: str, store: str | None = None, as_ofs=(None,)
) -> DataFrame:
    """Refresh the same store at successive cut-offs; returns the stored games table.

    Games stored by an earlier run keep their values and ids; games settled
    later are appended with ids after the stored maximum.
    """
    target = default_store(spark, store)
    for as_of in as_ofs:
        load_tables(spark, landing, target.root, as_of)
    return target.read("games")


def reload_tables(spark: SparkSession, landing: str, store: str | None = None, as_of=None) -> DataFrame:
    """Discard the five tables and rebuild them from the current inputs; returns stored games."""
    target, _ = load_tables(spark, landing, store, as_of, reload=True)
    return target.read("games")


def games_upsert_latest(spark: SparkSession, landing: str, store: str | None = None, as_of=None) -> DataFrame:
    """Merge the latest settled snapshot of each game into the stored games table.

    Stored games are updated by game_id and keep their id; new games get ids
    after the stored maximum in order of their first settled snapshot.  The
    merged table replaces the stored one; returns it.
    """
    target = default_store(spark, store)
    latest = Season(spark, landing, as_of).games_latest()
    stored = target.read("games")
    if stored is None:
        merged = latest
    else:
        ids = stored.select("game_id", F.col("id").alias("stored_id"))
        start = stored.agg(F.max("id")).first()[0] or 0
        matched = latest.join(ids, "game_id").withColumn("id", F.col("stored_id")).drop("stored_id")
        fresh = latest.join(ids, "game_id", "left_anti")
        fresh = assign_ids(fresh.withColumnRenamed("id", "batch_id"), ["batch_id"], int(start)).drop("batch_id")
        untouched = stored.join(latest.select("game_id"), "game_id", "left_anti")
        cols = schemas.GAMES.fieldNames()
        merged = matched.select(*cols).unionByName(fresh.select(*cols)).unionByName(untouched.select(*cols))
    target.replace("games", merged)
    return target.read("games")


# ---------------------------------------------------------------- CSV export

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV: nulls as empty fields, doubled quotes, no trimming, newlines kept."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_as(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV cast to ``schema`` by header name, with ``file_order``; fields that cannot be cast stop the run."""
    text = raw_files.read_headed_csv(spark, path, schema.fieldNames())
    typed = [
        (parse_instant(F.col(f.name)) if f.dataType == TimestampType() else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return text.select(*typed, "file_order")


def _without_id(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "id"])


def export_csv(spark: SparkSession, landing: str, out: str | None = None, as_of=None) -> str:
    """Export teams, venues and games (without surrogate ids) as headed CSV folders ``<out>/<table>``.

    A finished folder takes the place of the earlier export, which is moved to
    ``<out>/_replaced``.  Returns ``out``.
    """
    root = (out or new_scratch_path(spark, "export")).rstrip("/")
    season = Season(spark, landing, as_of)
    for table, frame in (("teams", season.teams), ("venues", season.venues), ("games", season.games)):
        written = f"{root}/_writing/{table}-{uuid.uuid4().hex}"
        write_csv(frame.drop("id"), written)
        before = len(found_folders(spark, f"{root}/_replaced/{table}-*"))
        move_folder(spark, f"{root}/{table}", f"{root}/_replaced/{table}-{before:06d}")
        move_folder(spark, written, f"{root}/{table}")
    return root


def read_export(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The exported ``table``, cast back to its declared types.

    An export that was stopped just between setting the old folder aside and
    putting the new one in its place left the old one as the latest.
    """
    root = root.rstrip("/")
    folders = found_folders(spark, f"{root}/{table}") or found_folders(spark, f"{root}/_replaced/{table}-*")[-1:]
    return read_csv_as(spark, *folders, _without_id(schemas.TABLES[table])).drop("file_order")


def flat_csv_export(spark: SparkSession, landing: str, out: str | None = None, as_of=None) -> DataFrame:
    """Export teams, venues and games as CSV and return the games folder read back."""
    root = export_csv(spark, landing, out, as_of)
    return read_export(spark, root, "games")
