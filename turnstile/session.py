"""Session helpers: the shared scratch folder and staged (written) tables.

Staged tables cut lineage: a result that later steps read more than once, or
whose row numbering must not change if a task is retried, is written once to
the scratch folder and read back.  The scratch folder is the cluster's
``spark.checkpoint.dir``; only a local session without one gets a temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set here only for local sessions)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="turnstile-scratch-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the scratch folder."""
    return f"{scratch_root(spark)}/turnstile/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` once to the scratch folder as Parquet and read it back, as ``schema`` if it is given."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema else reader).parquet(path)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was finished, in the order of their names.

    Spark marks a finished write with a ``_SUCCESS`` file, so what a stopped
    one left behind is not listed.
    """
    return [mark.removesuffix("/_SUCCESS") for mark in found_folders(spark, f"{pattern}/_SUCCESS")]


def found_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Everything that lies at ``pattern``, in the order of the names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the folders above its new place; does nothing if it is not there."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(old):
        files.mkdirs(new.getParent())
        if not files.rename(old, new):
            raise OSError(f"cannot move {source} to {target}")


def ship_with_tasks(module) -> None:
    """Send ``module``'s functions to Python workers by value.

    Pandas functions run on executors; pickling their module by value means
    the executors need no copy of this package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
