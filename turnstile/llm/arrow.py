"""Shared plumbing for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import turnstile

# Rows handled at a time inside a batch, and the characters they may hold
# together before a slice is closed early; both bound a worker's memory.
SLICE_ROWS = 1024
SLICE_CHARS = 1_000_000

_shipped: set[str] = set()


def ship_package(context: SparkContext) -> None:
    """Send this package to the executors once per application, so that their Python workers can import it."""
    if context.applicationId in _shipped:
        return
    root = Path(turnstile.__file__).parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    target = Path(tempfile.mkdtemp(prefix="turnstile-package-")) / "turnstile.zip"
    target.write_bytes(packed.getvalue())
    context.addPyFile(str(target))
    _shipped.add(context.applicationId)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into small ones and decode their text column (null counts as empty).

    A slice ends after ``SLICE_ROWS`` rows or once it holds ``SLICE_CHARS``
    bytes; a single longer text makes a slice of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = 0
        while start < batch.num_rows:
            texts, held = [], 0
            while start + len(texts) < batch.num_rows and len(texts) < SLICE_ROWS and held < SLICE_CHARS:
                texts.append(column[start + len(texts)].as_py() or "")
                held += len(texts[-1])
            yield batch.slice(start, len(texts)), texts
            start += len(texts)
