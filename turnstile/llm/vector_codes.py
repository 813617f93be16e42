"""Compress vectors to short codes, one letter for each of their parts.

The parts at one position share a codebook of ``entries``, trained by k-means
in whole numbers, so that any split of the table gives the same result.  Each
round assigns every part to its nearest entry and moves the entries to the
mean of their parts.

Most parts keep their entry, and bounds prove it without comparing all
entries.  A part remembers, from the last round in which it was compared with
all of them, that round and the distance to the nearest other entry.  As all
codebooks are kept, the way that each entry has moved since is known exactly:
the norm of the sum of its steps, never more than the sum of their norms.  If
the own entry lies nearer than the others can have come, it is still the
nearest; else all are compared again.

Vectors are held in blocks, one row each, which stay cached between rounds.
A lost one is computed again from the table and the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches
from turnstile.operators import join_small

SCALE = 4096
BLOCK = 4096
# Scaled components beyond this would overflow the summed squares.
LARGEST = 1 << 27


def usable(vector: str):
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} are not supported")
    return scaled.astype(np.int64)


def net_moves(history: list[np.ndarray]) -> np.ndarray:
    """For each earlier round, part and entry: the furthest that any other entry has moved since, slightly rounded up."""
    moved = np.sqrt(((history[-1] - np.stack(history)) ** 2).sum(3).astype(np.float64)) * (1 + 1e-12)
    out = np.empty_like(moved)
    for entry in range(moved.shape[2]):
        out[:, :, entry] = np.delete(moved, entry, 2).max(2, initial=0)
    return out


def assign(points: np.ndarray, history: list[np.ndarray], code: np.ndarray, stamp: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Update ``code``, ``stamp`` and ``other`` (rows x parts) to the newest codebooks; returns the squared distances.

    ``points`` is rows x parts x components.  A stamp beyond the history marks
    a part that was never compared.
    """
    now, position = history[-1], np.arange(points.shape[1])
    own = ((points - now[position, code]) ** 2).sum(2)
    fresh = stamp >= len(history)
    reach = other - net_moves(history)[np.where(fresh, 0, stamp), position, code]
    unsure = fresh | (np.sqrt(own.astype(np.float64)) * (1 + 1e-12) >= reach)
    for part in position:
        rows = np.flatnonzero(unsure[:, part])
        if len(rows):
            every = ((points[rows, part, None] - now[part]) ** 2).sum(2)
            code[rows, part] = best = every.argmin(1)
            own[rows, part] = every[np.arange(len(rows)), best]
            every[np.arange(len(rows)), best] = np.iinfo(np.int64).max
            other[rows, part] = np.sqrt(every.min(1).astype(np.float64)) * (1 - 1e-12)
            stamp[rows, part] = len(history) - 1
    return own


def moved_entries(points: np.ndarray, code: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts of each entry."""
    parts = points.shape[1]
    at = code + np.arange(parts) * entries
    sums = np.zeros((parts * entries, points.shape[2]), np.int64)
    np.add.at(sums, at.ravel(), points.reshape(-1, points.shape[2]))
    return sums, np.bincount(at.ravel(), minlength=parts * entries)


def compress_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of all ``vectors`` (``vec_id``, ``label`` and the column named ``vector``; others are left out).

    Rows whose vector is null or empty, or holds a null or a component that is
    not finite, are dropped.  All others need the same length, a multiple of
    ``parts``.  The codebooks start as the parts of the smallest ids.  Returns
    ``vec_id``, ``code`` (two hexadecimal digits a part), ``error`` (squared
    distance to the entries), ``label_error`` (its sum over the rows of equal
    label, nulls together) and ``codebooks_sha256``.  Rows with equal ids are
    coded one by one; an empty table gives an empty one.
    """
    kept = vectors.where(usable(vector)).select("vec_id", "label", F.col(vector).alias("vector"))
    first = [row.vector for row in kept.orderBy("vec_id", "vector").limit(entries).collect()]
    size = len(first[0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    book = whole_numbers(np.array(first, np.float64)).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    shape, entries = (-1, parts, size // parts), len(first)
    kinds = ", ".join(f"{name}s array<{kept.schema[name].dataType.simpleString()}>" for name in ("vec_id", "label"))
    schema = f"{kinds}, points binary, codes binary, stamps binary, others binary, errors array<long>, sums array<long>"

    def state(block: dict) -> tuple[np.ndarray, ...]:
        kinds = (("points", np.int32), ("codes", np.uint8), ("stamps", np.uint8), ("others", np.float64))
        points, *rest = (np.frombuffer(block[name], kind) for name, kind in kinds)
        return points.reshape(shape).astype(np.int64), *(part.reshape(-1, parts).copy() for part in rest)

    def packed(head: list[pa.Array], points, codes, stamps, others, errors) -> pa.RecordBatch:
        sums, times = moved_entries(points, codes, entries)
        data = [points.astype(np.int32), codes, stamps, others]
        columns = head + [pa.array([part.tobytes()], pa.binary()) for part in data]
        columns += [pa.array([part.tolist()], pa.list_(pa.int64())) for part in (errors.sum(1), np.append(sums, times))]
        return pa.RecordBatch.from_arrays(columns, ["vec_ids", "labels", "points", "codes", "stamps", "others", "errors", "sums"])

    def begin(history: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    block = batch.slice(at, BLOCK)
                    lists = block.column("vector")
                    if set(lists.value_lengths().to_pylist()) != {size}:
                        raise ValueError(f"not all vectors have {size} components")
                    points = whole_numbers(lists.flatten().to_numpy(zero_copy_only=False)).reshape(shape)
                    codes = np.zeros(points.shape[:2], np.uint8)
                    stamps, others = np.full_like(codes, 255), np.zeros(codes.shape)
                    errors = assign(points, history, codes, stamps, others)
                    head = [pa.ListArray.from_arrays([0, block.num_rows], pa.concat_arrays([block.column(name)])) for name in ("vec_id", "label")]
                    yield packed(head, points, codes, stamps, others, errors)

        return run

    def again(history: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1)
                    points, codes, stamps, others = state({name: row.column(name)[0].as_py() for name in ("points", "codes", "stamps", "others")})
                    errors = assign(points, history, codes, stamps, others)
                    yield packed([row.column("vec_ids"), row.column("labels")], points, codes, stamps, others, errors)

        return run

    history = [book]
    before, blocks = None, map_batches(kept, begin(history[:]), schema).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds if first else 0):
        sums = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        totals = np.array([row.value for row in sums.orderBy("at").collect()], np.int64)
        if before is not None:
            before.unpersist()
        times = totals[-parts * entries :].reshape(parts, entries, 1)
        means = totals[: -parts * entries].reshape(history[-1].shape) // np.maximum(times, 1)
        history.append(np.where(times > 0, means, history[-1]))
        before, blocks = blocks, map_batches(blocks, again(history[:]), schema).persist(StorageLevel.MEMORY_AND_DISK)

    digest = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    digits = F.regexp_replace(F.lower(F.hex("codes")), f"(.{{{2 * parts}}})", "$1,")
    rows = blocks.select(F.explode(F.arrays_zip("vec_ids", "labels", F.split(digits, ",").alias("codes"), "errors")).alias("row"))
    rows = rows.where("row.errors IS NOT NULL").select(
        F.col("row.vec_ids").alias("vec_id"), F.col("row.labels").alias("label"), F.col("row.codes").alias("code"), F.col("row.errors").alias("error")
    )
    sums = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    out = join_small(rows, sums, F.col("label").eqNullSafe(F.col("same")))
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
