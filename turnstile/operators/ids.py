"""Gap-free surrogate ids in a given order, without a global window.

A global ``row_number()`` moves every row into one partition.  Instead rows
are range-partitioned on the order key and sorted inside each partition; the
position inside a partition comes from ``monotonically_increasing_id`` (whose
documented layout keeps the partition id in the upper 31 bits and the row
position in the lower 33).  The numbered rows are staged (written once) so
that counting and numbering see the same partitioning even if tasks are
retried; then each partition's count becomes a running offset in a table with
one row per partition, which is broadcast back.  Only those counts pass
through a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import stage

_PART = "__part"
_POS = "__pos"


def assign_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    start: int | Column = 0,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order`` (a total order).

    ``start`` is usually the stored maximum id (0 for an empty table).  The id
    column is placed first.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # No explicit partition count: adaptive execution may then merge adjacent
    # ranges of a small input, which keeps partition ids in range order.
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    part = F.spark_partition_id()
    numbered = ranged.withColumn(_PART, part).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    staged = stage(numbered, "ids")
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    ided = staged.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (base.cast("long") + F.col("__offset") + F.col(_POS) + F.lit(1)).cast("long")
    )
    rest = [c for c in df.columns if c != id_col]
    return ided.select(id_col, *rest)
