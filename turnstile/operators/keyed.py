"""Keep one row per key by an explicit order.

Loads keep the *first* listing of a key and lookups keep the *last*; neither
is what ``dropDuplicates`` promises, so the order is always explicit.  The
plan is ``row_number() == 1`` over a window, which Spark runs as a partial
``WindowGroupLimit`` before the shuffle (one row per key and map task leaves
the task), so a key that holds a third of all rows does not reach one reducer
as a third of the data.  Window partitioning compares null key parts as
equal, matching "blank key parts collide".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _ordered(cols: Sequence[Column | str], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_last())
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key in ascending ``order``; ``order`` must be a total order."""
    w = Window.partitionBy(*keys).orderBy(*_ordered(order, descending=False))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The last row of each key in ascending ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_ordered(order, descending=True))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
