"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension rows are a handful of short columns; a million of them stays well
# under the default broadcast memory budget.
MAX_BROADCAST_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    ``small`` is persisted and counted first; above the bound the join is left
    to the planner (sort-merge or shuffle-hash, with AQE skew splitting).
    """
    n = checked_rows(small)
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def checked_rows(small: DataFrame) -> int:
    """Row count of ``small``, persisted and counted once per DataFrame object."""
    known = getattr(small, "_checked_rows", None)
    if known is not None:
        return known
    if not small.storageLevel.useMemory and not small.storageLevel.useDisk:
        small.persist(StorageLevel.MEMORY_AND_DISK)
    n = small.count()
    small._checked_rows = n
    return n
