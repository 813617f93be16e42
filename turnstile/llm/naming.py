"""Ids for documents that came without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids given here have bit 62 set, which puts them above those that a table counts up itself.
GIVEN, HASHED = 1 << 62, (1 << 62) - 1


def named_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id``, ``text`` and ``row`` (all columns as they were).

    A row without id gets one worked out from its text, so equal texts without
    id count as one document, and any task that is repeated finds the same id.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit(HASHED)).bitwiseOR(F.lit(GIVEN))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))
