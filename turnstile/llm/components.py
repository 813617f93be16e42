"""Connected components of large graphs, by alternating star operations.

The large star links every node's larger neighbours to the smallest node it
sees, the small star every node itself and its smaller neighbours to the
smallest of them.  Components shrink to stars around their smallest node
after few rounds, long chains included.  The links of one node are dealt over
``SPREAD`` keys for each aggregate and join, so the many links that meet at
the smallest node of a large component are not gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import stage

# Tasks over which the links of one node are spread.
SPREAD = 64


def with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``key`` as ``name``; rows without a key are left out."""
    dealt = rows.withColumn("dealt", F.pmod(F.xxhash64(value), F.lit(SPREAD)))
    parts = dealt.groupBy(key, "dealt").agg(F.min(value).alias(name))
    least = parts.groupBy(key).agg(F.min(name).alias(name), F.collect_list("dealt").alias("all"))
    return dealt.join(least.select(key, name, F.explode("all").alias("dealt")), [key, "dealt"]).drop("dealt")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    found = with_least(both, "u", "v", "low").withColumn("low", F.least("u", "low")).where("v > u")
    return found.select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    found = with_least(edges, "u", "v", "low")
    return found.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u > v").distinct()


def component_of(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node that is not its own root.

    ``edges`` holds ``a`` and ``b``, both of type long.  Edges to the same
    node, repeated ones and those with a null end are ignored.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current, before = stage(ends.distinct(), "links"), None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == before or mark[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = mark
        current = stage(_small_star(_large_star(current)), "links")
