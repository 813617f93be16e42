"""Operators: keyed first/last, gap-free ids, checked broadcast joins, checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnstile.operators import DataCheckError, assign_ids, fail_on_rows, first_per_key, join_small, last_per_key


def test_assign_ids_gap_free_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k")).repartition(13)
    out = assign_ids(df, ["k"], start=100).orderBy("k").collect()
    assert [r["id"] for r in out] == list(range(101, 5101))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_assign_ids_empty(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert assign_ids(df, ["k"]).count() == 0


def test_first_and_last_per_key_with_null_keys(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), (None, 3, "p"), (None, 4, "q"), ("b", 5, "z")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {(r["k"], r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect()}
    last = {(r["k"], r["v"]) for r in last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {("a", "x"), (None, "p"), ("b", "z")}
    assert last == {("a", "y"), (None, "q"), ("b", "z")}


def test_join_small_broadcasts_only_under_bound(spark):
    big = spark.range(100).withColumn("k", F.col("id") % 3)
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    plan = join_small(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    plan = join_small(big, small, "k", max_rows=1)._jdf.queryExecution().executedPlan().toString()
    assert "ResolvedHint" not in plan and "strategy=broadcast" not in plan
    assert join_small(big, small, "k").count() == 67


def test_fail_on_rows(spark):
    fail_on_rows(spark.range(0), "nothing")
    with pytest.raises(DataCheckError):
        fail_on_rows(spark.range(3), "three bad rows")
