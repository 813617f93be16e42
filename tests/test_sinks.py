"""Micro-batches are stored once, also after a stopped write."""

from __future__ import annotations

import os

from turnstile.streaming.sinks import read_batches, read_latest, write_batch


def test_stopped_batch_is_written_again(spark, tmp_path):
    out = str(tmp_path / "rows")
    # What a stopped write leaves: some part files, or only its working folder.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch_id=0/attempt=stopped")
    os.makedirs(f"{out}/batch_id=1/attempt=begun/_temporary/0")
    for _ in range(2):
        for batch in (0, 1):
            write_batch(spark.range(10), out, batch)
    counts = read_batches(spark, out, "id long").groupBy("batch_id").count().collect()
    assert {tuple(row) for row in counts} == {(0, 10), (1, 10)}


def test_nothing_written_reads_as_empty(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "id long").count() == 0


def test_a_single_batch_is_read_without_looking_for_later_values(spark, tmp_path):
    out, schema = str(tmp_path / "totals"), "k long, total long"
    write_batch(spark.createDataFrame([(1, 5), (None, 6)], schema), out, 0)
    first = read_latest(spark, out, schema, ["k"])
    assert {tuple(row) for row in first.collect()} == {(1, 5), (None, 6)}
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    write_batch(spark.createDataFrame([(1, 7)], schema), out, 1)
    assert {tuple(row) for row in read_latest(spark, out, schema, ["k"]).collect()} == {(1, 7), (None, 6)}
