"""Stream reports: restarts, repeated log rows and usage that came before."""

from __future__ import annotations

import datetime as dt

from randflow.streaming import reports as rp


def test_lag_survives_restart_order_and_repeats(spark, tmp_path):
    # A made-up progress log: one file committed late, one still waiting, one never seen to arrive.
    at = dt.datetime(2025, 6, 30, 8)
    first = [(1, "a.csv", "COMMITTED", at + dt.timedelta(seconds=90.5), 7), (2, "a.csv", "FAILED", at, 5),
             (3, "b.csv", "ARRIVED", at + dt.timedelta(seconds=30), None)]
    second = [(4, "a.csv", "ARRIVED", at, None), (5, "a.csv", "FAILED", at, 5), (6, "a.csv", "FAILED", at, 6),
              (7, "c.csv", "COMMITTED", at + dt.timedelta(seconds=100), 8)]
    log, parts = str(tmp_path / "log"), str(tmp_path / "parts")
    for rows in (first, second, []):
        if rows:
            spark.createDataFrame(rows, rp.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        rp.start_reduced(spark.readStream.schema(rp.LOG_SCHEMA).parquet(log), rp.reduce_log, parts,
                         str(tmp_path / "checkpoint")).awaitTermination()
    got = {r.file_name: (r.failed_batches, r.lag_seconds) for r in rp.file_lag(
        spark.read.schema(rp.LOG_PARTS).parquet(parts)).collect()}
    assert got == {"a.csv": (2, 90), "b.csv": (0, 70)}


def test_usage_counts_as_repeated_from_the_second_file_on(spark):
    # Made-up usage: x twice in file 1 and once in file 2; y stored before; z (no end time) new.
    at = dt.datetime(2025, 6, 30, 8)
    parts = spark.createDataFrame(
        [("x", "SMS", at, at, "1.csv", 2), ("x", "SMS", at, at, "2.csv", 1), ("y", "SMS", at, at, "1.csv", 3),
         ("z", "SMS", at, None, "2.csv", 1)], rp.USAGE_PARTS)
    stored = spark.createDataFrame([("y", "SMS", at, at)], rp.USAGE_PARTS.split(", source")[0])
    got = {r.source_file_name: (r.usage_lines, r.repeated_lines) for r in rp.repeated_usage(parts, stored).collect()}
    assert got == {"1.csv": (5, 3), "2.csv": (2, 1)}
