"""Reports over streams whose rows may arrive in any order, twice, or after a restart.

Each micro-batch is reduced to a few rows and written to a folder of its own,
``<parts>/batch=<n>``. A batch replayed after a failure rewrites the same rows,
and saved progress makes a restart resume after the last one. The report
combines the parts with functions that ignore their order, so no batch ever
reads what earlier ones stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.schemas import CDR_FEED
from randflow.sources.feeds import scan_feed

LOG_SCHEMA = "log_id long, file_name string, event string, event_time timestamp_ntz, batch_id long"
LOG_PARTS = "file_name string, event string, batch_id long, first_time timestamp_ntz, last_time timestamp_ntz"
USAGE_KEY = ["subscriber_msisdn", "call_type", "call_start_time", "call_end_time"]
USAGE_PARTS = ("subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, "
               "call_end_time timestamp_ntz, source_file_name string, lines long")


def start_reduced(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], parts: str, checkpoint: str):
    """Start a stream that stores each micro-batch of ``rows`` reduced, and stops when all present is read."""
    def store(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")

    return (rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def reduce_log(events: DataFrame) -> DataFrame:
    """First and last time of each kind of event per file and batch."""
    return events.groupBy("file_name", "event", "batch_id").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def file_lag(parts: DataFrame) -> DataFrame:
    """Per arrived file its way from arrival to commit; ``parts`` are rows of :func:`reduce_log`.

    A file not committed has waited until the latest event of the whole log. A
    commit stamped before the arrival counts as no wait.
    """
    latest = parts.agg(F.max("last_time")).first()[0]

    def first(event: str):
        return F.min(F.when(F.col("event") == event, F.col("first_time")))

    files = parts.groupBy("file_name").agg(
        first("ARRIVED").alias("arrived_at"), first("COMMITTED").alias("committed_at"),
        F.countDistinct(F.when(F.col("event") == "FAILED", F.col("batch_id"))).alias("failed_batches"))
    # A Python time passed as it is would shift by the zone of the machine that plans the job.
    until = F.coalesce("committed_at", ts_lit(latest)) if latest else F.col("committed_at")
    return files.where("arrived_at is not null").withColumn("_until", until).select(
        "file_name", "arrived_at", "committed_at", "failed_batches",
        F.greatest(F.expr("timestampdiff(SECOND, arrived_at, _until)"), F.lit(0)).cast("bigint").alias("lag_seconds"))


def reduce_usage(raw: DataFrame) -> DataFrame:
    """Well-formed lines of raw CDR feed rows, counted per usage and file."""
    return scan_feed(raw, CDR_FEED).rows.groupBy(*USAGE_KEY, "source_file_name").agg(F.count(F.lit(1)).alias("lines"))


def repeated_usage(parts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file its lines, and those whose usage was stored or in a file of an earlier name.

    ``parts`` are rows of :func:`reduce_usage`. NULL equals NULL. Usage is
    counted before it is compared, so one usage sent many times costs a row a file.
    """
    streamed = parts.groupBy(*USAGE_KEY, "source_file_name").agg(F.sum("lines").alias("lines"))
    before = stored.select(*USAGE_KEY).distinct().select(
        *USAGE_KEY, F.lit(None).cast("string").alias("source_file_name"), F.lit(0).cast("bigint").alias("lines"))
    same = Window.partitionBy(*USAGE_KEY)
    marked = streamed.withColumn("_stored", F.lit(False)).unionByName(before.withColumn("_stored", F.lit(True))).select(
        "*", (F.max("_stored").over(same) | (F.min("source_file_name").over(same) < F.col("source_file_name"))).alias("_again"))
    return marked.where(~F.col("_stored")).groupBy("source_file_name").agg(
        F.sum("lines").alias("usage_lines"),
        F.sum(F.when(F.col("_again"), F.col("lines")).otherwise(F.lit(0))).alias("repeated_lines"))
