"""Stream report jobs over a store folder: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from randflow.schemas import CDR_FEED
from randflow.session import new_work_dir, require_new_folder
from randflow.sources.tables import TableSet
from randflow.streaming import allowances as al
from randflow.streaming import reports as rp


def cdr_stream_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind the CDR stream runs, per file, from its progress log."""
    work = new_work_dir(spark, "stream-lag")
    require_new_folder(spark, f"{work}/parts")
    log = TableSet(spark, tables_dir).stream("cdr_stream_log", rp.LOG_SCHEMA)
    rp.start_reduced(log, rp.reduce_log, f"{work}/parts", f"{work}/checkpoint").awaitTermination()
    return rp.file_lag(spark.read.schema(rp.LOG_PARTS).parquet(f"{work}/parts"))


def streaming_duplicate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CDR feed file, the usage that was stored or had arrived in earlier files."""
    tables, work = TableSet(spark, tables_dir), new_work_dir(spark, "stream-usage")
    require_new_folder(spark, f"{work}/parts")
    columns = ", ".join(f"{name} string" for name in CDR_FEED.names)
    feed = tables.stream("cdr_feed", f"{columns}, line_no long")
    rp.start_reduced(feed, rp.reduce_usage, f"{work}/parts", f"{work}/checkpoint").awaitTermination()
    return rp.repeated_usage(spark.read.schema(rp.USAGE_PARTS).parquet(f"{work}/parts"), tables.call_detail_record)


def allowance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each number used up a monthly allowance of its plan, kept up to date as usage streams in."""
    tables, work = TableSet(spark, tables_dir), new_work_dir(spark, "allowances")
    al.number_limits(tables.subscriber_plan, tables.tariff_plan).write.parquet(f"{work}/limits")
    for part in (al.USAGE, al.ALERTS):
        require_new_folder(spark, f"{work}/{part}")
    usage = tables.stream("call_detail_record", al.CDR_SCHEMA)
    al.start_alerts(usage, spark.read.parquet(f"{work}/limits"), work, f"{work}/checkpoint").awaitTermination()
    return al.current_alerts(spark, work)
