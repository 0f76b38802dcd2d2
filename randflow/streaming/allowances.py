"""Alerts for used-up monthly allowances, kept right while usage streams in.

Each micro-batch adds its usage, summed per number, month, allowance and
second, to a folder of its own, and works out anew only the numbers and months
that it touched. Late usage of any age so moves an earlier alert to the right
time. A batch replayed after a failure rewrites the same folders, and saved
progress makes a restart resume after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from randflow.operators.billing import pricing_plan
from randflow.operators.keys import broadcast_checked

USAGE, ALERTS = "usage", "alerts"
CDR_SCHEMA = "subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, call_duration_sec decimal(5,0)"
KEY = ["subscriber_msisdn", "call_month", "allowance"]
USAGE_SCHEMA = ("subscriber_msisdn string, allowance string, call_start_time timestamp_ntz, amount long, "
                "batch long, call_month string")
ALERT_SCHEMA = ("subscriber_msisdn string, call_month string, allowance string, plan_id long, "
                "crossed_at timestamp_ntz, batch long")
# Column of the limit per allowance, and how many units of usage one unit of it allows.
LIMITS = {"VOICE": ("voice_limit_minutes", 60), "DATA": ("data_limit_mb", 1), "SMS": ("sms_limit", 1)}


def number_limits(plans: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What each number may use a month, by the plan that prices it; none where enrolments tie."""
    limits = F.array(*[F.struct(F.lit(kind).alias("allowance"), (F.col(column).cast("long") * units).alias("allowed"))
                       for kind, (column, units) in LIMITS.items()])
    per_plan = tariffs.select("plan_id", F.inline(limits)).where("allowed is not null")
    return pricing_plan(plans).join(broadcast_checked(per_plan), "plan_id").select(
        F.col("msisdn").alias("subscriber_msisdn"), "plan_id", "allowance", "allowed")


def counted_usage(cdrs: DataFrame) -> DataFrame:
    """Usage that counts towards an allowance, summed per start time."""
    amount = F.when(F.col("call_type") == "SMS", 1).otherwise(F.col("call_duration_sec"))
    return cdrs.where(F.col("call_type").isin(*LIMITS)).groupBy(
        "subscriber_msisdn", F.date_format("call_start_time", "yyyy-MM").alias("call_month"),
        F.col("call_type").alias("allowance"), "call_start_time").agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("amount"))


def crossings(usage: DataFrame, limits: DataFrame) -> DataFrame:
    """The first time at which a month's usage so far exceeds its limit, for those that exceed it.

    Numbers that stay within their limit drop out after one aggregation. The
    rest add up the days of a month and the start times of a day, so no sort
    holds more than one day of a number, at one row a second.
    """
    over = usage.groupBy(*KEY).agg(F.sum(F.greatest("amount", F.lit(0))).alias("most")).join(
        limits, ["subscriber_msisdn", "allowance"]).where("most > allowed").select(*KEY, "plan_id", "allowed")
    day = F.to_date("call_start_time").alias("day")
    times = usage.groupBy(*KEY, day, "call_start_time").agg(F.sum("amount").alias("amount")).join(over, KEY)
    days = usage.groupBy(*KEY, day).agg(F.sum("amount").alias("amount")).join(over.select(*KEY), KEY)
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*KEY, "day", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("amount").over(Window.partitionBy(*KEY, "day").orderBy("call_start_time"))
    return times.withColumn("so_far", so_far).join(days, [*KEY, "day"]).where("before + so_far > allowed").groupBy(
        *KEY, "plan_id").agg(F.min("call_start_time").alias("crossed_at"))


def start_alerts(cdrs: DataFrame, limits: DataFrame, folder: str, checkpoint: str):
    """Start the alerts over a stream of stored usage; stops when all present is read."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted_usage(batch).write.mode("overwrite").partitionBy("call_month").parquet(f"{folder}/{USAGE}/batch={batch_id}")
        seen = spark.read.schema(USAGE_SCHEMA).parquet(f"{folder}/{USAGE}").where(F.col("batch") <= batch_id)
        touched = seen.where(F.col("batch") == batch_id).select(*KEY).distinct()
        months = [r.call_month for r in touched.select("call_month").distinct().collect()]
        now = crossings(seen.where(F.col("call_month").isin(months)).join(touched, KEY, "left_semi"), limits)
        # A touched number without a crossing gets a row too: it takes back an earlier alert.
        touched.join(now, KEY, "left").write.mode("overwrite").parquet(f"{folder}/{ALERTS}/batch={batch_id}")

    return cdrs.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as the latest micro-batch that touched each of them left them."""
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/{ALERTS}")
    return alerts.groupBy(*KEY).agg(F.max_by(F.struct("plan_id", "crossed_at"), "batch").alias("last")).where(
        "last.crossed_at is not null").select(*KEY, "last.*")
