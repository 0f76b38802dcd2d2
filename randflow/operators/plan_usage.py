"""Usage attributed to the plan in force on its day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import date_lit


def ruling_periods(plans: DataFrame) -> DataFrame:
    """Enrolments cut so that those of one number and start date never overlap.

    Of enrolments that start together, the one that ends first has precedence,
    so each rules from the day after the previous one's end. Those with the
    same dates become one, without a plan if they name different ones. A day
    then has at most one row per start date, however many enrolments repeat.
    """
    # An open end ranks after every date that can be stored.
    start, end = F.col("plan_start_date"), F.coalesce("plan_end_date", F.date_add(date_lit(dt.date.max), 1))
    periods = plans.groupBy("subscriber_msisdn", start.alias("starts"), end.alias("until")).agg(
        F.when(F.min("plan_id") == F.max("plan_id"), F.min("plan_id")).alias("plan_id"))
    before = F.lag("until").over(Window.partitionBy("subscriber_msisdn", "starts").orderBy("until"))
    return periods.select("*", F.greatest("starts", F.date_add(before, 1)).alias("since")).where("since <= until")


def usage_by_plan(cdrs: DataFrame, plans: DataFrame) -> DataFrame:
    """Numbers and usage per month and plan in force; ``plan_id`` is NULL where none or no single one was.

    The latest start decides between plans in force on a day. Usage is
    totalled per number and day before it meets the enrolments.
    """
    kind, amount = F.col("call_type"), F.col("call_duration_sec")
    daily = cdrs.groupBy(F.col("subscriber_msisdn").alias("msisdn"), F.to_date("call_start_time").alias("day")).agg(
        F.count("*").alias("cdrs"),
        F.coalesce(F.sum(F.when(kind == "VOICE", amount)), F.lit(0)).cast("bigint").alias("voice_secs"),
        F.coalesce(F.sum(F.when(kind == "DATA", amount)), F.lit(0)).cast("bigint").alias("data_mb"),
        F.count_if(kind == "SMS").alias("sms_count"))
    ruling = ruling_periods(plans)
    same = (F.col("msisdn") == F.col("subscriber_msisdn")) & F.col("day").between(F.col("since"), F.col("until"))
    in_force = daily.select("msisdn", "day").join(ruling, same).groupBy("msisdn", "day").agg(
        F.max_by("plan_id", "starts").alias("plan_id"))
    sums = ["cdrs", "voice_secs", "data_mb", "sms_count"]
    monthly = daily.join(in_force, ["msisdn", "day"], "left").groupBy(
        F.date_format("day", "yyyy-MM").alias("call_month"), "plan_id", "msisdn").agg(*[F.sum(c).alias(c) for c in sums])
    return monthly.groupBy("call_month", "plan_id").agg(F.count("*").alias("numbers"), *[F.sum(c).alias(c) for c in sums])
