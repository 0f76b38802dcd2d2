"""Rating usage into invoices.

One plan for all subscribers replaces the per-subscriber loop: usage is
totalled with one conditional aggregation (partial sums before the shuffle, so
a number with a tenth of all usage costs no more than its share), the pricing
plan is a top-1-per-number window, tariffs are broadcast after a size check,
and amounts are exact decimals rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import date_lit, ts_lit
from randflow.operators.keys import broadcast_checked

RATE_COLUMNS = ("call_rate_per_minute", "sms_rate_per_message", "data_rate_per_mb")

# Reasons a subscriber cannot be billed, in the order they are tested.
NO_PLAN, TIED_PLANS, NO_TARIFF, NULL_RATE = "NO_PLAN", "TIED_PLANS", "NO_TARIFF", "NULL_RATE"
NOT_FOUND_CODE = -20003


def usage_window(period_start: dt.date, period_end: dt.date,
                 whole_last_day: bool = False) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive bounds of call_start_time billed for a period.

    By default the period stops at 00:00:00 of its last day, so the rest of
    that day is never billed; ``whole_last_day`` bills it to the last microsecond.
    """
    first = dt.datetime.combine(period_start, dt.time())
    last = dt.datetime.combine(period_end, dt.time())
    if whole_last_day:
        last = last + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
    return first, last


def usage_totals(cdrs: DataFrame) -> DataFrame:
    """Per number: VOICE seconds, DATA duration (billed as MB) and SMS count.

    Types compare exactly; NULL durations add nothing; other types count nowhere.
    """
    kind, secs = F.col("call_type"), F.col("call_duration_sec")
    return cdrs.groupBy(F.col("subscriber_msisdn").alias("msisdn")).agg(
        F.coalesce(F.sum(F.when(kind == "VOICE", secs)), F.lit(0)).cast("bigint").alias("voice_secs"),
        F.coalesce(F.sum(F.when(kind == "DATA", secs)), F.lit(0)).cast("bigint").alias("data_mb"),
        F.count_if(kind == "SMS").cast("bigint").alias("sms_count"),
    )


def aggregate_usage(subscribers: DataFrame, period_cdrs: DataFrame) -> DataFrame:
    """Usage of the period per stored subscriber, zero when there is none."""
    totals = usage_totals(period_cdrs)
    return subscribers.select("msisdn").join(totals, "msisdn", "left").select(
        "msisdn", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("voice_secs", "data_mb", "sms_count")])


def latest_plan(plans: DataFrame) -> DataFrame:
    """Each number's first-ranked enrolments: latest start, then earliest end.

    A NULL end ranks after any date. Ties all survive and are flagged ``tied``.
    The rank filter becomes a window group limit, which drops losing rows
    before the shuffle.
    """
    order = Window.partitionBy("subscriber_msisdn").orderBy(
        F.col("plan_start_date").desc(), F.col("plan_end_date").asc_nulls_last())
    first = plans.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") == 1).drop("_rank")
    per_number = Window.partitionBy("subscriber_msisdn")
    return first.withColumn("tied", F.count(F.lit(1)).over(per_number) > 1)


def pricing_plan(plans: DataFrame) -> DataFrame:
    """One row per enrolled number: its pricing plan_id (NULL when tied) and ``tied``."""
    ranked = latest_plan(plans)
    pick = Window.partitionBy("subscriber_msisdn").orderBy("subscriber_plan_id")
    return ranked.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") == 1).select(
        F.col("subscriber_msisdn").alias("msisdn"),
        F.when(~F.col("tied"), F.col("plan_id")).alias("plan_id"),
        "tied",
    )


def billing_inputs(subscribers: DataFrame, plans: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Subscribers with pricing plan, its three rates and why they cannot be billed.

    ``reason`` is NULL for billable subscribers, else the first of NO_PLAN,
    TIED_PLANS, NO_TARIFF and NULL_RATE.
    """
    rates = broadcast_checked(tariffs.select("plan_id", *RATE_COLUMNS, F.lit(True).alias("_tariff")))
    joined = (subscribers.select("subscriber_id", "msisdn", "status")
              .join(pricing_plan(plans), "msisdn", "left")
              .join(rates, "plan_id", "left"))
    any_null_rate = F.lit(False)
    for c in RATE_COLUMNS:
        any_null_rate = any_null_rate | F.col(c).isNull()
    reason = (F.when(F.col("tied").isNull(), NO_PLAN)
               .when(F.col("tied"), TIED_PLANS)
               .when(F.col("_tariff").isNull(), NO_TARIFF)
               .when(any_null_rate, NULL_RATE))
    return joined.select(
        "msisdn", "subscriber_id", "status", "plan_id",
        *[F.when(F.col("_tariff").isNotNull(), F.col(c)).alias(c) for c in RATE_COLUMNS],
        reason.alias("reason"),
    )


def rate(inputs: DataFrame, totals: DataFrame) -> DataFrame:
    """Price billable subscribers' usage.

    amount = round(ceil(voice_secs / 60) * call rate + data_mb * data rate
    + sms_count * sms rate, 2), half up, in exact decimals. Minutes round up
    once on the period total.
    """
    billable = inputs.where(F.col("reason").isNull())
    usage = billable.join(totals, "msisdn", "left").select(
        *billable.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("voice_secs", "data_mb", "sms_count")])
    minutes = F.ceil(F.col("voice_secs").cast("decimal(20,0)") / F.lit(60).cast("decimal(2,0)"))
    charge = (minutes.cast("decimal(20,0)") * F.col("call_rate_per_minute")
              + F.col("data_mb").cast("decimal(20,0)") * F.col("data_rate_per_mb")
              + F.col("sms_count").cast("decimal(20,0)") * F.col("sms_rate_per_message"))
    return usage.withColumn("voice_minutes", minutes.cast("bigint")).withColumn(
        "amount", F.round(charge, 2).cast("decimal(12,2)"))


def invoices_for(rated: DataFrame, period_start: dt.date, period_end: dt.date,
                 generated: dt.datetime, created_by: str) -> DataFrame:
    """Invoice rows (without ids) for rated subscribers: UNPAID, due 14 days after the end."""
    return rated.select(
        "subscriber_id",
        date_lit(period_start).alias("billing_period_start"),
        date_lit(period_end).alias("billing_period_end"),
        F.col("amount").alias("total_amount_due"),
        ts_lit(generated).alias("generated_date"),
        F.date_add(date_lit(period_end), 14).alias("due_date"),
        F.lit("UNPAID").alias("status"),
        ts_lit(generated).alias("created_at"),
        F.lit(created_by).alias("created_by"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("string").alias("updated_by"),
    )


def exceptions(inputs: DataFrame) -> DataFrame:
    """Subscribers that cannot be billed, with reason, code and message."""
    code = F.when(F.col("reason").isin(NO_PLAN, NO_TARIFF), F.lit(NOT_FOUND_CODE)).cast("int")
    message = (F.when(code.isNotNull(), F.concat(F.lit("Subscriber or plan not found for MSISDN: "),
                                                 F.col("msisdn")))
               .when(F.col("reason") == TIED_PLANS,
                     F.concat(F.lit("Several latest plans for MSISDN: "), F.col("msisdn")))
               .otherwise(F.concat(F.lit("Plan has no rate for a usage type for MSISDN: "),
                                   F.col("msisdn"))))
    return inputs.where(F.col("reason").isNotNull()).select(
        "msisdn", "subscriber_id", "reason", code.alias("error_code"), message.alias("error_message"))
