"""Reports and usage analytics over the core tables.

Every report is one or two grouped aggregations with map-side partial
results; approximate measures use mergeable sketches (HyperLogLog++ and
quantile summaries), so a heavy number or destination costs no more than its
share of the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import date_lit

DUPLICATE_COLUMNS = ["subscriber_msisdn", "call_type", "call_start_time", "call_end_time",
                     "call_duration_sec", "destination_number", "call_cost", "call_direction"]
AGEING_BUCKETS = [("not_due", None, 0), ("1_30", 1, 30), ("31_60", 31, 60), ("61_90", 61, 90),
                  ("over_90", 91, None)]


def duplicate_cdrs(cdrs: DataFrame) -> DataFrame:
    """Groups of CDRs equal in the eight usage columns (NULL equal to NULL), two or more rows."""
    return cdrs.groupBy(*DUPLICATE_COLUMNS).agg(
        F.min("cdr_id").alias("min_cdr_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2).select(
        "min_cdr_id", *[F.col(c).cast("int").alias(c) if c == "call_duration_sec" else F.col(c)
                        for c in DUPLICATE_COLUMNS], "copies")


def approx_distinct_destinations(cdrs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL destinations per number (HyperLogLog++)."""
    return cdrs.groupBy("subscriber_msisdn").agg(
        F.approx_count_distinct("destination_number", rsd).cast("bigint").alias("distinct_destinations"))


def duration_quantiles(cdrs: DataFrame, types=("VOICE", "DATA"), accuracy: int = 10_000) -> DataFrame:
    """Exact row count and p50, p90, p99 estimates of duration per usage type."""
    rows = cdrs.where(F.col("call_type").isin(*types) & F.col("call_duration_sec").isNotNull())
    q = F.percentile_approx(F.col("call_duration_sec").cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("call_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "call_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def top_destinations(cdrs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` destinations with the most outbound VOICE and SMS rows, with distinct callers."""
    rows = cdrs.where((F.col("call_direction") == "OUTBOUND") & F.col("call_type").isin("VOICE", "SMS")
                      & F.col("destination_number").isNotNull())
    counts = rows.groupBy("destination_number").agg(
        F.count(F.lit(1)).alias("contacts"), F.countDistinct("subscriber_msisdn").alias("callers"))
    top = counts.orderBy(F.col("contacts").desc(), F.col("destination_number").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("contacts").desc(), F.col("destination_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "destination_number", "contacts", "callers")


def monthly_usage(cdrs: DataFrame) -> DataFrame:
    """Usage totals per (number, calendar month of start): rows of any type create the group."""
    kind, secs = F.col("call_type"), F.col("call_duration_sec")
    return cdrs.groupBy("subscriber_msisdn", F.date_format("call_start_time", "yyyy-MM").alias("call_month")).agg(
        F.coalesce(F.sum(F.when(kind == "VOICE", secs)), F.lit(0)).cast("bigint").alias("voice_secs"),
        F.coalesce(F.sum(F.when(kind == "DATA", secs)), F.lit(0)).cast("bigint").alias("data_mb"),
        F.count_if(kind == "SMS").cast("bigint").alias("sms_count"))


def usage_trends(cdrs: DataFrame) -> DataFrame:
    """Monthly usage per number with the previous calendar month's totals.

    The previous month is joined by key (no window over a number's history):
    0 when that month has no rows, NULL for the first month of the data.
    """
    monthly = monthly_usage(cdrs)
    # From one column of the scan, not from all usage added up once more.
    first_month = cdrs.agg(F.date_format(F.min("call_start_time"), "yyyy-MM")).first()[0]
    prev = monthly.select(
        "subscriber_msisdn",
        F.date_format(F.add_months(F.to_date(F.concat(F.col("call_month"), F.lit("-01"))), 1), "yyyy-MM").alias("call_month"),
        *[F.col(c).alias(f"prev_{c}") for c in ("voice_secs", "data_mb", "sms_count")])
    joined = monthly.join(prev, ["subscriber_msisdn", "call_month"], "left")
    is_first = F.col("call_month") == F.lit(first_month)
    return joined.select(
        "subscriber_msisdn", "call_month", "voice_secs", "data_mb", "sms_count",
        *[F.when(is_first, F.lit(None).cast("bigint")).otherwise(F.coalesce(F.col(f"prev_{c}"), F.lit(0)))
          .alias(f"prev_{c}") for c in ("voice_secs", "data_mb", "sms_count")])


def invoice_summary(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("billing_period_start", "status").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total_amount_due").cast("decimal(22,2)").alias("amount_due"),
        F.count_if(F.col("total_amount_due") == 0).alias("zero_invoices"))


def overdue_invoices(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """UNPAID or PARTIALLY_PAID invoices with a balance whose due date has passed."""
    return invoices.where(F.col("status").isin("UNPAID", "PARTIALLY_PAID") & (F.col("total_amount_due") > 0)
                          & (F.col("due_date") < date_lit(as_of))).withColumn(
        "days_overdue", F.datediff(date_lit(as_of), F.col("due_date")).cast("int"))


def debt_ageing(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Outstanding balances by days past due; all five buckets always present."""
    outstanding = invoices.where(~F.col("status").eqNullSafe("PAID") & (F.col("total_amount_due") > 0))
    days = F.datediff(date_lit(as_of), F.col("due_date"))
    bucket = None
    for name, low, high in AGEING_BUCKETS:
        cond = (days <= high) if low is None else (days >= low) if high is None else days.between(low, high)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    sums = outstanding.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount_due").alias("amount"))
    names = invoices.sparkSession.createDataFrame([(b[0], i) for i, b in enumerate(AGEING_BUCKETS)],
                                                  "bucket string, _order int")
    return names.join(sums, "bucket", "left").orderBy("_order").select(
        "bucket", F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"))


def covering_invoices(cdrs: DataFrame, invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Pairs of CDR and invoice of its number whose period covers the call start.

    Covered: start between billing_period_start 00:00:00 and
    billing_period_end 00:00:00 inclusive. A range join made exact and
    shuffle-friendly: each invoice is expanded to the months its period
    touches, both sides are joined on (number, month), then the exact bounds
    are applied, so no CDR is paired with invoices of other months.
    """
    inv = invoices.join(subscribers.select("subscriber_id", F.col("msisdn").alias("subscriber_msisdn")),
                        "subscriber_id").select(
        "invoice_id", "subscriber_msisdn", "billing_period_start", "billing_period_end", "generated_date",
        F.explode(F.sequence(F.trunc("billing_period_start", "MM"), F.trunc("billing_period_end", "MM"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    calls = cdrs.withColumn("_month", F.trunc(F.to_date("call_start_time"), "MM"))
    start = F.col("billing_period_start").cast("timestamp_ntz")
    end = F.col("billing_period_end").cast("timestamp_ntz")
    return calls.join(inv, ["subscriber_msisdn", "_month"]).where(
        F.col("call_start_time").between(start, end)).drop("_month")


def late_usage(cdrs: DataFrame, invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Stored usage that arrived after the invoice covering it was generated."""
    pairs = covering_invoices(cdrs, invoices, subscribers)
    return pairs.where(F.col("created_at") > F.col("generated_date")).select(
        "cdr_id", "invoice_id", "call_start_time", "created_at",
        F.timestamp_diff("HOUR", F.col("generated_date"), F.col("created_at")).cast("bigint").alias("lateness_hours"))
