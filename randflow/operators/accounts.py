"""What was charged and what was paid: billing coverage of usage, and account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import round_half_up

NEVER = "timestamp_ntz'9999-12-31 00:00:00'"


def billing_coverage(cdrs: DataFrame, subscribers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Usage per month of call and outcome: charged by an invoice, or the reason why not.

    Each number carries its billed periods, one entry a period with the latest
    issue time, so usage joins one row a number and is never multiplied.
    """
    issued = F.max(F.coalesce("generated_date", F.expr(NEVER))).alias("issued")
    owners = subscribers.where("msisdn is not null").select("msisdn", "subscriber_id").distinct()
    periods = (owners.join(invoices.select("subscriber_id", "billing_period_start", "billing_period_end", "generated_date"),
                           "subscriber_id", "left")
               .groupBy("msisdn", F.col("billing_period_start").cast("timestamp_ntz").alias("first"),
                        F.col("billing_period_end").cast("timestamp_ntz").alias("last")).agg(issued)
               .groupBy(F.col("msisdn").alias("subscriber_msisdn")).agg(F.collect_list(F.struct("first", "last", "issued")).alias("periods")))

    def any_period(condition: str):
        return F.expr(f"exists(periods, p -> coalesce({condition}, false))")

    covers = "call_start_time between p.first and p.last"
    kind, amount = F.col("call_type"), F.col("call_duration_sec")
    priced = F.coalesce((kind == "SMS") | (kind.isin("VOICE", "DATA") & amount.isNotNull()), F.lit(False))
    outcome = (F.when(~priced, "UNPRICED").when(F.col("periods").isNull(), "NO_SUBSCRIBER")
               .when(any_period(f"{covers} and not coalesce(created_at > p.issued, false)"), "BILLED")
               .when(any_period(covers), "LATE")
               .when(any_period("to_date(call_start_time) = to_date(p.last)"), "PERIOD_END").otherwise("NO_INVOICE"))

    def total(name: str, value):
        return F.coalesce(F.sum(F.when(kind == name, value)), F.lit(0)).cast("bigint")

    used = cdrs.select("subscriber_msisdn", "call_type", "call_start_time", "call_duration_sec", "created_at")
    return used.join(periods, "subscriber_msisdn", "left").groupBy(
        F.date_format("call_start_time", "yyyy-MM").alias("call_month"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("cdrs"), total("VOICE", amount).alias("voice_secs"),
        total("DATA", amount).alias("data_mb"), total("SMS", F.lit(1)).alias("sms_count"))


def account_statements(invoices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Invoices and accepted payments of each subscriber in time order, with the running balance.

    ``accepted`` holds the accepted payments with the subscriber of their
    invoice. Balances run within a month and start from the sum of the months
    before, so an account with very many lines is shared by many tasks.
    """
    charged = invoices.select("subscriber_id", F.lit("INVOICE").alias("line_type"), F.col("invoice_id").alias("source_id"),
                              F.col("generated_date").alias("line_time"), F.col("total_amount_due").alias("amount"))
    paid = accepted.select("subscriber_id", F.lit("PAYMENT").alias("line_type"), F.col("payment_seq").alias("source_id"),
                           F.col("payment_date").alias("line_time"),
                           (-round_half_up(F.col("payment_amount"), 2, "decimal(12,2)")).alias("amount"))
    lines = charged.unionByName(paid).withColumn("amount", F.col("amount").cast("decimal(12,2)")).withColumn(
        "_month", F.coalesce(F.trunc("line_time", "month"), F.lit("0001-01-01").cast("date")))
    earlier = Window.partitionBy("subscriber_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = lines.groupBy("subscriber_id", "_month").agg(F.sum("amount").alias("_sum")).select(
        F.col("subscriber_id").alias("_owner"), F.col("_month").alias("_of"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("subscriber_id", "_month").orderBy(
        F.col("line_time").asc_nulls_first(), "line_type", "source_id", "amount").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("_so_far", F.sum("amount").over(within)).join(
        months, F.col("subscriber_id").eqNullSafe(F.col("_owner")) & (F.col("_month") == F.col("_of"))).select(
        "subscriber_id", "line_type", "source_id", "line_time", "amount",
        (F.col("_before") + F.coalesce("_so_far", F.lit(0))).cast("decimal(22,2)").alias("running_balance"))
