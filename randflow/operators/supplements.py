"""Supplementary charges: usage that arrived after its invoice was issued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.operators.billing import billing_inputs, rate

USAGE_TOTALS = ("voice_secs", "data_mb", "sms_count")


def late_charges(cdrs: DataFrame, subscribers: DataFrame, invoices: DataFrame, charged: DataFrame | None = None) -> DataFrame:
    """Per invoice with late usage: what it had charged for, and what came since.

    Usage is on time for every invoice that covers it and was issued after it
    arrived. Usage that is on time for none is late for the covering invoice
    with the lowest id. ``charged`` (invoice_id, charged_until) names invoices
    whose usage was charged up to a later time by an earlier supplement.

    Each number carries its invoices, so usage joins one row a number.
    """
    issued = F.col("generated_date")
    if charged is not None:
        until = charged.groupBy("invoice_id").agg(F.max("charged_until").alias("_until"))
        invoices, issued = invoices.join(until, "invoice_id", "left"), F.greatest("generated_date", "_until")
    owners = subscribers.where("msisdn is not null").select("msisdn", "subscriber_id")
    held = owners.join(invoices, "subscriber_id").groupBy(F.col("msisdn").alias("subscriber_msisdn")).agg(
        F.array_sort(F.collect_list(F.struct(
            "invoice_id", "subscriber_id", F.col("billing_period_start").cast("timestamp_ntz").alias("first"),
            F.col("billing_period_end").cast("timestamp_ntz").alias("last"), issued.alias("issued")))).alias("invoices"))
    priced = "call_type = 'SMS' or (call_type in ('VOICE', 'DATA') and call_duration_sec is not null)"
    used = cdrs.where(priced).select("subscriber_msisdn", "call_type", "call_start_time", "call_duration_sec", "created_at").join(
        held, "subscriber_msisdn").withColumn("covering", F.expr("filter(invoices, i -> call_start_time between i.first and i.last)"))
    on_time = F.expr("filter(covering, i -> not coalesce(created_at > i.issued, false))")
    shares = used.withColumn("on_time", on_time).withColumn("late", F.size("on_time") == 0).select(
        "*", F.explode(F.when(F.col("late"), F.slice("covering", 1, 1)).otherwise(F.col("on_time"))).alias("invoice"))

    def totals(prefix: str, chosen) -> list:
        kind, amount = F.col("call_type"), F.col("call_duration_sec")
        return [F.coalesce(F.sum(F.when(chosen & (kind == name), value)), F.lit(0)).cast("bigint").alias(prefix + column)
                for column, name, value in zip(USAGE_TOTALS, ("VOICE", "DATA", "SMS"), (amount, amount, F.lit(1)), strict=True)]

    return shares.groupBy("invoice.invoice_id", "invoice.subscriber_id").agg(
        F.count_if("late").alias("late_cdrs"), F.max(F.when(F.col("late"), F.col("created_at"))).alias("charged_until"),
        *totals("before_", ~F.col("late")), *totals("", F.lit(True))).where("late_cdrs > 0")


def supplements(charges: DataFrame, subscribers: DataFrame, plans: DataFrame, tariffs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Priced supplements, and the late usage that cannot be priced with its ``reason``.

    Both totals are priced as a whole, so minutes round up once and invoice and
    supplement together equal a full rating.
    """
    inputs = billing_inputs(subscribers, plans, tariffs).join(charges.drop(*USAGE_TOTALS, *[f"before_{c}" for c in USAGE_TOTALS]),
                                                              "subscriber_id")
    # ``rate`` prices totals per number; here each invoice has its own.
    own = inputs.withColumnsRenamed({"msisdn": "_msisdn"}).withColumn("msisdn", F.col("invoice_id"))

    def amount(prefix: str) -> DataFrame:
        totals = charges.select(F.col("invoice_id").alias("msisdn"), *[F.col(prefix + c).alias(c) for c in USAGE_TOTALS])
        return rate(own, totals)

    full = amount("").select("invoice_id", "subscriber_id", "late_cdrs", "charged_until", F.col("amount").alias("full_amount"))
    before = amount("before_").select("invoice_id", F.col("amount").alias("on_time_amount"))
    return (full.join(before, "invoice_id").withColumn(
        "supplement", (F.col("full_amount") - F.col("on_time_amount")).cast("decimal(12,2)")),
        inputs.where("reason is not null").select("invoice_id", "subscriber_id", "msisdn", "late_cdrs", "reason"))
