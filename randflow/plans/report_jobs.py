"""Report, analytics and lifecycle jobs over a store folder: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.operators import accounts
from randflow.operators import lifecycle as lc
from randflow.operators import plan_usage as pu
from randflow.operators import reports as rp
from randflow.operators.history import history_rows, store_history
from randflow.operators.keys import assign_ids
from randflow.operators.quality import missing_parents
from randflow.schemas import CDR_COLUMNS, INVOICE_COLUMNS, NOTIFICATION_COLUMNS
from randflow.session import new_work_dir
from randflow.settings import RunSettings
from randflow.sources.storage import append_cdrs_by_month, month_partition_stats, rewrite_months
from randflow.sources.tables import TableSet

SETTINGS = RunSettings()


def duplicate_cdrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage stored more than once under different ids."""
    return rp.duplicate_cdrs(TableSet(spark, tables_dir).call_detail_record)


def approx_distinct_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different destinations each number contacted."""
    return rp.approx_distinct_destinations(TableSet(spark, tables_dir).call_detail_record)


def call_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail duration estimates per usage type."""
    return rp.duration_quantiles(TableSet(spark, tables_dir).call_detail_record)


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 destinations receiving the most outbound calls and messages."""
    return rp.top_destinations(TableSet(spark, tables_dir).call_detail_record)


def usage_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage per number and the change from the previous month."""
    return rp.usage_trends(TableSet(spark, tables_dir).call_detail_record)


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per billing period and status: count, amount due, zero-amount count."""
    return rp.invoice_summary(TableSet(spark, tables_dir).invoice)


def debt_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding balances aged into days-past-due buckets."""
    return rp.debt_ageing(TableSet(spark, tables_dir).invoice, SETTINGS.as_of)


def billing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored usage by month: charged by an invoice, or the reason why none charged it."""
    tables = TableSet(spark, tables_dir)
    return accounts.billing_coverage(tables.call_detail_record, tables.subscriber, tables.invoice)


def late_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored usage that arrived after the invoice covering it was issued."""
    tables = TableSet(spark, tables_dir)
    return rp.late_usage(tables.call_detail_record, tables.invoice, tables.subscriber)


def mark_overdue_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark overdue invoices OVERDUE; write the snapshot and history; list them."""
    tables = TableSet(spark, tables_dir)
    out_dir = new_work_dir(spark, "overdue")
    overdue = rp.overdue_invoices(tables.invoice, SETTINGS.as_of)
    marked = lc.mark_overdue(tables.invoice, overdue, SETTINGS.load_time, SETTINGS.load_user)
    marked.select(*INVOICE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/invoice")
    store_history(history_rows(marked.where(F.col("changed")), "invoice", "UPDATE", SETTINGS.load_time, SETTINGS.load_user),
                  f"{out_dir}/invoice_hist")
    return overdue.select("invoice_id", "subscriber_id", "due_date", "total_amount_due", "days_overdue",
                          F.col("status").alias("previous_status"))


def payment_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Payment reminder per subscriber with overdue invoices; appended as notifications."""
    tables = TableSet(spark, tables_dir)
    overdue = rp.overdue_invoices(tables.invoice, SETTINGS.as_of)
    per_subscriber = overdue.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("overdue_invoices"),
        F.sum("total_amount_due").cast("decimal(22,2)").alias("overdue_amount"))
    reminders = per_subscriber.select(
        "subscriber_id", F.lit("Payment reminder").alias("notification_type"), F.lit("SMS").alias("channel"),
        F.lit("SENT").alias("status"), "overdue_invoices", "overdue_amount")
    out_dir = new_work_dir(spark, "reminders")
    reminders.write.mode("overwrite").parquet(f"{out_dir}/reminders")
    written = spark.read.parquet(f"{out_dir}/reminders")
    notes = assign_ids(written, "notification_id", ["subscriber_id"], tables.last_id("notification", "notification_id")).withColumn(
        "sent_date", F.lit(SETTINGS.as_of.isoformat()).cast("timestamp_ntz")).withColumn(
        "message", F.concat(F.lit("Reminder: you have "), F.col("overdue_invoices").cast("string"),
                            F.lit(" overdue invoice(s) totalling R"), F.col("overdue_amount").cast("string"),
                            F.lit(". Please pay to avoid suspension.")))
    notes.select(*NOTIFICATION_COLUMNS).write.mode("append").parquet(f"{out_dir}/notification")
    return written


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose reference has no parent, over the core relationships."""
    t = TableSet(spark, tables_dir)
    checks = [
        ("subscriber_plan.subscriber_msisdn", t.subscriber_plan, "subscriber_msisdn", "subscriber_plan_id",
         t.subscriber, "msisdn"),
        ("subscriber_plan.plan_id", t.subscriber_plan, "plan_id", "subscriber_plan_id", t.tariff_plan, "plan_id"),
        ("call_detail_record.subscriber_msisdn", t.call_detail_record, "subscriber_msisdn", "cdr_id",
         t.subscriber, "msisdn"),
        ("invoice.subscriber_id", t.invoice, "subscriber_id", "invoice_id", t.subscriber, "subscriber_id"),
        ("payment_request.invoice_id", t.payment_request, "invoice_id", "payment_seq", t.invoice, "invoice_id"),
    ]
    out = None
    for relation, child, column, key, parent, parent_column in checks:
        rows = missing_parents(child, column, parent, parent_column).select(
            F.lit(relation).alias("relation"), F.col(key).alias("child_key"),
            F.col(column).cast("string").alias("missing_value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete TERMINATED subscribers and their children; write survivors and DELETE history.

    Usage is written only for the months that lose rows, partitioned like the
    store, and ``rewritten_months`` lists them: their folders replace the
    store's, and all other months stay as they are.
    """
    t = TableSet(spark, tables_dir)
    doomed = t.subscriber.where(F.col("status") == "TERMINATED").select("subscriber_id", "msisdn")
    result = lc.cascade_delete(t.subscriber, t.subscriber_plan, t.call_detail_record, t.invoice, doomed)
    out_dir = new_work_dir(spark, "cascade")
    keys = {"subscriber": "subscriber_id", "subscriber_plan": "subscriber_plan_id",
            "call_detail_record": "cdr_id", "invoice": "invoice_id"}
    out = None
    for table, rows in result.deleted.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/deleted/{table}")
        written = spark.read.parquet(f"{out_dir}/deleted/{table}")
        store_history(history_rows(written, table, "DELETE", SETTINGS.load_time, SETTINGS.load_user), f"{out_dir}/{table}_hist")
        if table == "call_detail_record":
            rewrite_months(result.survivors[table], written, f"{out_dir}/core/{table}", f"{out_dir}/rewritten_months")
        else:
            result.survivors[table].write.mode("overwrite").parquet(f"{out_dir}/core/{table}")
        ids = written.select(F.lit(table).alias("table_name"), F.col(keys[table]).alias("row_id"))
        out = ids if out is None else out.unionByName(ids)
    return out


def write_monthly_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the CDRs to a month-partitioned folder and describe each month read back."""
    cdrs = TableSet(spark, tables_dir).call_detail_record
    path = f"{new_work_dir(spark, 'cdr-months')}/call_detail_record"
    append_cdrs_by_month(cdrs.select(*CDR_COLUMNS), path)
    return month_partition_stats(spark.read.parquet(path))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber-days with outlying outbound activity, raised as Fraud alerts."""
    t = TableSet(spark, tables_dir)
    flags = lc.fraud_flags(t.call_detail_record, t.subscriber)
    out_dir = new_work_dir(spark, "fraud")
    flags.write.mode("overwrite").parquet(f"{out_dir}/flags")
    flags = spark.read.parquet(f"{out_dir}/flags")
    notes = assign_ids(lc.fraud_notifications(flags, SETTINGS.load_time), "notification_id",
                       ["subscriber_id", "message"], t.last_id("notification", "notification_id"))
    notes.select(*NOTIFICATION_COLUMNS).write.mode("append").parquet(f"{out_dir}/notification")
    return flags.select("subscriber_id", "subscriber_msisdn", "call_date", "reason", "contacts", "destinations",
                        "contact_limit", "spread_limit")


def archive_billed_cdrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move CDRs of invoiced periods to a month-partitioned archive; counts per month."""
    t = TableSet(spark, tables_dir)
    out_dir = new_work_dir(spark, "cdr-archive")
    lc.billed_cdr_ids(t.call_detail_record, t.invoice, t.subscriber).write.parquet(f"{out_dir}/billed_ids")
    billed, unbilled = lc.split_by_id(t.call_detail_record, spark.read.parquet(f"{out_dir}/billed_ids"))
    append_cdrs_by_month(billed.select(*CDR_COLUMNS), f"{out_dir}/cdr_archive")
    append_cdrs_by_month(unbilled.select(*CDR_COLUMNS), f"{out_dir}/call_detail_record")
    # With a schema, a folder without usage reads as an empty table.
    read = spark.read.schema("cdr_id long, call_month string")
    archived = read.parquet(f"{out_dir}/cdr_archive").groupBy("call_month").agg(
        F.count(F.lit(1)).alias("archived_rows"))
    kept = read.parquet(f"{out_dir}/call_detail_record").groupBy("call_month").agg(
        F.count(F.lit(1)).alias("kept_rows"))
    return archived.join(kept, "call_month", "full_outer").select(
        "call_month", F.coalesce("archived_rows", F.lit(0)).alias("archived_rows"),
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"))


def usage_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored usage per month and the plan in force on its day."""
    tables = TableSet(spark, tables_dir)
    return pu.usage_by_plan(tables.call_detail_record, tables.subscriber_plan)
