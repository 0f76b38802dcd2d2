"""Payment, notification and invoice-history jobs: ``job(spark, tables_dir)``.

The payment batch is ``payment_request`` applied to the stored invoices at the
default run settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.operators import accounts
from randflow.operators import payments as pm
from randflow.operators.keys import assign_ids
from randflow.operators.notifications import notification_errors, validate_notifications
from randflow.plans.billing import plan_bill_run
from randflow.plans.payments import accepted_payments, apply_payments, invoice_updates, plan_payments
from randflow.schemas import INVOICE_COLUMNS, NOTIFICATION_COLUMNS
from randflow.session import new_work_dir
from randflow.settings import RunSettings
from randflow.sources.tables import TableSet

SETTINGS = RunSettings()


def _outcomes(tables: TableSet) -> DataFrame:
    return pm.record_payments(tables.payment_request, tables.invoice)


def record_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the payment batch in order and store its outputs; one row per request."""
    tables = TableSet(spark, tables_dir)
    run = apply_payments(spark, tables.payment_request, tables.invoice, new_work_dir(spark, "payments"),
                         SETTINGS.load_time, SETTINGS.load_user, tables.last_id("payment", "payment_id"),
                         tables.last_id("notification", "notification_id"))
    return run.outcomes.select("payment_seq", "invoice_id", "outcome", "balance_after", "reference_number")


def settle_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored invoice after the batch: balance, status, accepted payments."""
    tables = TableSet(spark, tables_dir)
    run = plan_payments(tables.payment_request, tables.invoice, SETTINGS.load_time, SETTINGS.load_user)
    path = f"{new_work_dir(spark, 'settle-invoices')}/invoice"
    run.invoices.select(*INVOICE_COLUMNS, "accepted_payments").write.parquet(path)
    return spark.read.parquet(path).select("invoice_id", "total_amount_due", "status", "accepted_payments")


def payment_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One SMS Payment alert per accepted payment."""
    tables = TableSet(spark, tables_dir)
    run = plan_payments(tables.payment_request, tables.invoice, SETTINGS.load_time, SETTINGS.load_user)
    return run.notifications.drop("sent_date")


def payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One INSERT history row per stored (accepted) payment."""
    tables = TableSet(spark, tables_dir)
    run = plan_payments(tables.payment_request, tables.invoice, SETTINGS.load_time, SETTINGS.load_user)
    return run.payment_history.select("payment_seq", "invoice_id", "payment_date", "payment_amount",
                                      "payment_method", "reference_number", "change_type")


def invoice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT rows of the June 2025 bill run and UPDATE rows of accepted payments."""
    tables = TableSet(spark, tables_dir)
    bill = plan_bill_run(tables, SETTINGS)
    inserts = bill.history.withColumn("payment_seq", F.lit(None).cast("bigint"))
    updates = invoice_updates(accepted_payments(_outcomes(tables), tables.invoice),
                              SETTINGS.load_time, SETTINGS.load_user)
    cols = ["invoice_id", "subscriber_id", "billing_period_start", "billing_period_end",
            "total_amount_due", "due_date", "status", "change_type", "payment_seq"]
    return inserts.select(*cols).unionByName(updates.select(*cols))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payments summed by calendar month of payment date."""
    outcomes = _outcomes(TableSet(spark, tables_dir)).where(F.col("outcome") == pm.ACCEPTED)
    return outcomes.groupBy(F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.sum("payment_amount").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("payments"))


def invoice_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices named in the batch, with each payment they accepted (or one NULL row)."""
    tables = TableSet(spark, tables_dir)
    named = tables.invoice.join(tables.payment_request.select("invoice_id").distinct(), "invoice_id", "left_semi")
    accepted = _outcomes(tables).where(F.col("outcome") == pm.ACCEPTED).select(
        "invoice_id", "payment_seq", "payment_amount")
    return named.join(accepted, "invoice_id", "left").select(
        "invoice_id", "subscriber_id", "billing_period_start",
        F.col("total_amount_due").alias("balance_before"), F.col("status").alias("status_before"),
        "payment_seq", "payment_amount")


def invoice_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice with requests: stored balance = new balance + accepted payments."""
    tables = TableSet(spark, tables_dir)
    settled = pm.settle_invoices(tables.invoice, _outcomes(tables))
    requested = tables.payment_request.select("invoice_id").distinct()
    return settled.join(requested, "invoice_id", "left_semi").select(
        "invoice_id", F.col("original_balance"), "accepted_total",
        F.col("total_amount_due").alias("new_balance"),
        (F.col("original_balance") == F.col("total_amount_due") + F.col("accepted_total")).alias("holds"))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's invoices and accepted payments in time order, with the running balance."""
    tables = TableSet(spark, tables_dir)
    return accounts.account_statements(tables.invoice, accepted_payments(_outcomes(tables), tables.invoice))


def append_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the run's billing and payment alerts, routing invalid ones to the error log."""
    tables = TableSet(spark, tables_dir)
    bills = plan_bill_run(tables, SETTINGS).notifications.select(
        F.lit("billing").alias("source"), F.col("subscriber_id").alias("source_key"), "subscriber_id",
        "notification_type", "channel", "status", "sent_date", "message")
    pays = plan_payments(tables.payment_request, tables.invoice, SETTINGS.load_time,
                         SETTINGS.load_user).notifications.select(
        F.lit("payment").alias("source"), F.col("payment_seq").alias("source_key"), "subscriber_id",
        "notification_type", "channel", "status", "sent_date", "message")
    out_dir = new_work_dir(spark, "notifications")
    tagged = validate_notifications(bills.unionByName(pays), tables.subscriber)
    tagged.write.mode("overwrite").parquet(f"{out_dir}/tagged")
    tagged = spark.read.parquet(f"{out_dir}/tagged")
    stored = assign_ids(tagged.where(F.col("stored")), "notification_id", ["source", "source_key"],
                        tables.last_id("notification", "notification_id"))
    stored.select(*NOTIFICATION_COLUMNS).write.mode("append").parquet(f"{out_dir}/notification")
    notification_errors(tagged, SETTINGS.bill_time).write.mode("append").parquet(f"{out_dir}/log_errors")
    return tagged.select("source", "source_key", "stored")
