"""Payment batch: outcomes, stored payments, settled invoices, alerts, history.

:func:`apply_payments` computes the outcomes once, writes them, and derives
every other output from the written outcomes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.operators import payments as pm
from randflow.operators.history import history_rows, store_history
from randflow.operators.keys import assign_ids
from randflow.operators.notifications import payment_alerts
from randflow.schemas import INVOICE_COLUMNS, NOTIFICATION_COLUMNS, PAYMENT_COLUMNS
from randflow.session import require_new_folder


@dataclass
class PaymentRun:
    outcomes: DataFrame        # one row per request
    payments: DataFrame        # accepted requests stored with new payment ids
    invoices: DataFrame        # settled invoice snapshot (with accepted_payments)
    notifications: DataFrame   # one Payment alert per accepted payment
    invoice_history: DataFrame  # one UPDATE per accepted payment
    payment_history: DataFrame  # one INSERT per accepted payment


def accepted_payments(outcomes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Accepted requests with the invoice's subscriber and period."""
    return outcomes.where(F.col("outcome") == pm.ACCEPTED).join(
        invoices.select("invoice_id", "subscriber_id", "billing_period_start", "billing_period_end",
                        "generated_date", "due_date"), "invoice_id")


def invoice_updates(accepted: DataFrame, when: dt.datetime, user: str) -> DataFrame:
    """Invoice history UPDATE rows: the invoice after each accepted payment."""
    rows = accepted.select(
        "invoice_id", "subscriber_id", "billing_period_start", "billing_period_end",
        F.col("balance_after").alias("total_amount_due"), "generated_date", "due_date",
        F.col("status_after").alias("status"), "payment_seq")
    return history_rows(rows, "invoice", "UPDATE", when, user, extra=("payment_seq",))


def payment_inserts(payments: DataFrame, when: dt.datetime, user: str) -> DataFrame:
    return history_rows(payments, "payment", "INSERT", when, user, extra=("payment_seq",))


def plan_payments(requests: DataFrame, invoices: DataFrame, when: dt.datetime, user: str,
                  outcomes: DataFrame | None = None, last_payment_id: int = 0) -> PaymentRun:
    """All outputs of a payment batch, lazily; ``outcomes`` may be precomputed.

    New payments are numbered after ``last_payment_id``.
    """
    if outcomes is None:
        outcomes = pm.record_payments(requests, invoices)
    accepted = accepted_payments(outcomes, invoices)
    payments = assign_ids(accepted, "payment_id", ["payment_seq", "payment_date"], last_payment_id).select(
        *PAYMENT_COLUMNS[:-2], "payment_seq", "subscriber_id",
        ts_lit(when).alias("created_at"), F.lit(user).alias("created_by"))
    settled = pm.settle_invoices(invoices, outcomes)
    stamped = settled.withColumn("updated_at", F.when(F.col("changed"), ts_lit(when)).otherwise(F.col("updated_at"))
                                 ).withColumn("updated_by", F.when(F.col("changed"), F.lit(user)).otherwise(F.col("updated_by")))
    return PaymentRun(
        outcomes=outcomes,
        payments=payments,
        invoices=stamped,
        notifications=payment_alerts(accepted),
        invoice_history=invoice_updates(accepted, when, user),
        payment_history=payment_inserts(payments, when, user),
    )


def apply_payments(spark: SparkSession, requests: DataFrame, invoices: DataFrame, out_dir: str,
                   when: dt.datetime, user: str, last_payment_id: int = 0, last_notification_id: int = 0) -> PaymentRun:
    """Apply a payment batch; write payment, invoice, notification and history tables under
    ``out_dir``, a new folder. New ids start after the last ones given."""
    require_new_folder(spark, out_dir)
    pm.record_payments(requests, invoices).write.mode("overwrite").parquet(f"{out_dir}/payment_outcome")
    outcomes = spark.read.parquet(f"{out_dir}/payment_outcome")
    run = plan_payments(requests, invoices, when, user, outcomes=outcomes, last_payment_id=last_payment_id)
    run.payments.select(*PAYMENT_COLUMNS).write.mode("append").parquet(f"{out_dir}/payment")
    run.invoices.select(*INVOICE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/invoice")
    # One alert per payment, so alerts are numbered like the payments.
    numbers = run.payments.select("payment_seq", (F.col("payment_id") + F.lit(last_notification_id - last_payment_id)).cast("bigint").alias("notification_id"))
    run.notifications.join(numbers, "payment_seq").select(*NOTIFICATION_COLUMNS).write.mode("append").parquet(
        f"{out_dir}/notification")
    store_history(run.invoice_history, f"{out_dir}/invoice_hist")
    store_history(run.payment_history, f"{out_dir}/payment_hist")
    return run
