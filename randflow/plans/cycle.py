"""The whole cycle on one store: load the day's files, bill the month, take the payments.

Each step reads what the last one published, so today's usage, subscribers,
enrolments and rates count in the new bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.operators import payments as pm
from randflow.operators.keys import max_id
from randflow.plans.billing import run_monthly_bills
from randflow.plans.catch_up import publish_load
from randflow.plans.core import merge_all
from randflow.plans.payments import apply_payments
from randflow.plans.staging import LOAD_ORDER, load_staging
from randflow.settings import RunSettings
from randflow.sources.store import Store


def load_files(store: Store, settings: RunSettings) -> None:
    """Stage the run date's files and merge them into core."""
    run, tables = store.new_run("load"), store.tables()
    staged = load_staging(store.spark, tables, run, settings, truncate=True)
    core = merge_all(store.spark, tables, {feed: staged.staging[feed] for feed in LOAD_ORDER}, run, settings, store.usage_folder(run))
    publish_load(store, "load", run, core)


def bill_month(store: Store, settings: RunSettings, step: str = "bill") -> int:
    """Issue the month's missing invoices; returns how many."""
    run, tables = store.new_run(step), store.tables()
    run_monthly_bills(store.spark, tables, f"{run}/out", settings)
    new = store.spark.read.parquet(f"{run}/out/new_invoices")
    issued, last = new.agg(F.count("*"), F.max("invoice_id")).first()
    notified = max_id(store.spark.read.parquet(f"{run}/out/notification"), "notification_id")
    store.publish(step, {"invoice": [f"{run}/out/invoice"]},
                  {name: f"{run}/out/{name}" for name in ("notification", "invoice_hist", "log_errors")} | {
                      "issued_invoice": f"{run}/out/new_invoices"},
                  ({"invoice": last} if last else {}) | ({"notification": notified} if notified else {}))
    return issued


def take_payments(store: Store, settings: RunSettings) -> None:
    """Apply the payment requests, which name invoices stored before this cycle's bills.

    A request whose id a new invoice happens to have got names no invoice.
    """
    run, tables = store.new_run("pay"), store.tables()
    # New invoices are numbered above all that were stored before them.
    first_new = tables.table("issued_invoice").agg(F.min("invoice_id")).first()[0]
    old = tables.invoice if first_new is None else tables.invoice.where(
        F.col("invoice_id").isNull() | (F.col("invoice_id") < first_new))
    paid = apply_payments(store.spark, tables.payment_request, old, f"{run}/out", settings.load_time, settings.load_user,
                          tables.last_id("payment", "payment_id"), tables.last_id("notification", "notification_id"))
    paid.outcomes.where(F.col("outcome") == pm.ACCEPTED).groupBy(F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.sum("payment_amount").alias("revenue"), F.count("*").alias("payments")).write.parquet(f"{run}/revenue_by_month")
    store.publish("pay", {"invoice": [f"{run}/out/invoice", *store.state["grown"]["issued_invoice"]],
                          "revenue_by_month": [f"{run}/revenue_by_month"]},
                  {name: f"{run}/out/{name}" for name in ("payment", "notification", "invoice_hist", "payment_hist")})


def run_cycle(store: Store, settings: RunSettings = RunSettings()) -> DataFrame:
    """Every invoice in the store after loading, billing and payments; finished steps are not repeated."""
    for step, act in (("load", load_files), ("bill", bill_month), ("pay", take_payments)):
        if not store.done(step):
            act(store, settings)
    tables = store.tables()
    paid = tables.table("payment").groupBy("invoice_id").agg(F.sum("payment_amount").alias("_paid"))
    new = tables.table("issued_invoice").select("invoice_id", F.lit(True).alias("_new"))
    owners = tables.subscriber.select("subscriber_id", "msisdn")
    return (tables.invoice.join(paid, "invoice_id", "left").join(new, "invoice_id", "left").join(owners, "subscriber_id", "left")
            .select("msisdn", "billing_period_start", "billing_period_end", "total_amount_due", "status",
                    F.coalesce("_paid", F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
                    F.coalesce("_new", F.lit(False)).alias("is_new")))
