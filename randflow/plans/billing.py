"""The monthly bill run: usage to invoices, notifications and history.

:func:`plan_bill_run` builds every output lazily; :func:`run_monthly_bills`
executes it once, writing the new invoices first and deriving the snapshot,
notifications, history and error rows from what was written. Rerunning the
same month issues nothing: subscribers that already hold an invoice for the
period are skipped, and unbillable subscribers are reported instead of
stopping the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import date_lit, ts_lit
from randflow.operators import billing as bl
from randflow.operators.history import history_rows, store_history
from randflow.operators.keys import assign_ids, max_id
from randflow.operators.notifications import billing_alerts
from randflow.schemas import INVOICE_COLUMNS, NOTIFICATION_COLUMNS
from randflow.session import require_new_folder
from randflow.settings import RunSettings
from randflow.sources.tables import TableSet


@dataclass
class BillRun:
    period_invoices: DataFrame   # every invoice of the period after the run, with is_new
    new_invoices: DataFrame      # full rows of the invoices this run issues
    exceptions: DataFrame        # subscribers that cannot be billed
    notifications: DataFrame     # one Billing alert per new invoice
    history: DataFrame           # one INSERT per new invoice
    errors: DataFrame            # error-log rows for the exceptions


def period_usage(tables: TableSet, settings: RunSettings) -> DataFrame:
    """Usage totals per number over the billed window of the period."""
    first, last = bl.usage_window(settings.period_start, settings.period_end, settings.whole_last_day)
    return bl.usage_totals(tables.cdrs_between(first, last))


def rated_subscribers(tables: TableSet, settings: RunSettings, active_only: bool = True):
    """(billing inputs, rated billable subscribers) for the period."""
    subscribers = tables.subscriber
    if active_only:
        subscribers = subscribers.where(F.col("status") == "ACTIVE")
    inputs = bl.billing_inputs(subscribers, tables.subscriber_plan, tables.tariff_plan)
    return inputs, bl.rate(inputs, period_usage(tables, settings))


def exception_errors(exceptions: DataFrame, when: dt.datetime) -> DataFrame:
    """Error-log rows for unbillable subscribers."""
    return exceptions.select(
        F.lit("PKG_BILLING.CALCULATE_CHARGES").alias("process"),
        F.lit("INVOICE").alias("affected_table"),
        ts_lit(when).alias("error_time"),
        "error_code", "error_message",
        F.col("msisdn").alias("raw_record"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
    )


def plan_bill_run(tables: TableSet, settings: RunSettings = RunSettings(),
                  stored_max: int | None = None) -> BillRun:
    """Every output of the bill run for ACTIVE subscribers, built lazily.

    ``stored_max`` is the largest stored invoice id, looked up when not given.
    """
    start, end = settings.period_start, settings.period_end
    stored = tables.invoice
    inputs, rated = rated_subscribers(tables, settings)
    missing = rated.join(period_invoices_of(stored, settings).select("subscriber_id"), "subscriber_id", "left_anti")
    drafts = bl.invoices_for(missing, start, end, settings.bill_time, settings.bill_user)
    first = max_id(stored, "invoice_id") if stored_max is None else stored_max
    new_invoices = assign_ids(drafts, "invoice_id", ["subscriber_id"], first).select(*INVOICE_COLUMNS)
    return finish_bill_run(tables, settings, new_invoices, bl.exceptions(inputs))


def period_invoices_of(invoices: DataFrame, settings: RunSettings) -> DataFrame:
    return invoices.where((F.col("billing_period_start") == date_lit(settings.period_start))
                          & (F.col("billing_period_end") == date_lit(settings.period_end)))


def finish_bill_run(tables: TableSet, settings: RunSettings, new_invoices: DataFrame,
                    exceptions: DataFrame) -> BillRun:
    """All outputs of a run from its new invoices (e.g. as written) and its exceptions."""
    in_period = period_invoices_of(tables.invoice, settings)
    out_cols = ["subscriber_id", "billing_period_start", "billing_period_end", "total_amount_due",
                "due_date", "status"]
    period_invoices = in_period.select(*out_cols, F.lit(False).alias("is_new")).unionByName(
        new_invoices.select(*out_cols, F.lit(True).alias("is_new")))
    return BillRun(
        period_invoices=period_invoices,
        new_invoices=new_invoices,
        exceptions=exceptions,
        notifications=billing_alerts(new_invoices, settings.bill_time),
        history=history_rows(new_invoices, "invoice", "INSERT", settings.bill_time, settings.bill_user),
        errors=exception_errors(exceptions, settings.bill_time),
    )


def run_monthly_bills(spark: SparkSession, tables: TableSet, out_dir: str,
                      settings: RunSettings = RunSettings()) -> BillRun:
    """Issue the period's missing invoices and write every output under ``out_dir``, a new folder.

    Writes ``invoice`` (the next snapshot: stored rows unchanged plus the new
    ones), ``notification``, ``invoice_hist`` and ``log_errors``.
    """
    require_new_folder(spark, out_dir)
    stored_max = max_id(tables.invoice, "invoice_id")
    draft = plan_bill_run(tables, settings, stored_max)
    draft.new_invoices.write.mode("overwrite").parquet(f"{out_dir}/new_invoices")
    written = spark.read.parquet(f"{out_dir}/new_invoices")
    run = finish_bill_run(tables, settings, written, draft.exceptions)
    tables.invoice.select(*INVOICE_COLUMNS).unionByName(written).write.mode("overwrite").parquet(
        f"{out_dir}/invoice")
    # One alert per new invoice, so alerts are numbered like the invoices, after the stored ones.
    shift = tables.last_id("notification", "notification_id") - stored_max
    notes = billing_alerts(written, settings.bill_time, keep=("invoice_id",)).withColumn(
        "notification_id", (F.col("invoice_id") + F.lit(shift)).cast("bigint"))
    notes.select(*NOTIFICATION_COLUMNS).write.mode("append").parquet(f"{out_dir}/notification")
    store_history(run.history, f"{out_dir}/invoice_hist")
    run.errors.write.mode("append").parquet(f"{out_dir}/log_errors")
    return run
