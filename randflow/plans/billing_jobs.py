"""Billing jobs over a store folder: ``job(spark, tables_dir)``.

They bill June 2025 (the month of the default billing date) at the default
run settings; the underlying plans take any :class:`RunSettings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.operators import billing as bl
from randflow.operators.keys import assign_ids, max_id
from randflow.plans.billing import exception_errors, plan_bill_run, rated_subscribers, run_monthly_bills
from randflow.session import new_work_dir
from randflow.settings import RunSettings
from randflow.sources.tables import TableSet

SETTINGS = RunSettings()


def aggregate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June 2025 voice seconds, data megabytes and SMS count per stored subscriber."""
    tables = TableSet(spark, tables_dir)
    first, last = bl.usage_window(SETTINGS.period_start, SETTINGS.period_end)
    return bl.aggregate_usage(tables.subscriber, tables.cdrs_between(first, last))


def latest_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number's first-ranked enrolments, ties flagged."""
    plans = TableSet(spark, tables_dir).subscriber_plan
    return bl.latest_plan(plans).select("subscriber_plan_id", "subscriber_msisdn", "plan_id",
                                        "plan_start_date", "plan_end_date", "tied")


def attach_billing_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTIVE subscribers with id, pricing plan and the plan's three rates."""
    tables = TableSet(spark, tables_dir)
    active = tables.subscriber.where(F.col("status") == "ACTIVE")
    inputs = bl.billing_inputs(active, tables.subscriber_plan, tables.tariff_plan)
    return inputs.select("msisdn", "subscriber_id", "plan_id", *bl.RATE_COLUMNS)


def rate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced June 2025 usage of billable ACTIVE subscribers."""
    _, rated = rated_subscribers(TableSet(spark, tables_dir), SETTINGS)
    return rated.select("msisdn", "plan_id", "voice_minutes", "data_mb", "sms_count", "amount")


def invoice_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June 2025 invoices for every billable subscriber of any status, with new ids."""
    tables = TableSet(spark, tables_dir)
    _, rated = rated_subscribers(tables, SETTINGS, active_only=False)
    drafts = bl.invoices_for(rated, SETTINGS.period_start, SETTINGS.period_end,
                             SETTINGS.bill_time, SETTINGS.bill_user)
    return assign_ids(drafts, "invoice_id", ["subscriber_id"], max_id(tables.invoice, "invoice_id")).select(
        "invoice_id", "subscriber_id", "billing_period_start", "billing_period_end",
        "total_amount_due", "generated_date", "due_date", "status", "created_by")


def billing_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTIVE subscribers the June 2025 run cannot bill, with the reason."""
    inputs, _ = rated_subscribers(TableSet(spark, tables_dir), SETTINGS)
    found = bl.exceptions(inputs)
    exception_errors(found, SETTINGS.bill_time).write.parquet(f"{new_work_dir(spark, 'billing-exceptions')}/log_errors")
    return found


def monthly_bill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the June 2025 bill and return every invoice of the period, new ones flagged."""
    run = run_monthly_bills(spark, TableSet(spark, tables_dir), new_work_dir(spark, "bill-run"), SETTINGS)
    return run.period_invoices


def resume_bill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish an interrupted June 2025 run: only the invoices still missing."""
    run = run_monthly_bills(spark, TableSet(spark, tables_dir), new_work_dir(spark, "bill-resume"), SETTINGS)
    return run.new_invoices.select("subscriber_id", "billing_period_start", "billing_period_end",
                                   "total_amount_due", "due_date")


def billing_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One e-mail Billing alert per invoice the June 2025 run issues."""
    return plan_bill_run(TableSet(spark, tables_dir), SETTINGS).notifications

