"""Each job against an independent DuckDB statement of its result (sf0.01 tables)."""

from __future__ import annotations

import pytest

from randflow.plans import billing_jobs, feed_jobs, load_jobs, payment_jobs, report_jobs, stream_jobs
from randflow.plans import expected_sql as sql
from tests.helpers import assert_same_rows

CASES = {
    "usage by plan in force": (report_jobs.usage_by_plan, sql.USAGE_BY_PLAN_IN_FORCE),
    "allowances used up": (stream_jobs.allowance_alerts, sql.ALLOWANCES_USED_UP),
    "usage per subscriber": (billing_jobs.aggregate_usage, sql.JUNE_USAGE_PER_SUBSCRIBER),
    "first-ranked enrolments": (billing_jobs.latest_plan, sql.FIRST_RANKED_ENROLMENTS),
    "billing inputs": (billing_jobs.attach_billing_inputs, sql.ACTIVE_BILLING_INPUTS),
    "rated usage": (billing_jobs.rate_usage, sql.JUNE_RATED_USAGE),
    "unbillable subscribers": (billing_jobs.billing_exceptions, sql.JUNE_UNBILLABLE_SUBSCRIBERS),
    "period invoices after run": (billing_jobs.monthly_bill_run, sql.JUNE_PERIOD_INVOICES_AFTER_RUN),
    "missing invoices": (billing_jobs.resume_bill_run, sql.JUNE_MISSING_INVOICES),
    "billing alerts": (billing_jobs.billing_notifications, sql.JUNE_BILLING_ALERTS),
    "payment outcomes": (payment_jobs.record_payments, sql.PAYMENT_OUTCOMES),
    "settled invoices": (payment_jobs.settle_invoices, sql.SETTLED_INVOICES),
    "revenue by month": (payment_jobs.revenue_by_month, sql.REVENUE_BY_MONTH),
    "payment alerts": (payment_jobs.payment_notifications, sql.PAYMENT_ALERTS),
    "payment inserts": (payment_jobs.payment_history, sql.PAYMENT_INSERTS),
    "balance check": (payment_jobs.invoice_balance_check, sql.INVOICE_BALANCE_CHECK),
    "invoice lookup": (payment_jobs.invoice_lookup, sql.BATCH_INVOICES_WITH_PAYMENTS),
    "duplicate groups": (report_jobs.duplicate_cdrs, sql.DUPLICATE_CDR_GROUPS),
    "top destinations": (report_jobs.top_destinations, sql.TOP_OUTBOUND_DESTINATIONS),
    "usage trends": (report_jobs.usage_trends, sql.MONTHLY_USAGE_WITH_PREVIOUS),
    "invoice summary": (report_jobs.invoice_summary, sql.INVOICES_BY_PERIOD_AND_STATUS),
    "debt ageing": (report_jobs.debt_ageing, sql.DEBT_BY_AGE_BUCKET),
    "late usage": (report_jobs.late_usage_report, sql.LATE_USAGE_AFTER_INVOICE),
    "overdue invoices": (report_jobs.mark_overdue_invoices, sql.OVERDUE_INVOICES),
    "payment reminders": (report_jobs.payment_reminders, sql.OVERDUE_REMINDERS),
    "missing parents": (report_jobs.check_foreign_keys, sql.MISSING_PARENTS),
    "cascade": (report_jobs.cascade_delete, sql.TERMINATED_CASCADE),
    "month partitions": (report_jobs.write_monthly_partitions, sql.CDR_MONTH_PARTITIONS),
    "run-date file": (feed_jobs.select_daily_feed, sql.RUN_DATE_CDR_FILE),
    "msisdn screen": (feed_jobs.screen_msisdns, sql.MSISDN_SCREEN),
    "files not archived": (load_jobs.incremental_ingest, sql.FILES_NOT_ARCHIVED),
    "scanned cdr lines": (feed_jobs.scan_cdr_feed, sql.SCANNED_CDR_LINES),
    "scanned subscriber lines": (feed_jobs.scan_subscriber_feed, sql.SCANNED_SUBSCRIBER_LINES),
    "scanned tariff lines": (feed_jobs.scan_tariff_feed, sql.SCANNED_TARIFF_LINES),
    "scanned enrolment lines": (feed_jobs.scan_subscriber_plan_feed, sql.SCANNED_ENROLMENT_LINES),
    "malformed lines": (feed_jobs.split_malformed_rows, sql.MALFORMED_FEED_LINES),
    "first line per number": (feed_jobs.dedup_subscribers, sql.FIRST_LINE_PER_NUMBER),
    "staged subscribers": (feed_jobs.stage_subscribers, sql.STAGED_SUBSCRIBER_LINES),
    "staged tariffs": (feed_jobs.stage_tariffs, sql.STAGED_TARIFF_LINES),
    "staged enrolments": (feed_jobs.stage_subscriber_plans, sql.STAGED_ENROLMENT_LINES),
    "staged cdrs": (feed_jobs.stage_cdrs, sql.STAGED_CDR_LINES),
    "quarantined rejects": (feed_jobs.quarantine_rejects, sql.QUARANTINED_REJECTS),
    "rejects by code": (feed_jobs.error_report, sql.REJECTS_BY_TABLE_FILE_AND_CODE),
    "known-number lines": (feed_jobs.filter_known_subscribers, sql.KNOWN_NUMBER_LINES),
    "unknown-number lines": (feed_jobs.orphan_feed_rows, sql.UNKNOWN_NUMBER_LINES),
    "loader summaries": (feed_jobs.import_summary, sql.RUN_DATE_LOADER_SUMMARIES),
    "line reconciliation": (feed_jobs.load_reconciliation, sql.FEED_LINE_RECONCILIATION),
    "broken constraints": (feed_jobs.check_row_constraints, sql.BROKEN_STAGING_CONSTRAINTS),
    "load smoke counts": (load_jobs.subscriber_and_load_counts, sql.RUN_DATE_CDR_COUNTS),
    "merged tariffs": (load_jobs.merge_tariffs, sql.MERGED_TARIFFS),
    "new cdrs": (load_jobs.merge_cdrs, sql.NEW_CDRS_FROM_FEEDS),
    "merge blockers": (load_jobs.merge_violations, sql.MERGE_BLOCKERS),
    "staging summary": (load_jobs.load_staging, sql.RUN_DATE_STAGING_SUMMARY),
    "core load summary": (load_jobs.load_core, sql.CORE_LOAD_SUMMARY),
    "stored notifications": (payment_jobs.append_notifications, sql.STORED_NOTIFICATIONS),
    "invoices of any status": (billing_jobs.invoice_period, sql.JUNE_INVOICES_ALL_STATUSES),
    "merged subscribers": (load_jobs.merge_subscribers, sql.MERGED_SUBSCRIBERS),
    "subscriber changes": (load_jobs.subscriber_history, sql.SUBSCRIBER_CHANGES),
    "merged enrolments": (load_jobs.merge_subscriber_plans, sql.MERGED_ENROLMENTS),
    "enrolment changes": (load_jobs.subscriber_plan_history, sql.ENROLMENT_CHANGES),
    "new cdr ids": (load_jobs.assign_surrogate_keys, sql.NEW_CDR_IDS),
    "cdr insert history": (load_jobs.cdr_history, sql.CDR_INSERT_HISTORY),
    "invoice changes": (payment_jobs.invoice_history, sql.INVOICE_CHANGES),
    "key conflicts": (feed_jobs.check_unique_keys, sql.KEY_CONFLICTS),
    "billing coverage": (report_jobs.billing_coverage, sql.USAGE_BY_BILLING_OUTCOME),
    "account statements": (payment_jobs.account_statements, sql.STATEMENT_LINES),
    "stream lag": (stream_jobs.cdr_stream_lag, sql.STREAM_FILE_LAG),
    "usage seen before": (stream_jobs.streaming_duplicate_usage, sql.FILE_USAGE_SEEN_BEFORE),
    "daily file outcomes": (load_jobs.daily_load, sql.DAILY_FILE_OUTCOMES),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, sf001, case):
    job, statement = CASES[case]
    assert_same_rows(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd, case):
    """The same statements on tables with NULLs, repeated rows and repeated keys."""
    job, statement = CASES[case]
    assert_same_rows(job(spark, odd), odd, statement)
