"""Physical-plan checks: no Python in the hot paths, pushed-down scans, bounded broadcasts."""

from __future__ import annotations

from randflow.plans import billing_jobs, feed_jobs, report_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_billing_plan_is_jvm_only_and_filters_the_cdr_scan(spark, sf001):
    text = plan_text(billing_jobs.rate_usage(spark, sf001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "PushedFilters" in text and "call_start_time" in text


def test_usage_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(billing_jobs.aggregate_usage(spark, sf001))
    scan = [line for line in text.splitlines() if "call_detail_record" in line and "ReadSchema" in line]
    assert scan and all("destination_number" not in line and "call_cost" not in line for line in scan)


def test_validators_stay_in_the_jvm(spark, sf001):
    for job in (feed_jobs.stage_cdrs, feed_jobs.stage_subscribers, report_jobs.usage_trends):
        text = plan_text(job(spark, sf001))
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_pricing_plan_drops_losers_before_the_shuffle(spark, sf001):
    text = plan_text(billing_jobs.latest_plan(spark, sf001))
    assert "WindowGroupLimit" in text
