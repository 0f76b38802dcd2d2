"""Jobs without a single exact answer, checked against exact versions and laws."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from randflow.operators import lifecycle as lc
from randflow.plans import load_jobs, report_jobs
from randflow.sources.tables import TableSet


def test_distinct_destinations_within_five_percent(spark, sf001):
    estimate = {r.subscriber_msisdn: r.distinct_destinations
                for r in report_jobs.approx_distinct_destinations(spark, sf001).collect()}
    exact = {r.subscriber_msisdn: r.n for r in TableSet(spark, sf001).call_detail_record.groupBy(
        "subscriber_msisdn").agg(F.countDistinct("destination_number").alias("n")).collect()}
    assert estimate.keys() == exact.keys()
    for number, n in exact.items():
        assert abs(estimate[number] - n) <= math.ceil(0.05 * n), number


def test_duration_quantiles_are_data_values_of_the_right_rank(spark, sf001):
    rows = {r.call_type: r for r in report_jobs.call_duration_quantiles(spark, sf001).collect()}
    cdrs = TableSet(spark, sf001).call_detail_record
    for kind in ("VOICE", "DATA"):
        values = sorted(int(r[0]) for r in cdrs.where((F.col("call_type") == kind)
                                                      & F.col("call_duration_sec").isNotNull())
                        .select("call_duration_sec").collect())
        n = len(values)
        assert rows[kind].rows == n
        for q, got in ((0.5, rows[kind].p50), (0.9, rows[kind].p90), (0.99, rows[kind].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{kind} p{q} not a data value"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_archive_split_is_a_partition_of_the_usage(spark, sf001):
    t = TableSet(spark, sf001)
    billed, kept = lc.split_by_id(t.call_detail_record, lc.billed_cdr_ids(t.call_detail_record, t.invoice, t.subscriber))
    total = t.call_detail_record.count()
    assert billed.count() + kept.count() == total
    assert billed.join(kept, "cdr_id", "left_semi").count() == 0
    months = {r.call_month: (r.archived_rows, r.kept_rows) for r in report_jobs.archive_billed_cdrs(spark, sf001).collect()}
    assert sum(a + k for a, k in months.values()) == total


def test_fraud_flags_an_outlying_day(spark):
    # Made-up usage: 300 ordinary subscribers with a few calls a day, one number dialling 400 times in a day.
    day = dt.datetime(2025, 6, 3, 8, 0, 0)
    rows = []
    for s in range(300):
        for k in range(3):
            rows.append((f"+2760000{s:04d}", "VOICE", day + dt.timedelta(minutes=k), f"+2770000{k:04d}", "OUTBOUND"))
    for k in range(400):
        rows.append(("+27699999999", "VOICE", day + dt.timedelta(seconds=k), f"+2780000{k:04d}", "OUTBOUND"))
    cdrs = spark.createDataFrame(rows, "subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, "
                                       "destination_number string, call_direction string")
    subs = spark.createDataFrame([("+27699999999", 1)] + [(f"+2760000{s:04d}", s + 2) for s in range(300)],
                                 "msisdn string, subscriber_id long")
    flags = lc.fraud_flags(cdrs, subs).collect()
    assert [(r.subscriber_msisdn, r.reason) for r in flags] == [("+27699999999", "HIGH_VOLUME")]


def test_staging_refresh_replaces_appends_and_empties(spark, sf001):
    counts = {(r.step, r.staging_table): r.rows for r in load_jobs.refresh_staging(spark, sf001).collect()}
    for table in ("staging_subscriber", "staging_tariff_plan", "staging_subscriber_plan", "staging_cdr"):
        assert counts[("append", table)] == 2 * counts[("replace", table)]
    after = {counts[("after_core_load", t)] for t in ("staging_subscriber", "staging_tariff_plan", "staging_cdr")}
    failed = load_jobs.load_core(spark, sf001).where("status <> 'SUCCESS'").count()
    assert (after == {0}) == (failed == 0)


def test_defaults_cover_each_writer(spark, sf001):
    got = {(r.table_name, r.status, r.created_by) for r in load_jobs.apply_defaults(spark, sf001).select(
        "table_name", "status", "created_by").distinct().collect()}
    assert got == {("subscriber", "ACTIVE", load_jobs.USER), ("notification", "SENT", None),
                   ("call_detail_record", None, None)}


def test_defaults_fill_only_missing_columns(spark):
    from randflow.operators.defaults import apply_defaults
    rows = spark.createDataFrame([("+27600000001", None)], "msisdn string, status string")
    out = apply_defaults(rows, "subscriber", dt.datetime(2025, 7, 1, 6), "LOADER").first()
    assert out.status is None            # an explicit NULL stays NULL
    assert out.created_at == dt.datetime(2025, 7, 1, 6) and out.created_by == "LOADER"
    filled = apply_defaults(rows.drop("status"), "subscriber", dt.datetime(2025, 7, 1, 6), "LOADER").first()
    assert filled.status == "ACTIVE"
