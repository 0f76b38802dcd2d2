"""Hand-made merge cases: upserts, no-op updates, NULL overwrites, failed merges.

All subscribers, numbers and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from randflow.operators import lifecycle as lc
from randflow.operators import merge as mg

RUN = dt.datetime(2025, 7, 1, 6, 0, 0)
SUBSCRIBER_SCHEMA = ("subscriber_id long, msisdn string, first_name string, last_name string, date_of_birth date, "
                     "email_address string, registration_date date, status string, created_at timestamp_ntz, "
                     "created_by string, updated_at timestamp_ntz, updated_by string")
STAGED_SCHEMA = ("msisdn string, first_name string, last_name string, date_of_birth date, email_address string, "
                 "registration_date date, status string")
PLAN_SCHEMA = ("subscriber_plan_id long, subscriber_msisdn string, plan_id long, plan_start_date date, "
               "plan_end_date date, created_at timestamp_ntz, created_by string, updated_at timestamp_ntz, "
               "updated_by string")


def test_subscriber_upsert_overwrites_nulls_and_counts_no_op_updates(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    core = spark.createDataFrame([
        (7, "+27600000001", "Ann", "Dlamini", None, "ann@example.org", None, "ACTIVE", t0, "LOADER", None, None),
        (9, "+27600000002", "Ben", "Nkosi", None, "ben@example.org", None, "ACTIVE", t0, "LOADER", None, None),
        (3, "+27600000009", "Cas", "Mokoena", None, None, None, "SUSPENDED", t0, "LOADER", None, None),
    ], SUBSCRIBER_SCHEMA)
    staged = spark.createDataFrame([
        ("+27600000001", "Ann", "Dlamini", None, None, None, "ACTIVE"),            # email becomes NULL
        ("+27600000002", "Ben", "Nkosi", None, "ben@example.org", None, "ACTIVE"),  # identical values
        ("+27600000005", "Dee", "Zulu", None, None, None, "INACTIVE"),              # new number
    ], STAGED_SCHEMA)
    out = mg.settle(spark, mg.merge_subscribers(core, staged, RUN, "LOADER"), core, str(tmp_path / "s"))
    rows = {r.msisdn: r for r in out.snapshot.collect()}
    assert not out.failed
    assert rows["+27600000001"].email_address is None and rows["+27600000001"].change == "UPDATE"
    assert rows["+27600000002"].change == "UPDATE" and rows["+27600000002"].updated_at == RUN
    assert rows["+27600000009"].change is None
    assert rows["+27600000005"].change == "INSERT" and rows["+27600000005"].subscriber_id == 10


def test_bad_status_keeps_the_old_snapshot(spark, tmp_path):
    core = spark.createDataFrame([(1, "+27600000001", "Ann", "Dlamini", None, None, None, "ACTIVE",
                                   None, None, None, None)], SUBSCRIBER_SCHEMA)
    staged = spark.createDataFrame([("+27600000001", "Ann", "Dlamini", None, None, None, "GONE")], STAGED_SCHEMA)
    out = mg.settle(spark, mg.merge_subscribers(core, staged, RUN, "LOADER"), core, str(tmp_path / "s"))
    assert out.failed
    assert [(r.status, r.change) for r in out.snapshot.collect()] == [("ACTIVE", None)]


def test_enrolment_matched_by_two_staged_rows_fails(spark, tmp_path):
    core = spark.createDataFrame([(1, "+27600000001", 1001, dt.date(2025, 1, 1), None, None, "LOADER", None, None)],
                                 PLAN_SCHEMA)
    staged = spark.createDataFrame(
        [("+27600000001", 1001, dt.date(2025, 1, 1), dt.date(2025, 6, 30), "p.csv", 1),
         ("+27600000001", 1001, dt.date(2025, 1, 1), None, "p.csv", 2)],
        "subscriber_msisdn string, staged_plan_id long, plan_start_date date, plan_end_date date, "
        "source_file_name string, line_no long")
    subs = spark.createDataFrame([("+27600000001",)], "msisdn string")
    tariffs = spark.createDataFrame([(1001,)], "plan_id long")
    merge = mg.merge_subscriber_plans(core, staged, subs, tariffs, RUN, "LOADER")
    assert [r.rule for r in merge.violations.collect()] == ["multiple_match"] * 1


def test_repeated_new_enrolments_are_each_inserted_and_matches_change_only_the_end(spark, tmp_path):
    core = spark.createDataFrame([(5, "+27600000001", 1001, dt.date(2025, 1, 1), None, None, "LOADER", None, None)],
                                 PLAN_SCHEMA)
    staged = spark.createDataFrame(
        [("+27600000001", 1001, dt.date(2025, 1, 1), dt.date(2025, 6, 30), "p.csv", 1),
         ("+27600000001", 1002, dt.date(2025, 7, 1), None, "p.csv", 2),
         ("+27600000001", 1002, dt.date(2025, 7, 1), None, "p.csv", 3)],
        "subscriber_msisdn string, staged_plan_id long, plan_start_date date, plan_end_date date, "
        "source_file_name string, line_no long")
    subs = spark.createDataFrame([("+27600000001",)], "msisdn string")
    tariffs = spark.createDataFrame([(1001,), (1002,)], "plan_id long")
    out = mg.settle(spark, mg.merge_subscriber_plans(core, staged, subs, tariffs, RUN, "LOADER"), core,
                    str(tmp_path / "p"))
    rows = sorted((r.subscriber_plan_id, r.plan_id, r.plan_end_date, r.change, r.updated_at)
                  for r in out.snapshot.collect())
    assert rows == [(5, 1001, dt.date(2025, 6, 30), "UPDATE", None),
                    (6, 1002, None, "INSERT", None), (7, 1002, None, "INSERT", None)]


def test_cdr_merge_skips_stored_usage_and_fails_on_negative_cost(spark):
    start = dt.datetime(2025, 6, 1, 8, 0, 0)
    end = dt.datetime(2025, 6, 1, 8, 1, 0)
    core = spark.createDataFrame(
        [(10, "+27600000001", "VOICE", start, end, Decimal("60"), None, Decimal("1.00"), "OUTBOUND", start, "a.csv")],
        "cdr_id long, subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, "
        "call_end_time timestamp_ntz, call_duration_sec decimal(5,0), destination_number string, "
        "call_cost decimal(10,2), call_direction string, created_at timestamp_ntz, source_file_name string")
    schema = ("subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, "
              "call_end_time timestamp_ntz, call_duration_sec int, destination_number string, "
              "call_cost decimal(10,2), call_direction string, source_file_name string, line_no long")
    replay = spark.createDataFrame(
        [("+27600000001", "VOICE", start, end, 60, None, Decimal("1.00"), "OUTBOUND", "b.csv", 1),
         ("+27600000001", None, start, end, 60, None, Decimal("1.00"), "OUTBOUND", "b.csv", 2),
         ("+27600000001", "SMS", start, None, 0, None, Decimal("0.40"), "OUTBOUND", "b.csv", 3)], schema)
    merge = mg.merge_cdrs(core, replay, RUN)
    assert sorted((r.line_no, r.cdr_id) for r in merge.candidate.collect()) == [(2, 11), (3, 12)]
    assert merge.violations.isEmpty()
    poisoned = replay.union(spark.createDataFrame(
        [("+27600000001", "DATA", start, end, 5, None, Decimal("-1.00"), "OUTBOUND", "b.csv", 4)], schema))
    assert not mg.merge_cdrs(core, poisoned, RUN).violations.isEmpty()


def test_cascades_leave_no_orphans(spark):
    tariffs = spark.createDataFrame([(1001,), (1002,)], "plan_id long")
    plans = spark.createDataFrame([(1, 1001), (2, 1002), (3, 1002)], "subscriber_plan_id long, plan_id long")
    out = lc.delete_tariffs(tariffs, plans, spark.createDataFrame([(1002,)], "plan_id long"))
    assert sorted(r.subscriber_plan_id for r in out.deleted["subscriber_plan"].collect()) == [2, 3]
    assert out.survivors["subscriber_plan"].join(out.survivors["tariff_plan"], "plan_id", "left_anti").count() == 0
    invoices = spark.createDataFrame([(10,), (11,)], "invoice_id long")
    payments = spark.createDataFrame([(100, 10), (101, 11)], "payment_id long, invoice_id long")
    gone = lc.delete_invoices(invoices, payments, spark.createDataFrame([(10,)], "invoice_id long"))
    assert [r.payment_id for r in gone.deleted["payment"].collect()] == [100]
    assert [r.invoice_id for r in gone.survivors["invoice"].collect()] == [11]
