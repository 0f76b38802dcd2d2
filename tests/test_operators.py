"""Hand-made cases for the operators, on small DataFrames built here.

All names, numbers and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from randflow.functions.columns import bill_message, payment_message
from randflow.operators import billing as bl
from randflow.operators import payments as pm
from randflow.operators.keys import assign_ids
from randflow.operators.staging import stage_cdrs
from randflow.schemas import CDR_FEED, TARIFF_FEED
from randflow.sources.feeds import read_feed_files, scan_feed

D = Decimal
T0 = dt.datetime(2025, 6, 1, 9, 0, 0)
INVOICE_SCHEMA = "invoice_id long, total_amount_due decimal(12,2), status string"
REQUEST_SCHEMA = ("invoice_id long, payment_date timestamp_ntz, payment_amount decimal(12,2), "
                  "payment_method string, payment_seq long")


def sequential_outcomes(invoices, requests):
    """The payment rules applied one request at a time, as a plain loop."""
    state = {i: [bal, st] for i, bal, st in invoices}
    out = {}
    for inv, when, amount, method, seq in sorted(requests, key=lambda r: (r[0], r[1], r[4])):
        if inv not in state:
            out[seq] = ("NO_INVOICE", None)
            continue
        bal, st = state[inv]
        amt = None if amount is None else amount.quantize(D("0.01"), rounding=ROUND_HALF_UP)
        if st == "PAID":
            outcome = "ALREADY_PAID"
        elif amt is None or amt <= 0:
            outcome = "BAD_AMOUNT"
        elif method is not None and len(method) > 20:
            outcome = "BAD_METHOD"
        elif amt > bal:
            outcome = "OVERPAYMENT"
        else:
            outcome = "ACCEPTED"
            bal = bal - amt
            st = "PAID" if bal == 0 else "PARTIALLY_PAID"
            state[inv] = [bal, st]
        out[seq] = (outcome, bal)
    return out


def run_fold(spark, invoices, requests, fold_limit):
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    req = spark.createDataFrame(requests, REQUEST_SCHEMA)
    rows = pm.record_payments(req, inv, fold_limit=fold_limit, partitions=4).collect()
    return {r.payment_seq: (r.outcome, r.balance_after) for r in rows}


@pytest.mark.parametrize("fold_limit", [pm.FOLD_GROUP_LIMIT, 0])
def test_refused_payment_leaves_balance_for_a_smaller_one(spark, fold_limit):
    invoices = [(1, D("10.00"), "UNPAID")]
    requests = [(1, T0 + dt.timedelta(hours=h), D(a), "CARD", s)
                for s, (h, a) in enumerate([(0, "4"), (1, "7"), (2, "6"), (3, "1")], start=1)]
    got = run_fold(spark, invoices, requests, fold_limit)
    assert [got[s][0] for s in (1, 2, 3, 4)] == ["ACCEPTED", "OVERPAYMENT", "ACCEPTED", "ALREADY_PAID"]
    assert got[3][1] == D("0.00")


@pytest.mark.parametrize("fold_limit", [pm.FOLD_GROUP_LIMIT, 0])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_payment_fold_matches_sequential_loop(spark, fold_limit, seed):
    rng = random.Random(seed)
    invoices = [(i, D(rng.choice(["0.00", "10.00", "57.35", "250.00", "999.99"])),
                 rng.choice(["UNPAID", "UNPAID", "PARTIALLY_PAID", "PAID", None])) for i in range(1, 9)]
    requests = []
    for seq in range(1, 160):
        inv = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99])    # invoice 1 is hot; 99 does not exist
        amount = rng.choice([None, D("0"), D("-3"), D("0.5"), D("1.25"), D("3"), D("7.777"), D("25"), D("120")])
        method = rng.choice(["CARD", "EFT", "A" * 21, None])
        when = T0 + dt.timedelta(minutes=rng.choice([0, 0, 5, 30, 60]))   # ties in time are common
        requests.append((inv, when, amount, method, seq))
    expected = sequential_outcomes([(i, b, s) for i, b, s in invoices], requests)
    assert run_fold(spark, invoices, requests, fold_limit) == expected


def test_settled_balance_plus_payments_equals_stored(spark):
    invoices = [(1, D("50.00"), "UNPAID"), (2, D("20.00"), "UNPAID")]
    requests = [(1, T0, D("20"), "CARD", 1), (1, T0, D("30"), "CARD", 2), (2, T0, D("5"), "EFT", 3)]
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    outcomes = pm.record_payments(spark.createDataFrame(requests, REQUEST_SCHEMA), inv)
    settled = {r.invoice_id: r for r in pm.settle_invoices(inv, outcomes).collect()}
    assert settled[1].status == "PAID" and settled[1].total_amount_due == D("0.00")
    assert settled[2].status == "PARTIALLY_PAID" and settled[2].total_amount_due == D("15.00")
    for r in settled.values():
        assert r.original_balance == r.total_amount_due + r.accepted_total


def test_rating_rounds_minutes_up_once_on_the_total(spark):
    inputs = spark.createDataFrame(
        [("+27600000001", 1, "ACTIVE", 1001, D("0.50"), D("0.10"), D("0.05"), None),
         ("+27600000002", 2, "ACTIVE", 1001, D("0.50"), D("0.10"), D("0.05"), None)],
        "msisdn string, subscriber_id long, status string, plan_id long, call_rate_per_minute decimal(10,2), "
        "sms_rate_per_message decimal(10,2), data_rate_per_mb decimal(10,2), reason string")
    totals = spark.createDataFrame([("+27600000001", 61, 70, 1), ("+27600000002", 30, 0, 0)],
                                   "msisdn string, voice_secs long, data_mb long, sms_count long")
    rated = {r.msisdn: r for r in bl.rate(inputs, totals).collect()}
    assert rated["+27600000001"].amount == D("4.60")
    assert rated["+27600000002"].amount == D("0.50")      # three 10 s calls bill one minute


def test_usage_window_stops_at_midnight_of_the_last_day(spark):
    first, last = bl.usage_window(dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    cdrs = spark.createDataFrame(
        [("+27600000001", "SMS", dt.datetime(2025, 6, 30, 0, 0, 0), D("0")),
         ("+27600000001", "SMS", dt.datetime(2025, 6, 30, 0, 0, 1), D("0"))],
        "subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, call_duration_sec decimal(5,0)")
    billed = cdrs.where(F.col("call_start_time").between(F.lit(str(first)).cast("timestamp_ntz"),
                                                         F.lit(str(last)).cast("timestamp_ntz")))
    assert bl.usage_totals(billed).collect()[0].sms_count == 1


def test_latest_plan_prefers_dated_end_on_equal_starts(spark):
    plans = spark.createDataFrame(
        [(1, "+27600000001", 1001, dt.date(2025, 1, 1), None),
         (2, "+27600000001", 1002, dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
         (3, "+27600000001", 1003, dt.date(2024, 1, 1), None),
         (4, "+27600000002", 1001, dt.date(2025, 7, 1), None),
         (5, "+27600000002", 1002, dt.date(2025, 7, 1), None)],
        "subscriber_plan_id long, subscriber_msisdn string, plan_id long, plan_start_date date, plan_end_date date")
    rows = {r.subscriber_plan_id: r.tied for r in bl.latest_plan(plans).collect()}
    assert rows == {2: False, 4: True, 5: True}


def test_messages_are_padded_like_the_fixed_formats(spark):
    row = spark.range(1).select(
        bill_message(F.lit("2025-06-01").cast("date"), F.lit(D("4.60")).cast("decimal(12,2)"),
                     F.lit("2025-07-14").cast("date")).alias("bill"),
        payment_message(F.lit(D("4.60")).cast("decimal(12,2)")).alias("pay"),
        bill_message(F.lit("2025-06-01").cast("date"), F.lit(D("1234567.00")).cast("decimal(12,2)"),
                     F.lit("2025-07-14").cast("date")).alias("big")).first()
    assert row.bill == "Your bill for June      2025 is R       4.60. Due date: 14-Jul-2025"
    assert row.pay == "Payment received: R    4.60 Thank you :)"
    assert "R###########." in row.big


def test_scan_sets_aside_lines_it_cannot_type(spark):
    cols = CDR_FEED.names + ["line_no"]
    good = ["+27600000001", "VOICE", "2025-06-01 10:00:00", "2025-06-01 10:01:00", " 60.4 ", None, "1.255",
            "OUTBOUND", "cdr_data_20250701.csv"]
    bad_date = list(good)
    bad_date[2] = "2025-02-30 10:00:00"          # not on the calendar
    unpadded = list(good)
    unpadded[2] = "2025-6-1 10:00:00"
    sci = list(good)
    sci[4] = "1e3"                               # not a plain decimal
    missing = list(good)
    missing[0] = None                            # required number absent
    rows = [tuple(r + [i]) for i, r in enumerate([good, bad_date, unpadded, sci, missing], start=1)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols[:-1]) + ", line_no long")
    scan = scan_feed(raw, CDR_FEED)
    assert [r.line_no for r in scan.rows.collect()] == [1]
    assert sorted(r.line_no for r in scan.malformed.collect()) == [2, 3, 4, 5]
    staged = stage_cdrs(scan.rows).first()
    assert staged.accepted and staged.call_duration_sec == 60 and staged.call_cost == D("1.26")


def test_first_failing_cdr_rule_wins(spark):
    raw = spark.createDataFrame(
        [("+27600000001", "FAX", dt.datetime(2025, 6, 1), None, D("-1"), None, None, "INBOUND", "f.csv", 1),
         ("+27600000001", None, dt.datetime(2025, 6, 1), None, None, None, None, None, "f.csv", 2),
         ("+27600000001", "SMS", dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1), D("0"), None, None,
          "OUTBOUND", "f.csv", 3),
         ("+27600000001", "DATA", dt.datetime(2025, 6, 1), None, D("100000"), None, None, "OUTBOUND", "f.csv", 4)],
        "subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, call_end_time timestamp_ntz, "
        "call_duration_sec decimal(38,10), destination_number string, call_cost decimal(38,10), "
        "call_direction string, source_file_name string, line_no long")
    got = {r.line_no: (r.accepted, r.error_code) for r in stage_cdrs(raw).collect()}
    assert got == {1: (False, -20003), 2: (True, None), 3: (False, -20006), 4: (False, -1438)}


def test_tariff_amounts_round_half_up_and_overflow_is_malformed(spark):
    cols = TARIFF_FEED.names
    line = ["1018", "Half Cent", None, "19.995", "0.125", "0.10", "0.01", "100", "100", "100",
            "2025-01-01", None, "t.csv"]
    huge = list(line)
    huge[3] = "123456789.00"
    raw = spark.createDataFrame([tuple(line + [1]), tuple(huge + [2])],
                                ", ".join(f"{c} string" for c in cols) + ", line_no long")
    scan = scan_feed(raw, TARIFF_FEED)
    row = scan.rows.first()
    assert row.monthly_fee == D("20.00") and row.call_rate_per_minute == D("0.13")
    assert [r.line_no for r in scan.malformed.collect()] == [2]


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("source_file_name"),
                                     F.col("id").alias("line_no"))
    one = {(r.source_file_name, r.line_no): r.cdr_id
           for r in assign_ids(df.repartition(1), "cdr_id", ["source_file_name", "line_no"], 100).collect()}
    many = {(r.source_file_name, r.line_no): r.cdr_id
            for r in assign_ids(df.repartition(13), "cdr_id", ["source_file_name", "line_no"], 100).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(101, 5101))


def test_ids_run_the_plan_of_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(0, 1000, 1, 4).mapInPandas(counted, "id long")
    numbered = assign_ids(rows, "row_id", ["id"])
    assert [r.row_id for r in numbered.orderBy("id").collect()] == list(range(1, 1001))
    assert read.value == 1000


def test_csv_feed_files_get_line_numbers(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    lines = ["subscriber_msisdn,call_type,call_start_time,call_end_time,call_duration_sec,destination_number,"
             "call_cost,call_direction,source_file_name"]
    for i in range(1, 301):
        lines.append(f'+276000{i:05d},VOICE,2025-06-01 10:00:00,2025-06-01 10:01:00,60,"+27 1, quoted",0.95,'
                     f"OUTBOUND,cdr_data_20250701.csv")
    (folder / "cdr_data_20250701.csv").write_text("\n".join(lines) + "\n")
    raw = read_feed_files(spark, str(folder), CDR_FEED, glob="cdr_data_*.csv")
    rows = raw.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 301))
    assert rows[0].subscriber_msisdn == "+27600000001" and rows[0].destination_number == "+27 1, quoted"
