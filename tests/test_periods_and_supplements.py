"""Enrolment periods, mistyped numbers, supplementary charges and past states against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from randflow.operators.as_of import counts_at, versions_at
from randflow.operators.enrolments import one_edit_apart, overlaps_and_gaps
from randflow.operators.supplements import late_charges, supplements

DAY = dt.timedelta(days=1)


def test_overlaps_and_gaps_equal_a_count_of_every_day(spark):
    rng, first, rows = random.Random(3), dt.date(2025, 1, 1), []
    for number in range(60):
        for _ in range(rng.randint(0, 6)):
            start = first + DAY * rng.randint(0, 40)
            rows.append((f"+{number}", start, None if rng.random() < 0.15 else start + DAY * rng.randint(-2, 9)))
    rows += rows[:4]
    expected, horizon = set(), 80
    for number in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == number]
        days = [sum(s <= first + DAY * d and (e is None or e >= first + DAY * d) for _, s, e in own) for d in range(horizon)]
        covered = [d for d, n in enumerate(days) if n]
        kinds = ["OVERLAP" if n > 1 else "GAP" if not n and covered and covered[0] < d < covered[-1] else "" for d, n in enumerate(days)]
        at = 0
        while at < horizon:
            end = at
            while end < horizon and kinds[end] == kinds[at]:
                end += 1
            if kinds[at]:
                expected.add((number, kinds[at], first + DAY * at, None if end == horizon else first + DAY * (end - 1), max(days[at:end])))
            at = end
    got = overlaps_and_gaps(spark.createDataFrame(rows, "subscriber_msisdn string, plan_start_date date, plan_end_date date")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_numbers_one_edit_apart_equal_brute_force(spark):
    rng = random.Random(4)

    def made_up(size: int) -> set[str]:
        return {"".join(rng.choices("+12 ", k=rng.randint(1, 6))) for _ in range(size)}

    known, unknown = made_up(120), made_up(200)
    unknown -= known

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = {}
    for number in unknown:
        found = [k for k in known if near(number, k)]
        if found:
            expected[number] = (len(found), found[0] if len(found) == 1 else None)
    frames = [spark.createDataFrame([(n,) for n in numbers], "number string") for numbers in (unknown, known)]
    assert {r.number: (r.candidates, r.repaired) for r in one_edit_apart(*frames).collect()} == expected


def test_keys_of_known_numbers_are_not_sent_to_every_task(spark):
    # One number is far below any broadcast limit, so only the join's own demand keeps its keys apart.
    unknown, known = (spark.createDataFrame([(n,)], "number string") for n in ("+1234", "+1235"))
    found = one_edit_apart(unknown, known)
    assert [tuple(r) for r in found.collect()] == [("+1234", 1, "+1235")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_supplement_and_invoice_equal_one_rating(spark):
    # Two invoices of one number overlap; usage late for both goes to the lower id, and is charged once.
    t = dt.datetime
    subscribers = spark.createDataFrame([(1, "+1", "INACTIVE"), (2, "+2", "ACTIVE")], "subscriber_id long, msisdn string, status string")
    invoices = spark.createDataFrame(
        [(7, 1, dt.date(2025, 5, 1), dt.date(2025, 5, 31), t(2025, 6, 1)), (8, 1, dt.date(2025, 5, 20), dt.date(2025, 6, 10), t(2025, 6, 5)),
         (9, 2, dt.date(2025, 5, 1), dt.date(2025, 5, 31), t(2025, 6, 1))],
        "invoice_id long, subscriber_id long, billing_period_start date, billing_period_end date, generated_date timestamp_ntz")
    cdrs = spark.createDataFrame(
        [("+1", "VOICE", t(2025, 5, 2), 30, t(2025, 5, 2)), ("+1", "VOICE", t(2025, 5, 3), 30, t(2025, 6, 2)),
         ("+1", "SMS", t(2025, 5, 25), 0, t(2025, 6, 3)), ("+1", "SMS", t(2025, 5, 26), 0, t(2025, 7, 1)),
         ("+1", "DATA", t(2025, 5, 4), None, t(2025, 7, 1)), ("+1", "DATA", t(2025, 5, 31, 1), 5, t(2025, 7, 1)),
         ("+2", "SMS", t(2025, 5, 4), 0, t(2025, 7, 1))],
        "subscriber_msisdn string, call_type string, call_start_time timestamp_ntz, call_duration_sec int, created_at timestamp_ntz")
    plans = spark.createDataFrame([(1, "+1", 5, dt.date(2020, 1, 1), None)],
                                  "subscriber_plan_id long, subscriber_msisdn string, plan_id long, plan_start_date date, plan_end_date date")
    tariffs = spark.createDataFrame([(5, Decimal("1.00"), Decimal("0.10"), Decimal("0.50"))],
                                    "plan_id long, call_rate_per_minute decimal(10,2), sms_rate_per_message decimal(10,2), data_rate_per_mb decimal(10,2)")
    charges = late_charges(cdrs, subscribers, invoices)
    priced, unpriced = supplements(charges, subscribers, plans, tariffs)
    got = {r.invoice_id: (r.late_cdrs, r.on_time_amount, r.full_amount, r.supplement) for r in priced.collect()}
    # Invoice 7: both half minutes make one; the text message of 26 May is late for it, that of 25 May was on time for 8.
    # The data of 31 May 01:00 is past the end of 7 and late for 8.
    assert got == {7: (2, Decimal("1.00"), Decimal("1.10"), Decimal("0.10")), 8: (1, Decimal("0.10"), Decimal("2.60"), Decimal("2.50"))}
    assert [(r.invoice_id, r.reason) for r in unpriced.collect()] == [(9, "NO_PLAN")]
    assert late_charges(cdrs, subscribers, invoices, charges.select("invoice_id", "charged_until")).isEmpty()


def test_past_states_follow_the_history(spark):
    t = [dt.datetime(2025, 7, 1, hour) for hour in range(6)]
    start = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    history = spark.createDataFrame(
        [(1, "a2", "UPDATE", t[1]), (3, "c", "INSERT", t[1]), (3, "c2", "UPDATE", t[1]), (2, "b", "DELETE", t[2]), (2, "b3", "INSERT", t[4])],
        "id long, name string, change_type string, change_timestamp timestamp_ntz")
    moments = [t[0], t[1], t[3], t[4]]
    got = versions_at(start, history, "id", ["id", "name"], moments).collect()
    state = {m: {(r.id, r.name) for r in got if r.as_of == m} for m in moments}
    assert state == {t[0]: {(1, "a"), (2, "b")}, t[1]: {(1, "a2"), (2, "b"), (3, "c2")}, t[3]: {(1, "a2"), (3, "c2")},
                     t[4]: {(1, "a2"), (2, "b3"), (3, "c2")}}
    counts = counts_at(start.withColumn("g", F.lit(1)), history.withColumn("g", F.lit(1)), "g", moments, "n").collect()
    assert {r.as_of: r.n for r in counts} == {m: len(found) for m, found in state.items()}
