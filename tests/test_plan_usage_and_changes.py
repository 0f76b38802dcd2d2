"""Usage by plan, allowance alerts and value changes on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from randflow.operators.differences import changed_values, differing_buckets, history_gaps
from randflow.streaming import allowances as al

MAY = dt.datetime(2025, 5, 1)


def test_changed_values_equal_a_plain_comparison(spark):
    draw = random.Random(4)
    before = {i: (draw.choice([None, "a", "A ", "b"]), Decimal(draw.randrange(4)), dt.date(2025, 1, 1 + draw.randrange(3))) for i in range(900)}
    after = dict(before)
    for i in draw.sample(range(900), 25):
        after[i] = (draw.choice([None, "a", "A ", "b"]), Decimal(draw.randrange(4)), dt.date(2025, 1, 1 + draw.randrange(3)))
    after.pop(7), after.update({1000: ("new", Decimal(1), None)})
    schema = "id long, name string, fee decimal(10,2), since date"
    old, new = [spark.createDataFrame([(k, *v) for k, v in side.items()], schema) for side in (before, after)]
    columns = ["name", "fee", "since"]

    def shown(value):
        return f"{value:.2f}" if isinstance(value, Decimal) else None if value is None else str(value)

    want = {(str(k), c, shown(a), shown(b)) for k in before.keys() & after.keys()
            for c, a, b in zip(columns, before[k], after[k]) if a != b}
    assert {tuple(r) for r in changed_values(old, new, "id", columns).collect()} == want and want
    assert differing_buckets(old, old, "id", columns, 14).isEmpty()
    planted = old.where("id <> 5").unionByName(old.where("id = 5").selectExpr("id", "'x' as name", "fee", "since"))
    assert differing_buckets(old, planted, "id", columns, 14).count() == 1
    assert changed_values(old.limit(0), new, "id", columns).isEmpty()


def test_history_gaps_name_missing_and_stale_rows(spark):
    snapshot = spark.createDataFrame([(1, "new"), (2, None), (3, "c")], "id long, name string")
    history = spark.createDataFrame([(2, None, "UPDATE"), (3, "stale", "INSERT")], "id long, name string, change_type string")
    changed = spark.createDataFrame([("1",), ("2",), ("2",)], "row_key string")
    got = {tuple(r) for r in history_gaps(changed, history, snapshot, "id", ["id", "name"]).collect()}
    assert got == {("1", "CHANGE_WITHOUT_HISTORY"), ("3", "HISTORY_DIFFERS")}


def test_late_usage_and_a_restart_move_alerts_to_the_right_time(spark, tmp_path):
    limits = spark.createDataFrame([("a", 1, "VOICE", 100), ("a", 1, "SMS", 1), ("b", 2, "VOICE", 100)],
                                   "subscriber_msisdn string, plan_id long, allowance string, allowed long")

    def run(name: str, batches: list[list[tuple]]) -> dict:
        drop, out = f"{tmp_path}/{name}/drop", f"{tmp_path}/{name}"
        for rows in batches:
            spark.createDataFrame([(n, k, MAY + dt.timedelta(hours=h), None if d is None else Decimal(d)) for n, k, h, d in rows],
                                  al.CDR_SCHEMA).coalesce(1).write.mode("append").parquet(drop)
            stream = spark.readStream.schema(al.CDR_SCHEMA).parquet(drop)
            al.start_alerts(stream, limits, out, f"{out}/checkpoint").awaitTermination()
        return {(r.subscriber_msisdn, r.call_month, r.allowance): (r.crossed_at - MAY) / dt.timedelta(hours=1)
                for r in al.current_alerts(spark, out).collect()}

    first = [("a", "VOICE", 1, 60), ("a", "VOICE", 50, 40), ("a", "VOICE", 70, 1), ("b", "VOICE", 1, 100), ("a", "SMS", 3, None)]
    late = [("a", "VOICE", 30, 10), ("a", "SMS", 3, None), ("a", "voice", 1, 900), ("b", "VOICE", 800, 99), ("b", "VOICE", 2, None)]
    assert run("early", [first]) == {("a", "2025-05", "VOICE"): 70}
    moved = {("a", "2025-05", "VOICE"): 50, ("a", "2025-05", "SMS"): 3}
    assert run("restarted", [first, late]) == moved == run("reversed", [late, first])
