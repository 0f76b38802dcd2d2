"""One store through several jobs: resuming, and the laws that hold between its steps."""

from __future__ import annotations

from collections import Counter

import pytest

from randflow.plans.catch_up import catch_up, outstanding_files
from randflow.plans.cycle import bill_month, run_cycle
from randflow.schemas import SUBSCRIBER_PLAN_COLUMNS, SUBSCRIBER_COLUMNS, CDR_COLUMNS
from randflow.settings import RunSettings
from randflow.sources.store import Store
from randflow.sources.tables import TableSet

SETTINGS = RunSettings()


@pytest.fixture(scope="module")
def start(spark, data_root):
    return TableSet(spark, f"{data_root}/sf0.001")


def rows(df, columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_a_resumed_catch_up_leaves_the_same_store(spark, start, tmp_path):
    whole, parts = (Store(spark, f"file:{tmp_path}/{name}", start) for name in ("whole", "parts"))
    expected = rows(catch_up(whole), ["source_file_name", "accepted_rows", "rejected_rows", "unknown_rows", "merged_rows"])
    first = catch_up(parts, most_days=1)
    assert 0 < first.count() < sum(expected.values())
    # A stop inside a day leaves files that no version of the store names.
    spark.range(3).write.parquet(f"{tmp_path}/parts/runs/load-20250701-1/tagged/cdr")
    resumed = Store(spark, f"file:{tmp_path}/parts", start)
    assert rows(catch_up(resumed), ["source_file_name", "accepted_rows", "rejected_rows", "unknown_rows", "merged_rows"]) == expected
    for name, columns in (("subscriber", SUBSCRIBER_COLUMNS), ("subscriber_plan", SUBSCRIBER_PLAN_COLUMNS), ("call_detail_record", CDR_COLUMNS)):
        assert rows(whole.tables().table(name), columns) == rows(resumed.tables().table(name), columns), name
    names = {r.source_file_name for r in outstanding_files(start).collect()}
    assert {name for name, *_ in expected} == names
    assert rows(catch_up(resumed), ["source_file_name"]) == Counter((name,) for name in names)
    clean = {r.source_file_name for r in catch_up(resumed).where("rejected_rows = 0").collect()}
    left = {r.source_file_name for r in outstanding_files(resumed.tables()).collect()}
    assert left == names - clean


def test_only_one_job_publishes_a_version(spark, start, tmp_path):
    one, other = (Store(spark, f"file:{tmp_path}/store", start) for _ in range(2))
    one.publish("a", {}, {})
    with pytest.raises(RuntimeError, match="another job"):
        other.publish("b", {}, {})
    assert Store(spark, f"file:{tmp_path}/store", start).state["steps"] == ["a"]


def test_the_cycle_loses_no_money_and_bills_once(spark, start, tmp_path):
    store = Store(spark, f"file:{tmp_path}/store", start)
    result = run_cycle(store, SETTINGS)
    got = result.collect()
    assert len(got) == store.tables().invoice.count() and any(r.is_new for r in got)
    before = start.invoice.selectExpr("sum(total_amount_due)").first()[0]
    assert before == sum(r.total_amount_due + r.paid_amount for r in got if not r.is_new)
    assert all(r.paid_amount == 0 and r.status == "UNPAID" for r in got if r.is_new)
    tables = store.tables()
    for name, key in (("invoice", "invoice_id"), ("notification", "notification_id"), ("call_detail_record", "cdr_id")):
        assert tables.table(name).count() == tables.table(name).select(key).distinct().count(), name
    assert bill_month(Store(spark, f"file:{tmp_path}/store", start), SETTINGS, "bill-again") == 0
