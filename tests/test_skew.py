"""A number or invoice holding a third of all rows: results stay exact, work is split.

All numbers, invoices and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from randflow.operators import billing as bl
from randflow.operators import payments as pm
from randflow.operators.staging import split_known
from randflow.plans.staging import StagingAborted, load_staging
from randflow.sources.tables import TableSet
from tests.test_operators import INVOICE_SCHEMA, REQUEST_SCHEMA, sequential_outcomes

HOT = "+27612345677"


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_usage(spark, rows=300_000):
    return spark.range(0, rows).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT))
         .otherwise(F.concat(F.lit("+2760"), F.lpad((F.col("id") % 5000).cast("string"), 7, "0")))
         .alias("subscriber_msisdn"),
        F.when(F.col("id") % 2 == 0, F.lit("VOICE")).otherwise(F.lit("SMS")).alias("call_type"),
        (F.col("id") % 100).cast("decimal(5,0)").alias("call_duration_sec"))


def test_hot_number_partition_is_split_in_the_known_subscriber_join(spark):
    usage = skewed_usage(spark)
    known = spark.range(0, 5000).select(
        F.concat(F.lit("+2760"), F.lpad(F.col("id").cast("string"), 7, "0")).alias("msisdn")).union(
        spark.createDataFrame([(HOT,)], "msisdn string"))
    tiny = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, **tiny):
        kept, _ = split_known(usage, known)
        assert len(kept.collect()) == 300_000
        plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


def test_hot_number_usage_totals_are_exact(spark):
    usage = skewed_usage(spark)
    totals = {r.msisdn: r for r in bl.usage_totals(usage).collect()}
    hot = totals[HOT]
    ids = range(0, 300_000, 3)
    assert hot.voice_secs == sum(i % 100 for i in ids if i % 2 == 0)
    assert hot.sms_count == sum(1 for i in ids if i % 2 == 1)


def test_hot_invoice_payments_match_sequential_loop(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2025, 7, 1, 8, 0, 0)
    invoices = [(i, Decimal(rng.choice(["120.00", "57.35", "999.99", "0.00"])), "UNPAID") for i in range(1, 41)]
    invoices[0] = (1, Decimal("250000.00"), "UNPAID")
    requests = []
    for seq in range(1, 1501):
        inv = 1 if seq % 3 == 0 else rng.randint(2, 40)           # invoice 1 holds a third of the batch
        amount = Decimal(rng.choice(["0.5", "12.34", "50", "333.33", "-1", "7.125"]))
        requests.append((inv, t0 + dt.timedelta(minutes=rng.randint(0, 600)), amount, "CARD", seq))
    expected = sequential_outcomes(invoices, requests)
    inv_df = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    req_df = spark.createDataFrame(requests, REQUEST_SCHEMA)
    rows = pm.record_payments(req_df, inv_df, partitions=8).collect()     # default group limit
    assert {r.payment_seq: (r.outcome, r.balance_after) for r in rows} == expected
    assert sum(1 for r in requests if r[0] == 1) > pm.FOLD_GROUP_LIMIT


def test_empty_tariff_file_stops_the_load(spark, sf001, tmp_path):
    tables = TableSet(spark, sf001)
    empty = tables.table("tariff_feed").where(F.lit(False))
    with pytest.raises(StagingAborted) as failure:
        load_staging(spark, tables.with_tables(tariff_feed=empty), str(tmp_path))
    assert failure.value.code == -20002
    errors = spark.read.parquet(str(tmp_path / "log_errors"))
    tariff_errors = errors.where(F.col("affected_table") == "STAGING_TARIFF_PLAN")
    assert [(r.error_code, r.source_file) for r in tariff_errors.collect()] == [
        (-20002, "tariff_plan_data_20250701.csv")]
    assert not (tmp_path / "import_log").exists()
