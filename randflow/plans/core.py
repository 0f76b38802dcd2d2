"""Staging to core: four merges in order, history, summaries, staging cleanup.

Each table merges all or nothing and later tables still run when one fails;
every merge sees the parent snapshots as they stand after the earlier ones.
CDRs are append-only: new rows go to the month-partitioned store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.operators import merge as mg
from randflow.operators.history import history_rows, store_history
from randflow.settings import RunSettings
from randflow.sources.storage import append_cdrs_by_month
from randflow.sources.tables import TableSet

CORE_LABELS = {
    "subscriber": "STAGING_SUBSCRIBER",
    "tariff_plan": "STAGING_TARIFF_PLAN",
    "subscriber_plan": "STAGING_SUBSCRIBER_PLAN",
    "cdr": "STAGING_CDR",
}
PROCESSES = {
    "subscriber": "PKG_LOAD_CORE.P_LOAD_SUBSCRIBER",
    "tariff_plan": "PKG_LOAD_CORE.P_LOAD_TARIFF_PLAN",
    "subscriber_plan": "PKG_LOAD_CORE.P_LOAD_SUBSCRIBER_PLAN",
    "cdr": "PKG_LOAD_CORE.P_LOAD_CDR",
}


@dataclass
class CoreRun:
    subscriber: mg.MergeOutcome
    tariff_plan: mg.MergeOutcome
    subscriber_plan: mg.MergeOutcome
    cdr_inserts: DataFrame        # inserted CDRs (empty if the CDR merge failed)
    cdr_failed: bool
    summaries: DataFrame          # import-log rows of the merged tables and the total
    history: dict[str, DataFrame]

    @property
    def failed(self) -> list[str]:
        flags = {"subscriber": self.subscriber.failed, "tariff_plan": self.tariff_plan.failed,
                 "subscriber_plan": self.subscriber_plan.failed, "cdr": self.cdr_failed}
        return [t for t, bad in flags.items() if bad]


def merge_all(spark: SparkSession, core: TableSet, staging: dict[str, DataFrame], out_dir: str,
              settings: RunSettings = RunSettings(), usage_dir: str | None = None,
              stage_children: Callable[[DataFrame, DataFrame], dict[str, DataFrame]] | None = None) -> CoreRun:
    """Merge staged rows into the core tables of ``core``; write under the run folder ``out_dir``.

    ``staging`` maps subscriber, tariff_plan, subscriber_plan and cdr to the
    accepted staged rows. Writes ``core/<table>`` snapshots, new CDRs by month,
    ``<table>_hist``, ``log_errors`` and ``import_log``.

    New CDRs go to ``usage_dir`` if given. ``stage_children`` may give the
    enrolments and CDRs once subscribers and tariffs, its arguments, are merged.
    """
    run, user = settings.load_time, settings.load_user
    subs = mg.settle(spark, mg.merge_subscribers(core.subscriber, staging["subscriber"], run, user),
                     core.subscriber, f"{out_dir}/core/subscriber")
    tariffs = mg.settle(spark, mg.merge_tariffs(core.tariff_plan, staging["tariff_plan"], run, user),
                        core.tariff_plan, f"{out_dir}/core/tariff_plan")
    if stage_children:
        staging = staging | stage_children(subs.snapshot, tariffs.snapshot)
    plans = mg.settle(spark, mg.merge_subscriber_plans(core.subscriber_plan, staging["subscriber_plan"],
                                                       subs.snapshot, tariffs.snapshot, run, user),
                      core.subscriber_plan, f"{out_dir}/core/subscriber_plan")
    cdr_merge = mg.merge_cdrs(core.call_detail_record, staging["cdr"], run,
                              last_id=core.last_id("call_detail_record", "cdr_id"))
    cdr_merge.candidate.write.mode("overwrite").parquet(f"{out_dir}/cdr_candidate")
    inserts = spark.read.parquet(f"{out_dir}/cdr_candidate")
    cdr_failed = not cdr_merge.check(inserts).isEmpty()
    if cdr_failed:
        inserts = inserts.limit(0)
    else:
        append_cdrs_by_month(inserts, usage_dir or f"{out_dir}/core/call_detail_record")

    history = {
        "subscriber": history_rows(subs.changes, "subscriber", "change", run, user),
        "subscriber_plan": history_rows(plans.changes, "subscriber_plan", "change", run, user),
        "call_detail_record": history_rows(inserts, "call_detail_record", "INSERT", run, user),
    }
    for table, rows in history.items():
        store_history(rows, f"{out_dir}/{table}_hist")

    outcomes = {"subscriber": (subs.failed, subs.changes), "tariff_plan": (tariffs.failed, tariffs.changes),
                "subscriber_plan": (plans.failed, plans.changes), "cdr": (cdr_failed, inserts)}
    parts, errors = [], []
    for table, (failed, changes) in outcomes.items():
        if failed:
            errors.append(spark.range(1).select(
                F.lit(PROCESSES[table]).alias("process"), F.lit(CORE_LABELS[table]).alias("affected_table"),
                ts_lit(run).alias("error_time"), F.lit(None).cast("int").alias("error_code"),
                F.lit(f"Merge into {table} violates a core constraint; no rows changed").alias("error_message"),
                F.lit(None).cast("string").alias("raw_record"), F.lit(None).cast("string").alias("source_file"),
                F.lit(None).cast("bigint").alias("line_no")))
        else:
            parts.append(changes.agg(F.count(F.lit(1)).alias("record_count")).select(
                F.lit(CORE_LABELS[table]).alias("source_file"), ts_lit(run).alias("import_date"),
                F.col("record_count").cast("bigint"), F.lit(0).cast("bigint").alias("error_count"),
                F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error_message")))
    for e in errors:
        e.write.mode("append").parquet(f"{out_dir}/log_errors")
    failures = len(errors)
    per_table = None
    for p in parts:
        per_table = p if per_table is None else per_table.unionByName(p)
    if per_table is None:
        per_table = spark.createDataFrame([], "source_file string, import_date timestamp_ntz, record_count bigint, "
                                              "error_count bigint, status string, error_message string")
    per_table.write.mode("overwrite").parquet(f"{out_dir}/core_summary")
    per_table = spark.read.parquet(f"{out_dir}/core_summary")
    total = per_table.agg(F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("record_count")).select(
        F.lit("ALL_STAGING_TABLES").alias("source_file"), ts_lit(run).alias("import_date"), "record_count",
        F.lit(failures).cast("bigint").alias("error_count"),
        F.lit("SUCCESS" if failures == 0 else "PARTIAL_SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("error_message"))
    summaries = per_table.unionByName(total)
    summaries.write.mode("append").parquet(f"{out_dir}/import_log")
    return CoreRun(subs, tariffs, plans, inserts, cdr_failed, summaries, history)
