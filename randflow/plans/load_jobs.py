"""Load jobs over a store folder: ``job(spark, tables_dir)``.

Staging, merges into core, history, the daily end-to-end load and the
restart-safe list of files still to load. Jobs that must write use a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.operators import merge as mg
from randflow.operators.defaults import apply_defaults as fill
from randflow.operators.differences import changed_values, history_gaps
from randflow.operators.history import history_rows, store_history
from randflow.plans.catch_up import outstanding_files
from randflow.plans.core import merge_all
from randflow.plans.daily import run_daily_load
from randflow.plans.staging import (LOAD_ORDER, STAGING_TABLES, empty_staging, load_staging as stage_run,
                                    stage_feeds)
from randflow.schemas import CDR_FEED, HISTORY_COLUMNS
from randflow.session import new_work_dir
from randflow.settings import RunSettings
from randflow.sources.storage import append_cdrs_by_month
from randflow.sources.store import SNAPSHOT_COLUMNS
from randflow.sources.tables import TableSet

CHANGE_STAMPS = ("created_at", "created_by", "updated_at", "updated_by")
SETTINGS = RunSettings()
RUN, USER = SETTINGS.load_time, SETTINGS.load_user


def _accepted(staged, feed: str) -> DataFrame:
    return staged.tagged(feed).where(F.col("accepted"))


def _merged_parents(spark: SparkSession, tables: TableSet, staged, out_dir: str):
    subs = mg.settle(spark, mg.merge_subscribers(tables.subscriber, _accepted(staged, "subscriber"), RUN, USER),
                     tables.subscriber, f"{out_dir}/subscriber")
    tariffs = mg.settle(spark, mg.merge_tariffs(tables.tariff_plan, _accepted(staged, "tariff_plan"), RUN, USER),
                        tables.tariff_plan, f"{out_dir}/tariff_plan")
    return subs, tariffs


def merge_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next subscriber snapshot after upserting staged subscribers, with each row's change."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    out = mg.settle(spark, mg.merge_subscribers(tables.subscriber, _accepted(staged, "subscriber"), RUN, USER),
                    tables.subscriber, f"{(out_dir := new_work_dir(spark, 'merge-subscriber'))}/subscriber")
    store_history(history_rows(out.changes, "subscriber", "change", RUN, USER), f"{out_dir}/subscriber_hist")
    return out.snapshot


def merge_tariffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next tariff snapshot after upserting staged tariffs, with each row's change."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    out = mg.settle(spark, mg.merge_tariffs(tables.tariff_plan, _accepted(staged, "tariff_plan"), RUN, USER),
                    tables.tariff_plan, f"{new_work_dir(spark, 'merge-tariff')}/tariff_plan")
    return out.snapshot


def _plan_merge(spark: SparkSession, tables_dir: str) -> mg.MergeOutcome:
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    out_dir = new_work_dir(spark, "merge-plan")
    subs, tariffs = _merged_parents(spark, tables, staged, out_dir)
    merge = mg.merge_subscriber_plans(tables.subscriber_plan, _accepted(staged, "subscriber_plan"),
                                      subs.snapshot, tariffs.snapshot, RUN, USER)
    out = mg.settle(spark, merge, tables.subscriber_plan, f"{out_dir}/subscriber_plan")
    store_history(history_rows(out.changes, "subscriber_plan", "change", RUN, USER), f"{out_dir}/subscriber_plan_hist")
    return out


def merge_subscriber_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next enrolment snapshot after upserting staged enrolments, with each row's change."""
    return _plan_merge(spark, tables_dir).snapshot


def _cdr_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    merge = mg.merge_cdrs(tables.call_detail_record, _accepted(staged, "cdr"), RUN)
    out_dir = new_work_dir(spark, "merge-cdr")
    merge.candidate.write.mode("overwrite").parquet(f"{out_dir}/inserted")
    inserted = spark.read.parquet(f"{out_dir}/inserted")
    if not merge.check(inserted).isEmpty():
        return inserted.limit(0)
    append_cdrs_by_month(inserted, f"{out_dir}/call_detail_record")
    store_history(history_rows(inserted, "call_detail_record", "INSERT", RUN, USER), f"{out_dir}/call_detail_record_hist")
    return inserted


def merge_cdrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged CDRs inserted into core: those core does not hold yet."""
    return _cdr_inserts(spark, tables_dir).select(
        "source_file_name", "line_no", "subscriber_msisdn", "call_type", "call_start_time",
        "call_end_time", "call_duration_sec", "call_cost")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new cdr_id of every inserted CDR: dense above the stored maximum."""
    return _cdr_inserts(spark, tables_dir).select("source_file_name", "line_no", "cdr_id")


def cdr_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One INSERT history row per CDR the merge adds."""
    return history_rows(_cdr_inserts(spark, tables_dir), "call_detail_record", "INSERT", RUN, USER)


def subscriber_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per subscriber the merge inserts or updates, with the new values."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    out_dir = new_work_dir(spark, "subscriber-history")
    out = mg.settle(spark, mg.merge_subscribers(tables.subscriber, _accepted(staged, "subscriber"), RUN, USER),
                    tables.subscriber, f"{out_dir}/subscriber")
    store_history(history_rows(out.changes, "subscriber", "change", RUN, USER), f"{out_dir}/subscriber_hist")
    return spark.read.parquet(f"{out_dir}/subscriber_hist").drop("audit_id")


def subscriber_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per enrolment the merge inserts or updates, with the new values."""
    return history_rows(_plan_merge(spark, tables_dir).changes, "subscriber_plan", "change", RUN, USER)


def merge_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that pass staging but would make their table's core merge fail."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    tariffs = _accepted(staged, "tariff_plan")
    negative = F.lit(False)
    for c in ["monthly_fee", "call_rate_per_minute", "sms_rate_per_message", "data_rate_per_mb"]:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    for c in mg.TARIFF_LIMITS:
        negative = negative | F.coalesce(F.round(F.col(c), 0) < 0, F.lit(False))
    rows = [
        tariffs.where(negative).select(F.lit("tariff_plan").alias("table_name"), "source_file_name", "line_no",
                                       F.lit("negative_value").alias("rule")),
        tariffs.where(F.octet_length("plan_name") > 50).select(
            F.lit("tariff_plan").alias("table_name"), "source_file_name", "line_no",
            F.lit("plan_name_length").alias("rule")),
    ]
    candidate = mg.merge_tariffs(tables.tariff_plan, tariffs, RUN, USER).candidate
    holders = candidate.select("plan_name", F.col("plan_id").alias("_holder"))
    rows.append(tariffs.join(holders, "plan_name").where(F.col("_holder") != F.col("staged_plan_id")).select(
        F.lit("tariff_plan").alias("table_name"), "source_file_name", "line_no",
        F.lit("plan_name_taken").alias("rule")).distinct())
    plans = _accepted(staged, "subscriber_plan").withColumnRenamed("plan_id", "_text_plan_id").withColumnRenamed(
        "staged_plan_id", "plan_id")
    counts = plans.groupBy(*mg.PLAN_KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    stored = tables.subscriber_plan.select(*mg.PLAN_KEY).distinct()
    rows.append(plans.join(counts, mg.PLAN_KEY, "left_semi").join(stored, mg.PLAN_KEY, "left_semi").select(
        F.lit("subscriber_plan").alias("table_name"), "source_file_name", "line_no",
        F.lit("multiple_match").alias("rule")))
    fresh = mg.new_cdrs(tables.call_detail_record, _accepted(staged, "cdr"))
    rows.append(fresh.where(F.col("call_cost") < 0).select(
        F.lit("call_detail_record").alias("table_name"), "source_file_name", "line_no",
        F.lit("negative_cost").alias("rule")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def load_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the run date's four feed files; return the five import-log summaries."""
    run = stage_run(spark, TableSet(spark, tables_dir), new_work_dir(spark, "staging"), SETTINGS, truncate=True)
    return run.summaries.select("source_file", "record_count", "error_count", "status")


def _staged_tables(run) -> dict[str, DataFrame]:
    return {feed: run.staging[feed] for feed in LOAD_ORDER}


def load_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the run date's files, merge them into core and return the core summaries."""
    tables = TableSet(spark, tables_dir)
    out_dir = new_work_dir(spark, "core-load")
    staged = stage_run(spark, tables, out_dir, SETTINGS, truncate=True)
    core = merge_all(spark, tables, _staged_tables(staged), out_dir, SETTINGS)
    if not core.failed:
        empty_staging(spark, out_dir)
    return core.summaries.select("source_file", "record_count", "error_count", "status")


def load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored subscriber, tariff and enrolment value that the run date's load changed.

    Also writes ``history_gap``: changed rows without a history row, and
    history rows that differ from the new snapshot.
    """
    tables = TableSet(spark, tables_dir)
    out_dir = new_work_dir(spark, "load-changes")
    staged = stage_run(spark, tables, out_dir, SETTINGS, truncate=True)
    core = merge_all(spark, tables, _staged_tables(staged), out_dir, SETTINGS)
    for table, key in (("subscriber", "msisdn"), ("tariff_plan", "plan_id"), ("subscriber_plan", "subscriber_plan_id")):
        after = getattr(core, table).snapshot
        compared = [c for c in SNAPSHOT_COLUMNS[table] if c != key and c not in CHANGE_STAMPS]
        changed_values(tables.table(table), after, key, compared).select(F.lit(table).alias("table_name"), "*").write.mode(
            "append").parquet(f"{out_dir}/load_change")
        if table in core.history:
            changed = spark.read.parquet(f"{out_dir}/load_change").where(F.col("table_name") == table)
            captured = [c for c in HISTORY_COLUMNS[table] if c in after.columns]
            history_gaps(changed, spark.read.parquet(f"{out_dir}/{table}_hist"), after, key, captured).select(
                F.lit(table).alias("table_name"), "*").write.mode("append").parquet(f"{out_dir}/history_gap")
    return spark.read.parquet(f"{out_dir}/load_change")


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the run date's files that are not yet archived, then archive the clean ones."""
    run = run_daily_load(spark, TableSet(spark, tables_dir), new_work_dir(spark, "daily-load"), SETTINGS)
    return run.files


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed file not yet archived cleanly, with its line count."""
    return outstanding_files(TableSet(spark, tables_dir))


def subscriber_and_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoke counts of a load: active subscribers, staged CDRs of the run date, core CDRs."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    active = tables.subscriber.where(F.col("status") == "ACTIVE").agg(F.count(F.lit(1)).alias("value"))
    run_file = SETTINGS.feed_file(CDR_FEED.feed)
    staged_cdrs = staged.cdrs.where(F.col("accepted") & (F.col("source_file_name") == run_file)).agg(
        F.count(F.lit(1)).alias("value"))
    core = tables.call_detail_record.agg(F.count(F.lit(1)).alias("value"))
    return (active.select(F.lit("active_subscribers").alias("metric"), "value")
            .unionByName(staged_cdrs.select(F.lit("staged_cdrs").alias("metric"), "value"))
            .unionByName(core.select(F.lit("core_cdrs").alias("metric"), "value")))


def refresh_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging row counts after a replacing load, an appending load, and a core load.

    The core load starts from staging replaced once more. It empties staging
    only if every merge succeeded; else the rows stay for the next load.
    """
    tables = TableSet(spark, tables_dir)
    out_dir = new_work_dir(spark, "refresh-staging")

    def counts(step: str) -> DataFrame:
        parts = [spark.read.parquet(f"{out_dir}/staging/{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(t).alias("staging_table"), "rows") for t in STAGING_TABLES.values()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("append").parquet(f"{out_dir}/staging_counts")

    stage_run(spark, tables, out_dir, SETTINGS, truncate=True)
    counts("replace")
    stage_run(spark, tables, out_dir, SETTINGS, truncate=False)
    counts("append")
    staged = stage_run(spark, tables, out_dir, SETTINGS, truncate=True)
    if not merge_all(spark, tables, _staged_tables(staged), out_dir, SETTINGS).failed:
        empty_staging(spark, out_dir)
    counts("after_core_load")
    return spark.read.parquet(f"{out_dir}/staging_counts")


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every accepted subscriber and CDR line, with the columns that their writer omits filled in.

    A subscriber line gives a subscriber without a status and a notification
    without status and time; a CDR line gives usage without a creation time.
    """
    staged = stage_feeds(TableSet(spark, tables_dir))
    line = ["source_file_name", "line_no"]
    subscribers = _accepted(staged, "subscriber").select("msisdn", *line)
    usage = _accepted(staged, "cdr").select(F.col("subscriber_msisdn").alias("msisdn"), *line)

    def filled(rows: DataFrame, table: str, written: str) -> DataFrame:
        out = fill(rows, table, SETTINGS.load_time, USER)
        return out.select(F.lit(table).alias("table_name"), "msisdn", *line, F.col(written).alias("written_at"), *[
            F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in ("status", "created_by")])

    return filled(subscribers, "subscriber", "created_at").unionByName(
        filled(subscribers, "notification", "sent_date")).unionByName(filled(usage, "call_detail_record", "created_at"))
