"""Jobs that carry one store through several steps, and reports on what it held.

Each takes the session and a folder of tables, and works on a new store in the
session's shared folder that starts from these tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.operators import lifecycle as lc
from randflow.operators.as_of import subscribers_at
from randflow.operators.enrolments import one_edit_apart, overlaps_and_gaps
from randflow.operators.history import history_rows, store_history
from randflow.operators.supplements import late_charges, supplements
from randflow.plans.catch_up import catch_up
from randflow.plans.cycle import load_files, run_cycle
from randflow.plans.feed_jobs import orphan_feed_rows
from randflow.plans.staging import stage_feeds
from randflow.session import new_work_dir, shared_dir
from randflow.settings import RunSettings
from randflow.sources.store import Store
from randflow.sources.tables import TableSet

SETTINGS = RunSettings()
PURGE_TIME = dt.datetime(2025, 7, 2)


def usage_to_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the day's files, bill the month from what was loaded, take the payments; lists all invoices."""
    return run_cycle(Store(spark, new_work_dir(spark, "cycle"), TableSet(spark, tables_dir)), SETTINGS)


def catch_up_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every outstanding feed file, day by day; tells what became of each file."""
    return catch_up(Store(spark, new_work_dir(spark, "catch-up"), TableSet(spark, tables_dir)), SETTINGS)


def core_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers before the day's load, after it, and after terminated ones are deleted the next day."""
    start = TableSet(spark, tables_dir)
    store = Store(spark, new_work_dir(spark, "as-of"), start)
    load_files(store, SETTINGS)
    loaded = store.tables()
    doomed = loaded.subscriber.where("status = 'TERMINATED'").select("subscriber_id", "msisdn")
    deleted = lc.cascade_delete(loaded.subscriber, loaded.subscriber_plan, loaded.call_detail_record, loaded.invoice, doomed).deleted
    run, history = store.new_run("delete-terminated"), {}
    for table, rows in deleted.items():
        store_history(history_rows(rows, table, "DELETE", PURGE_TIME, SETTINGS.load_user), f"{run}/{table}_hist")
        parts = [f"{run}/{table}_hist", *store.state["grown"].get(f"{table}_hist", [])]
        history[table] = spark.read.parquet(*parts)
    moments = [SETTINGS.load_time - dt.timedelta(seconds=1), SETTINGS.load_time, PURGE_TIME]
    return subscribers_at({table: start.table(table) for table in history}, history, moments)


def supplementary_bill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge usage that arrived after its invoice was issued; each usage row is charged once.

    Writes the supplements, with the time up to which they charge, and an
    error-log row for late usage that has no price.
    """
    tables, run = TableSet(spark, tables_dir), new_work_dir(spark, "supplements")
    charged = tables.table("supplement") if tables.holds("supplement") else None
    late_charges(tables.call_detail_record, tables.subscriber, tables.invoice, charged).write.parquet(f"{run}/late_charge")
    priced, unpriced = supplements(spark.read.parquet(f"{run}/late_charge"), tables.subscriber, tables.subscriber_plan,
                                   tables.tariff_plan)
    priced.join(tables.invoice.select("invoice_id", "billing_period_start", "billing_period_end"), "invoice_id").write.parquet(
        f"{run}/supplement")
    unpriced.select(
        F.lit("SUPPLEMENTARY_BILLING").alias("process"), F.lit("SUPPLEMENT").alias("affected_table"),
        ts_lit(SETTINGS.bill_time).alias("error_time"), F.lit(None).cast("int").alias("error_code"),
        F.concat_ws(" ", F.lit("Late usage without a price:"), "reason").alias("error_message"),
        F.concat_ws(",", F.col("invoice_id").cast("string"), "msisdn", F.col("late_cdrs").cast("string")).alias("raw_record"),
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no")).write.parquet(f"{run}/log_errors")
    return spark.read.parquet(f"{run}/supplement").select(
        "invoice_id", "subscriber_id", "billing_period_start", "billing_period_end", "late_cdrs", "on_time_amount",
        "full_amount", "supplement")


def enrolment_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a number holds several enrolments at once, or none between two."""
    return overlaps_and_gaps(TableSet(spark, tables_dir).subscriber_plan)


def repair_unknown_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage and enrolment lines of unknown numbers, with the subscriber number they most likely mistype."""
    tables = TableSet(spark, tables_dir)
    shared_dir(spark)
    # Both joins below read the lines, so they are found once.
    lines = orphan_feed_rows(spark, tables_dir).where("not in_core").drop("in_core").checkpoint()
    known = tables.subscriber.select(F.col("msisdn").alias("number")).unionByName(
        stage_feeds(tables).known_msisdns.select(F.col("msisdn").alias("number"))).distinct()
    found = one_edit_apart(lines.select(F.col("subscriber_msisdn").alias("number")).distinct(), known)
    return lines.join(found, F.col("subscriber_msisdn") == F.col("number"), "left").select(
        "feed", "source_file_name", "line_no", "subscriber_msisdn", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("repaired").alias("repaired_msisdn"))
