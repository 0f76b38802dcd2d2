"""After an outage: load every outstanding feed file, day by day, on one store.

Each day is one step of the store: its changes appear only when the day is
complete, and a run that resumes goes on with the first day that is not. A
number or plan counts as known when core holds it after that day's subscriber
and tariff merges, since a day may bring no such file. Files without rejects
are archived under the store; one whose archiving fails stays outstanding.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.operators import staging as st
from randflow.plans.core import CoreRun, merge_all
from randflow.plans.daily import archived_cleanly, lines_of_files, with_waiting_rows
from randflow.plans.staging import LOAD_ORDER, STAGING_TABLES, stage_feeds
from randflow.schemas import FEEDS
from randflow.settings import RunSettings
from randflow.sources.archive import archive_files
from randflow.sources.store import USAGE, Store, union_all
from randflow.sources.tables import TableSet

FILE_DATE = re.compile(r"_data_(\d{8})\.csv$")


def outstanding_files(tables: TableSet) -> DataFrame:
    """Every feed file not yet archived cleanly: ``feed``, ``source_file_name`` and ``line_count``."""
    lines = union_all([tables.table(spec.table).groupBy("source_file_name").agg(F.count(F.lit(1)).alias("line_count"))
                       for spec in FEEDS.values()])
    return lines.join(archived_cleanly(tables.file_archive_log), "source_file_name", "left_anti").select(
        F.substring_index("source_file_name", "_data_", 1).alias("feed"), "source_file_name", "line_count")


def publish_load(store: Store, step: str, run: str, core: CoreRun, replaced: dict[str, list[str]] | None = None,
                 grown: dict[str, str] | None = None) -> None:
    """Publish the snapshots, usage, history and logs that the merges of ``run`` wrote."""
    snapshots = {name: [f"{run}/core/{name}/{'kept' if outcome.failed else 'candidate'}"] for name, outcome in (
        ("subscriber", core.subscriber), ("tariff_plan", core.tariff_plan), ("subscriber_plan", core.subscriber_plan))}
    logs = {name: f"{run}/{name}" for name in (*[f"{t}_hist" for t in core.history], "import_log", "log_errors")}
    last = core.cdr_inserts.agg(F.max("cdr_id")).first()[0]
    store.publish(step, snapshots | (replaced or {}), logs | (grown or {}) | ({USAGE: store.usage_folder(run)} if last else {}),
                  {USAGE: last} if last else None)


def load_day(store: Store, day: dt.date, files: list[str], settings: RunSettings) -> None:
    """Load one day's files and publish the store that they leave."""
    step, spark = f"load-{day:%Y%m%d}", store.spark
    run, tables, stamp = store.new_run(step), store.tables(), settings.load_time
    own = tables.with_tables(**{spec.table: tables.table(spec.table).where(F.col("source_file_name").isin(files))
                                for spec in FEEDS.values()})
    tagged: dict[str, DataFrame] = {}

    def stage(feeds: tuple[str, ...], staged) -> dict[str, DataFrame]:
        rows = {}
        for feed in feeds:
            staged.tagged(feed).write.parquet(f"{run}/tagged/{feed}")
            tagged[feed] = spark.read.parquet(f"{run}/tagged/{feed}")
            accepted = tagged[feed].where("accepted").drop("accepted", "error_code", "error_message", "raw_record")
            rows[feed] = with_waiting_rows(tables, feed, accepted.withColumn("load_timestamp", ts_lit(stamp)), files)
        return rows

    def stage_children(subscribers: DataFrame, tariffs: DataFrame) -> dict[str, DataFrame]:
        staged = stage_feeds(own, known_msisdns=subscribers.select("msisdn"),
                             staged_plan_ids=tariffs.select(F.col("plan_id").alias("staged_plan_id")))
        staged.plan_orphans.select("source_file_name").unionByName(staged.cdr_orphans.select("source_file_name")).write.parquet(
            f"{run}/unknown")
        rows.update(stage(("subscriber_plan", "cdr"), staged))
        return rows

    first = stage_feeds(own)
    union_all([first.scans[feed].malformed for feed in LOAD_ORDER]).write.parquet(f"{run}/malformed_line")
    rows = stage(("subscriber", "tariff_plan"), first)
    core = merge_all(spark, tables, rows, run, settings, store.usage_folder(run), stage_children)

    for feed in LOAD_ORDER:
        st.quarantine_rows(tagged[feed], feed, stamp).write.mode("append").parquet(f"{run}/log_errors")
        left = rows[feed] if feed in core.failed else rows[feed].where(F.lit(False))
        left.write.parquet(f"{run}/waiting/{STAGING_TABLES[feed]}")
    merged = [core.cdr_inserts.select("source_file_name")] + [
        rows[feed].select("source_file_name") for feed in LOAD_ORDER if feed != "cdr" and feed not in core.failed]
    named = spark.createDataFrame([(name,) for name in files], "source_file_name string").select(
        "source_file_name", F.lit("file").alias("kind"))
    kinds = [named, spark.read.parquet(f"{run}/unknown").withColumn("kind", F.lit("unknown")),
             union_all(merged).withColumn("kind", F.lit("merged")),
             *[rows_of.select("source_file_name", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("kind"))
               for rows_of in tagged.values()]]
    union_all(kinds).groupBy("source_file_name").agg(*[
        F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in ("file", "accepted", "rejected", "unknown", "merged")]
    ).write.parquet(f"{run}/load_count")
    clean = [r.source_file_name for r in spark.read.parquet(f"{run}/load_count").where("file_rows > 0 and rejected_rows = 0").collect()]
    archive_files(spark, lines_of_files(tables, clean), f"{store.root}/archive", f"{store.root}/archive_attempts", stamp).write.parquet(
        f"{run}/file_archive_log")
    publish_load(store, step, run, core, {table: [f"{run}/waiting/{table}"] for table in STAGING_TABLES.values()},
                 {name: f"{run}/{name}" for name in ("load_count", "file_archive_log", "malformed_line")})


def catch_up(store: Store, settings: RunSettings = RunSettings(), most_days: int | None = None) -> DataFrame:
    """Load the outstanding files, oldest day first; returns what became of each file.

    The days are settled from the ledger that the store started with, so a run
    that resumes sees the same ones. ``most_days`` ends the run after so many.
    """
    days: dict[dt.date, list[str]] = {}
    for row in outstanding_files(store.start).select("source_file_name").collect():
        found = FILE_DATE.search(row.source_file_name)
        if found:
            days.setdefault(dt.datetime.strptime(found[1], "%Y%m%d").date(), []).append(row.source_file_name)
    left = [day for day in sorted(days) if not store.done(f"load-{day:%Y%m%d}")]
    for day in left[:most_days]:
        load_day(store, day, sorted(days[day]),
                 settings.with_(run_date=day, load_time=dt.datetime.combine(day, settings.load_time.time())))
    counts = store.tables().table("load_count")
    return counts.groupBy("source_file_name").agg(*[
        F.sum(f"{kind}_rows").alias(f"{kind}_rows") for kind in ("accepted", "rejected", "unknown", "merged")])

