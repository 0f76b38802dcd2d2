"""The daily load: pick the run date's files, stage, merge, archive clean files.

A file is loaded unless the archive ledger holds a row with exactly its name
and no error. Files loaded with no rejects are archived, so a rerun skips them;
files with rejects, or whose archiving failed, stay eligible. Rerunning from the state a run wrote
(its core snapshots and ledger) reaches the same core: upserts rewrite the
same values and stored CDRs are not inserted again, except rows with a NULL
type or end, which never match stored usage. The staged rows of a table whose
merge failed are carried into the next load, even if their file is archived;
if the file is loaded again, its new lines take their place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.plans.core import CoreRun, merge_all
from randflow.plans.staging import LOAD_ORDER, STAGING_TABLES, empty_staging, load_staging
from randflow.session import require_new_folder
from randflow.schemas import CDR_COLUMNS, FEEDS, SUBSCRIBER_COLUMNS, SUBSCRIBER_PLAN_COLUMNS, TARIFF_COLUMNS
from randflow.settings import RunSettings
from randflow.sources.archive import archive_files
from randflow.sources.tables import TableSet

LOADER_LABELS = {"subscriber": "SUBSCRIBER_FILE", "tariff_plan": "TARIFF_PLAN_FILE",
                 "subscriber_plan": "SUBSCRIBER_PLAN_FILE", "cdr": "CDR_FILE"}


@dataclass
class DailyRun:
    files: DataFrame          # one row per considered file
    core: CoreRun
    next_tables: TableSet     # the store as this run left it: core snapshots and ledger


def archived_cleanly(ledger: DataFrame) -> DataFrame:
    """File names the ledger records as archived without error (exact text)."""
    return ledger.where(F.col("error_message").isNull()).select(
        F.col("file_name").alias("source_file_name")).distinct()


def with_waiting_rows(tables: TableSet, feed: str, rows: DataFrame, loaded: list[str]) -> DataFrame:
    """Staged rows with those that wait since a merge failed; a file loaded again replaces its waiting lines."""
    if not tables.holds(STAGING_TABLES[feed]):
        return rows
    waiting = tables.table(STAGING_TABLES[feed]).where(~F.col("source_file_name").isin(loaded))
    return rows.unionByName(waiting.select(*rows.columns))


def lines_of_files(tables: TableSet, names: list[str]) -> dict[str, DataFrame]:
    """The raw lines of each named feed file."""
    return {name: tables.table(FEEDS[name.split("_data_")[0]].table).where(F.col("source_file_name") == name) for name in names}


def run_daily_load(spark: SparkSession, tables: TableSet, out_dir: str,
                   settings: RunSettings = RunSettings(), archive_dir: str | None = None) -> DailyRun:
    """Run the day's load, writing every output under the new folder ``out_dir``.

    Copies of clean files go to ``archive_dir``, or to the folder ``archive`` of the run.
    """
    require_new_folder(spark, out_dir)
    names = {feed: settings.feed_file(feed) for feed in LOAD_ORDER}
    done = {r[0] for r in archived_cleanly(tables.file_archive_log)
            .where(F.col("source_file_name").isin(*names.values())).collect()}
    skip = frozenset(feed for feed, name in names.items() if name in done)
    staged = load_staging(spark, tables, out_dir, settings, truncate=True, skip=skip)
    loaded = [names[feed] for feed in LOAD_ORDER if feed not in skip]
    staging = {feed: with_waiting_rows(tables, feed, staged.staging[feed], loaded) for feed in LOAD_ORDER}
    core = merge_all(spark, tables, staging, out_dir, settings)
    for feed in LOAD_ORDER:
        left = staging[feed] if feed in core.failed else staging[feed].where(F.lit(False))
        left.write.parquet(f"{out_dir}/waiting/{STAGING_TABLES[feed]}")
    if not core.failed:
        empty_staging(spark, out_dir)
    files = spark.createDataFrame([(names[f], LOADER_LABELS[f], f not in skip) for f in LOAD_ORDER],
                                  "source_file_name string, source_file string, loaded boolean")
    counts = staged.summaries.select("source_file", "record_count", "error_count")
    result = files.join(counts, "source_file", "left").select(
        "source_file_name", "loaded",
        F.when(F.col("loaded"), F.col("record_count")).otherwise(F.lit(0)).cast("bigint").alias("accepted_rows"),
        F.when(F.col("loaded"), F.col("error_count")).otherwise(F.lit(0)).cast("bigint").alias("rejected_rows"),
    )
    result.write.mode("overwrite").parquet(f"{out_dir}/daily_counts")
    result = spark.read.parquet(f"{out_dir}/daily_counts")
    clean = [r.source_file_name for r in result.where("loaded and rejected_rows = 0").collect()]
    attempts = archive_files(spark, lines_of_files(tables, clean), archive_dir or f"{out_dir}/archive",
                             f"{out_dir}/archive_attempts", settings.load_time)
    tables.file_archive_log.unionByName(attempts).write.mode("overwrite").parquet(f"{out_dir}/file_archive_log")
    archived = [r.source_file_name for r in archived_cleanly(attempts).collect()]
    result.withColumn("archived", F.col("source_file_name").isin(archived)).write.mode("overwrite").parquet(f"{out_dir}/daily_result")
    result = spark.read.parquet(f"{out_dir}/daily_result")
    added = core.cdr_inserts.select(*CDR_COLUMNS)
    next_tables = tables.with_tables(
        subscriber=core.subscriber.snapshot.select(*SUBSCRIBER_COLUMNS),
        tariff_plan=core.tariff_plan.snapshot.select(*TARIFF_COLUMNS),
        subscriber_plan=core.subscriber_plan.snapshot.select(*SUBSCRIBER_PLAN_COLUMNS),
        call_detail_record=tables.call_detail_record.select(*CDR_COLUMNS).unionByName(
            added.withColumn("call_duration_sec", F.col("call_duration_sec").cast("decimal(5,0)"))),
        file_archive_log=spark.read.parquet(f"{out_dir}/file_archive_log"),
        **{table: spark.read.parquet(f"{out_dir}/waiting/{table}") for table in STAGING_TABLES.values()},
    )
    return DailyRun(result, core, next_tables)
