"""Files to staging: scan, dedup, validate, keep known subscribers, write.

:func:`stage_feeds` builds the whole validation plan lazily for one run date
(or for every file); :func:`load_staging` runs it and writes the staging
tables, the error log and the import log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.operators import staging as st
from randflow.schemas import CDR_FEED, SUBSCRIBER_FEED, SUBSCRIBER_PLAN_FEED, TARIFF_FEED, FeedSpec
from randflow.settings import RunSettings
from randflow.sources.feeds import ScanResult, scan_feed, select_daily_feed
from randflow.sources.tables import TableSet

# Staging table written by each loader.
STAGING_TABLES = {
    "subscriber": "staging_subscriber",
    "tariff_plan": "staging_tariff_plan",
    "subscriber_plan": "staging_subscriber_plan",
    "cdr": "staging_cdr",
}
LOAD_ORDER = ("subscriber", "tariff_plan", "subscriber_plan", "cdr")


class StagingAborted(RuntimeError):
    """A fatal staging error: the load stops after logging it."""

    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


@dataclass
class StagedFeeds:
    scans: dict[str, ScanResult]
    survivors: DataFrame          # dedup winners with dropped_lines
    dedup_losers: DataFrame
    subscribers: DataFrame        # tagged: accepted, error_code, error_message
    tariffs: DataFrame
    subscriber_plans: DataFrame
    cdrs: DataFrame
    plan_orphans: DataFrame       # well-formed enrolment lines of unknown numbers
    cdr_orphans: DataFrame

    def tagged(self, feed: str) -> DataFrame:
        return {"subscriber": self.subscribers, "tariff_plan": self.tariffs,
                "subscriber_plan": self.subscriber_plans, "cdr": self.cdrs}[feed]

    @property
    def known_msisdns(self) -> DataFrame:
        return self.subscribers.where(F.col("accepted")).select("msisdn")


def raw_feed(tables: TableSet, spec: FeedSpec, run_date: dt.date | None,
             skip: frozenset[str] = frozenset()) -> DataFrame:
    raw = tables.table(spec.table)
    if spec.feed in skip:
        return raw.where(F.lit(False))
    return raw if run_date is None else select_daily_feed(raw, spec, run_date)


def stage_feeds(tables: TableSet, run_date: dt.date | None = None,
                known_msisdns: DataFrame | None = None,
                staged_plan_ids: DataFrame | None = None,
                skip: frozenset[str] = frozenset()) -> StagedFeeds:
    """The validation plan over the run date's files (``None``: every file).

    Child feeds are checked against the subscribers and tariffs staged by the
    same plan unless other parents are passed in. Feeds named in ``skip`` are
    treated as having no file.
    """
    scans = {spec.feed: scan_feed(raw_feed(tables, spec, run_date, skip), spec)
             for spec in (SUBSCRIBER_FEED, TARIFF_FEED, SUBSCRIBER_PLAN_FEED, CDR_FEED)}
    survivors, losers = st.dedup_subscribers(scans["subscriber"].rows)
    subscribers = st.stage_subscribers(survivors)
    tariffs = st.stage_tariffs(scans["tariff_plan"].rows)
    known = known_msisdns if known_msisdns is not None else \
        subscribers.where(F.col("accepted")).select("msisdn")
    plan_ids = staged_plan_ids if staged_plan_ids is not None else \
        tariffs.where(F.col("accepted")).select("staged_plan_id")
    known_plans, plan_orphans = st.split_known(scans["subscriber_plan"].rows, known)
    known_cdrs, cdr_orphans = st.split_known(scans["cdr"].rows, known)
    return StagedFeeds(
        scans=scans, survivors=survivors, dedup_losers=losers, subscribers=subscribers,
        tariffs=tariffs, subscriber_plans=st.stage_subscriber_plans(known_plans, plan_ids),
        cdrs=st.stage_cdrs(known_cdrs), plan_orphans=plan_orphans, cdr_orphans=cdr_orphans,
    )


def quarantine(staged: StagedFeeds, error_time: dt.datetime) -> DataFrame:
    """Error-log rows of all four loaders."""
    out = None
    for feed in LOAD_ORDER:
        rows = st.quarantine_rows(staged.tagged(feed), feed, error_time)
        out = rows if out is None else out.unionByName(rows)
    return out


def import_summaries(staged: StagedFeeds, import_date: dt.datetime) -> DataFrame:
    """Per-loader import-log rows, in load order."""
    out = None
    for feed in LOAD_ORDER:
        rows = st.loader_summary(staged.tagged(feed), feed, import_date)
        out = rows if out is None else out.unionByName(rows)
    return out


def full_load_row(summaries: DataFrame, import_date: dt.datetime) -> DataFrame:
    """The FULL_LOAD total, carrying the CDR loader's last message."""
    return summaries.agg(
        F.sum("record_count").alias("record_count"),
        F.sum("error_count").alias("error_count"),
        F.max(F.when(F.col("source_file") == "CDR_FILE", F.col("error_message"))).alias("error_message"),
    ).select(
        F.lit("FULL_LOAD").alias("source_file"), ts_lit(import_date).alias("import_date"),
        F.col("record_count").cast("bigint"), F.col("error_count").cast("bigint"),
        F.when(F.col("error_count") == 0, "SUCCESS").otherwise("COMPLETED_WITH_ERRORS").alias("status"),
        "error_message",
    )


@dataclass
class StagingRun:
    summaries: DataFrame          # import-log rows of this run
    staging: dict[str, DataFrame]  # accepted rows per loader, as written
    rejects: DataFrame
    malformed: DataFrame


def _write(df: DataFrame, path: str, mode: str = "append") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def load_staging(spark: SparkSession, tables: TableSet, out_dir: str,
                 settings: RunSettings = RunSettings(), truncate: bool = False,
                 skip: frozenset[str] = frozenset()) -> StagingRun:
    """Stage the run date's four feed files and log the outcome under the run folder ``out_dir``.

    Loaders run in dependency order. Each loader's tagged rows are written once
    and read back, so staging, error log and summary agree and the feed is
    scanned once. Lines that the scans cannot type are set aside in
    ``malformed_line`` by feed, file and line. An empty tariff file stops the load with -20002 after its
    error row is written, and no FULL_LOAD row is added.

    Feeds in ``skip`` were loaded before: their lines are not staged, counted
    or quarantined again, but enrolments and CDRs are still checked against the
    subscribers and tariffs among them.
    """
    staged = stage_feeds(tables, settings.run_date)
    stamp = settings.load_time
    written: dict[str, DataFrame] = {}
    summaries = []
    for feed in LOAD_ORDER:
        if feed == "tariff_plan" and feed not in skip and staged.scans[feed].rows.isEmpty():
            error = spark.createDataFrame(
                [("PKG_LOAD_STAGING.LOAD_TARIFF_DATA", "STAGING_TARIFF_PLAN", -20002,
                  "Tariff plan file is empty or missing", settings.feed_file(TARIFF_FEED.feed))],
                "process string, affected_table string, error_code int, error_message string, "
                "source_file string",
            ).select("process", "affected_table", ts_lit(stamp).alias("error_time"),
                     "error_code", "error_message", F.lit(None).cast("string").alias("raw_record"),
                     "source_file", F.lit(None).cast("bigint").alias("line_no"))
            error.write.mode("append").parquet(f"{out_dir}/log_errors")
            raise StagingAborted(-20002, "tariff plan file is empty")
        if feed == "subscriber_plan":
            # Child feeds are checked against the parents as written, not recomputed.
            staged = stage_feeds(
                tables, settings.run_date,
                known_msisdns=written["subscriber"].where(F.col("accepted")).select("msisdn"),
                staged_plan_ids=written["tariff_plan"].where(F.col("accepted")).select("staged_plan_id"))
        tagged = _write(staged.tagged(feed), f"{out_dir}/tagged/{feed}", "overwrite")
        written[feed] = tagged
        if feed in skip:
            tagged = tagged.where(F.lit(False))
        accepted = tagged.where(F.col("accepted")).drop(
            "accepted", "error_code", "error_message", "raw_record").withColumn(
            "load_timestamp", ts_lit(stamp))
        mode = "overwrite" if truncate else "append"
        accepted.write.mode(mode).parquet(f"{out_dir}/staging/{STAGING_TABLES[feed]}")
        st.quarantine_rows(tagged, feed, stamp).write.mode("append").parquet(f"{out_dir}/log_errors")
        summaries.append(st.loader_summary(tagged, feed, stamp))
    per_file = summaries[0]
    for s in summaries[1:]:
        per_file = per_file.unionByName(s)
    per_file = _write(per_file, f"{out_dir}/tmp_summary", "overwrite")
    all_rows = per_file.unionByName(full_load_row(per_file, stamp))
    all_rows.write.mode("append").parquet(f"{out_dir}/import_log")
    malformed = None
    for scan in (staged.scans[feed] for feed in LOAD_ORDER if feed not in skip):
        malformed = scan.malformed if malformed is None else malformed.unionByName(scan.malformed)
    if malformed is None:
        malformed = staged.scans["cdr"].malformed.where(F.lit(False))
    malformed = _write(malformed, f"{out_dir}/malformed_line")
    return StagingRun(
        summaries=spark.read.parquet(f"{out_dir}/tmp_summary").unionByName(
            full_load_row(spark.read.parquet(f"{out_dir}/tmp_summary"), stamp)),
        staging={feed: spark.read.parquet(f"{out_dir}/staging/{STAGING_TABLES[feed]}")
                 for feed in LOAD_ORDER},
        rejects=spark.read.parquet(f"{out_dir}/log_errors"),
        malformed=malformed,
    )


def empty_staging(spark: SparkSession, out_dir: str) -> None:
    """Replace each staging table of the run folder by an empty one with the same columns."""
    for table in STAGING_TABLES.values():
        path = f"{out_dir}/staging/{table}"
        schema = spark.read.parquet(path).schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
