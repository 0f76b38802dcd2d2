"""Feed and staging jobs over a store folder: ``job(spark, tables_dir)``.

Each job reads the raw feed tables of ``tables_dir`` and returns a DataFrame;
none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import is_valid_msisdn, whole_number
from randflow.operators.quality import plan_name_clashes, repeated_keys
from randflow.plans.staging import LOAD_ORDER, StagingAborted, import_summaries, quarantine, stage_feeds
from randflow.schemas import (CALL_TYPES, CDR_FEED, MAX_DURATION_SEC, SUBSCRIBER_FEED,
                              SUBSCRIBER_PLAN_FEED, TARIFF_FEED, FeedSpec)
from randflow.settings import RunSettings
from randflow.sources.feeds import scan_feed
from randflow.sources.feeds import select_daily_feed as pick_daily_file
from randflow.sources.tables import TableSet

SETTINGS = RunSettings()


def _scan(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    rows = scan_feed(TableSet(spark, tables_dir).table(spec.table), spec).rows
    return rows.select(*spec.names, "line_no")


def scan_cdr_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed CDR feed lines, typed; text kept exactly."""
    return _scan(spark, tables_dir, CDR_FEED)


def scan_subscriber_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed subscriber feed lines, typed; msisdn stays text."""
    return _scan(spark, tables_dir, SUBSCRIBER_FEED)


def scan_tariff_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed tariff feed lines; amounts as decimal(10,2), plan_id as text."""
    return _scan(spark, tables_dir, TARIFF_FEED)


def scan_subscriber_plan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed enrolment feed lines, typed; plan_id as text."""
    return _scan(spark, tables_dir, SUBSCRIBER_PLAN_FEED)


def split_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line the scans cannot type: feed, file and line."""
    tables = TableSet(spark, tables_dir)
    out = None
    for spec in (CDR_FEED, SUBSCRIBER_FEED, TARIFF_FEED, SUBSCRIBER_PLAN_FEED):
        bad = scan_feed(tables.table(spec.table), spec).malformed
        out = bad if out is None else out.unionByName(bad)
    return out


def select_daily_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CDR feed's rows of the run date's file, as text."""
    raw = TableSet(spark, tables_dir).table(CDR_FEED.table)
    return pick_daily_file(raw, CDR_FEED, SETTINGS.run_date)


def screen_msisdns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber feed line with whether its number is in the national format."""
    raw = TableSet(spark, tables_dir).table(SUBSCRIBER_FEED.table)
    return raw.select("source_file_name", "line_no", "msisdn",
                      is_valid_msisdn(F.col("msisdn")).alias("is_valid"))


def dedup_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One subscriber line per number, the first in file order."""
    staged = stage_feeds(TableSet(spark, tables_dir))
    return staged.survivors.select("msisdn", "source_file_name", "line_no", "dropped_lines")


def stage_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = stage_feeds(TableSet(spark, tables_dir))
    return staged.subscribers.select("msisdn", "source_file_name", "line_no", "accepted",
                                     "error_code", "error_message")


def stage_tariffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated tariff lines; a feed without any stops the job with -20002."""
    staged = stage_feeds(TableSet(spark, tables_dir))
    if staged.scans["tariff_plan"].rows.isEmpty():
        raise StagingAborted(-20002, "tariff plan file is empty")
    return staged.tariffs.select("plan_id", "staged_plan_id", "source_file_name", "line_no",
                                 "accepted", "error_code", "error_message")


def stage_subscriber_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = stage_feeds(TableSet(spark, tables_dir))
    return staged.subscriber_plans.select("subscriber_msisdn", "source_file_name", "line_no",
                                          "accepted", "error_code", "error_message")


def stage_cdrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = stage_feeds(TableSet(spark, tables_dir))
    return staged.cdrs.select("source_file_name", "line_no", "accepted", "error_code",
                              "error_message", "call_duration_sec", "call_cost")


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error-log row per reject of the four loaders over every feed file."""
    staged = stage_feeds(TableSet(spark, tables_dir))
    return quarantine(staged, SETTINGS.load_time).drop("error_code")


def filter_known_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CDR and enrolment lines whose number was staged as a subscriber."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    known = staged.known_msisdns.select(F.col("msisdn").alias("subscriber_msisdn"))
    out = None
    for spec in (CDR_FEED, SUBSCRIBER_PLAN_FEED):
        rows = staged.scans[spec.feed].rows.join(known, "subscriber_msisdn", "left_semi").select(
            F.lit(spec.feed).alias("feed"), "source_file_name", "line_no")
        out = rows if out is None else out.unionByName(rows)
    return out


def orphan_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CDR and enrolment lines dropped for an unknown number, and whether core knows it."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    core = tables.subscriber.select(F.col("msisdn").alias("subscriber_msisdn"),
                                    F.lit(True).alias("in_core"))
    out = None
    for feed, rows in (("cdr", staged.cdr_orphans), ("subscriber_plan", staged.plan_orphans)):
        tagged = rows.join(core, "subscriber_msisdn", "left").select(
            F.lit(feed).alias("feed"), "source_file_name", "line_no", "subscriber_msisdn",
            F.coalesce(F.col("in_core"), F.lit(False)).alias("in_core"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def check_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging constraint each well-formed feed row breaks, one row per rule."""
    tables = TableSet(spark, tables_dir)
    rules = {
        SUBSCRIBER_FEED: [
            ("msisdn_required", F.col("msisdn").isNull()),
            ("msisdn_width", F.octet_length("msisdn") > 15),
            ("first_name_required", F.col("first_name").isNull()),
            ("last_name_required", F.col("last_name").isNull()),
        ],
        TARIFF_FEED: [
            ("plan_id_number", F.col("plan_id").isNotNull() & whole_number(F.col("plan_id")).isNull()),
            ("plan_name_required", F.col("plan_name").isNull()),
            ("monthly_fee_required", F.col("monthly_fee").isNull()),
            ("valid_from_required", F.col("valid_from").isNull()),
        ],
        SUBSCRIBER_PLAN_FEED: [
            ("msisdn_width", F.octet_length("subscriber_msisdn") > 15),
            ("plan_id_number", F.col("plan_id").isNotNull() & whole_number(F.col("plan_id")).isNull()),
            ("start_required", F.col("plan_start_date").isNull()),
        ],
        CDR_FEED: [
            ("msisdn_width", F.octet_length("subscriber_msisdn") > 15),
            ("start_required", F.col("call_start_time").isNull()),
            ("type_domain", ~F.col("call_type").isin(*CALL_TYPES)),
            ("duration_precision", F.round(F.col("call_duration_sec"), 0) > MAX_DURATION_SEC),
        ],
    }
    out = None
    for spec, checks in rules.items():
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
        rows = scan_feed(tables.table(spec.table), spec).rows.select(
            F.lit(spec.feed).alias("table_name"), "source_file_name", "line_no",
            F.explode(broken).alias("rule"))
        out = rows if out is None else out.unionByName(rows)
    return out


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated within a feed batch, and plan names clashing with other plans."""
    tables = TableSet(spark, tables_dir)
    subs = scan_feed(tables.table(SUBSCRIBER_FEED.table), SUBSCRIBER_FEED).rows
    tariffs = scan_feed(tables.table(TARIFF_FEED.table), TARIFF_FEED).rows.withColumn(
        "staged_plan_id", whole_number(F.col("plan_id")))
    sub_dups = repeated_keys(subs, "msisdn", F.col("msisdn")).select(
        F.lit("subscriber").alias("table_name"), F.lit("msisdn").alias("key_column"), "key_value",
        "source_file_name", "line_no", F.lit("BATCH").alias("conflict"), "first_line_no")
    plan_dups = repeated_keys(tariffs.where(F.col("staged_plan_id").isNotNull()), "staged_plan_id",
                              F.col("staged_plan_id").cast("string")).select(
        F.lit("tariff_plan").alias("table_name"), F.lit("plan_id").alias("key_column"), "key_value",
        "source_file_name", "line_no", F.lit("BATCH").alias("conflict"), "first_line_no")
    # Ids that are no whole numbers tell plans apart by their text.
    named = tariffs.withColumn("staged_plan_id", F.coalesce(F.col("staged_plan_id").cast("string"), "plan_id"))
    names = plan_name_clashes(named, tables.tariff_plan.withColumn("plan_id", F.col("plan_id").cast("string")))
    return sub_dups.unionByName(plan_dups).unionByName(names)


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loader summary of the run date's files: accepted, rejected, status, last message."""
    staged = stage_feeds(TableSet(spark, tables_dir), SETTINGS.run_date)
    return import_summaries(staged, SETTINGS.load_time)


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per table, file and error code, with the first line's message."""
    staged = stage_feeds(TableSet(spark, tables_dir))
    rejects = quarantine(staged, SETTINGS.load_time)
    return rejects.groupBy("affected_table", "source_file", "error_code").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.min(F.struct("line_no", "error_message")).alias("_first"),
    ).select("affected_table", "source_file", "error_code", "rejects",
             F.col("_first.line_no").alias("first_line_no"),
             F.col("_first.error_message").alias("sample_message"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: lines = malformed + dedup losers + orphans + rejected + accepted."""
    tables = TableSet(spark, tables_dir)
    staged = stage_feeds(tables)
    parts = []
    for spec in (CDR_FEED, SUBSCRIBER_FEED, TARIFF_FEED, SUBSCRIBER_PLAN_FEED):
        parts.append(tables.table(spec.table).select("source_file_name", F.lit("lines").alias("k")))
        parts.append(staged.scans[spec.feed].malformed.select("source_file_name", F.lit("malformed").alias("k")))
    parts.append(staged.dedup_losers.select("source_file_name", F.lit("dedup_losers").alias("k")))
    parts.append(staged.cdr_orphans.select("source_file_name", F.lit("orphans").alias("k")))
    parts.append(staged.plan_orphans.select("source_file_name", F.lit("orphans").alias("k")))
    for feed in LOAD_ORDER:
        parts.append(staged.tagged(feed).select(
            "source_file_name", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("k")))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    kinds = ["lines", "malformed", "dedup_losers", "orphans", "rejected", "accepted"]
    counts = events.groupBy("source_file_name").agg(
        *[F.count_if(F.col("k") == k).alias(k) for k in kinds])
    return counts.withColumn("balanced", F.col("lines") == sum(F.col(k) for k in kinds[1:]))

