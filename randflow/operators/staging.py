"""Validation of scanned feed rows into staging.

Each validator tags every input row with its first failing rule, so one pass
yields accepted rows, rejects and counts. The first TRUE rule wins and a NULL
value never fires a rule. Rejects keep the feed's raw text for the error log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import (EMAIL_PATTERN, concat_text, first_failure,
                                        is_valid_msisdn, round_half_up, ts_lit, whole_number)
from randflow.schemas import CALL_DIRECTIONS, CALL_TYPES, MAX_DURATION_SEC, STAGED_STATUSES

# Error codes of the staging constraints (beyond the loaders' own rules).
NOT_NULL = -1400          # a required value is missing
NOT_A_NUMBER = -1722      # a number column holds text that is not a number
TOO_LARGE = -1438         # a value exceeds its column's precision
DUPLICATE_KEY = -1        # the key is already staged
NO_PARENT = -2291         # the referenced parent row is not staged

# Error-log labels of each loader: process name and staging table.
LOADERS = {
    "subscriber": ("PKG_LOAD_STAGING.LOAD_SUBSCRIBER_DATA", "STAGING_SUBSCRIBER", "SUBSCRIBER_FILE"),
    "tariff_plan": ("PKG_LOAD_STAGING.LOAD_TARIFF_DATA", "STAGING_TARIFF_PLAN", "TARIFF_PLAN_FILE"),
    "subscriber_plan": ("PKG_LOAD_STAGING.LOAD_SUBSCRIBER_PLAN_DATA", "STAGING_SUBSCRIBER_PLAN",
                        "SUBSCRIBER_PLAN_FILE"),
    "cdr": ("PKG_LOAD_STAGING.LOAD_CDR_DATA", "STAGING_CDR", "CDR_FILE"),
}


def _tag(rows: DataFrame, rules) -> DataFrame:
    """Add accepted, error_code and error_message from an ordered rule list."""
    failure = first_failure(rules)
    return (rows.withColumn("_failure", failure)
                .withColumn("accepted", F.col("_failure").isNull())
                .withColumn("error_code", F.col("_failure.code"))
                .withColumn("error_message", F.col("_failure.message"))
                .drop("_failure"))


def dedup_subscribers(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the first line per msisdn (smallest file name, then line number).

    Returns (survivors with ``dropped_lines``, losers). One grouped aggregation
    with map-side partial results, so a number repeated on many lines costs no
    more than its share of one task.
    """
    data_cols = [c for c in scanned.columns if c not in ("msisdn", "source_file_name", "line_no")]
    first = scanned.groupBy("msisdn").agg(
        F.min(F.struct("source_file_name", "line_no", *data_cols)).alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
    )
    survivors = first.select(
        "msisdn",
        *[F.col(f"_first.{c}").alias(c) for c in ("source_file_name", "line_no", *data_cols)],
        (F.col("_lines") - 1).alias("dropped_lines"),
    )
    losers = scanned.join(
        survivors.select("msisdn", F.col("source_file_name").alias("_sf"),
                         F.col("line_no").alias("_ln")), "msisdn"
    ).where((F.col("source_file_name") != F.col("_sf")) | (F.col("line_no") != F.col("_ln"))
            ).drop("_sf", "_ln")
    return survivors, losers


def stage_subscribers(survivors: DataFrame) -> DataFrame:
    """Validate deduplicated subscriber lines: number, status, e-mail, names."""
    msisdn, status, email = F.col("msisdn"), F.col("status"), F.col("email_address")
    rules = [
        (~is_valid_msisdn(msisdn), -20001, concat_text("MSISDN is required or invalid: ", msisdn)),
        (~status.isin(*STAGED_STATUSES), -20002, concat_text("Invalid status: ", status)),
        (~email.rlike(EMAIL_PATTERN), -20003, concat_text("Invalid email: ", email)),
        (F.col("first_name").isNull() | F.col("last_name").isNull(), NOT_NULL,
         F.lit("Cannot insert NULL into STAGING_SUBSCRIBER name columns")),
    ]
    return _tag(survivors, rules)


def stage_tariffs(scanned: DataFrame) -> DataFrame:
    """Validate tariff lines; among lines of one plan id the first valid one wins.

    ``staged_plan_id`` is the whole-number plan id of accepted rows.
    """
    plan_id, fee = F.col("plan_id"), F.col("monthly_fee")
    staged = whole_number(plan_id)
    rules = [
        (fee.isNull() | (fee <= 0), -20001,
         concat_text("Monthly fee is required or invalid for plan ID ", plan_id)),
        (plan_id.isNull(), -20002, concat_text("Missing plan ID at record: ", F.col("line_no"))),
        (F.col("valid_to") < F.col("valid_from"), -20003,
         concat_text("Invalid date range for plan ID: ", plan_id)),
        (staged.isNull(), NOT_A_NUMBER, F.lit("Invalid number in plan_id")),
        (F.col("plan_name").isNull() | F.col("valid_from").isNull(), NOT_NULL,
         F.lit("Cannot insert NULL into STAGING_TARIFF_PLAN required columns")),
    ]
    tagged = _tag(scanned.withColumn("_id", staged), rules)
    order = Window.partitionBy("_id", "accepted").orderBy("source_file_name", "line_no")
    earlier = F.when(F.col("accepted"), F.row_number().over(order)) > 1
    return (tagged
            .withColumn("_dup", F.coalesce(earlier, F.lit(False)))
            .withColumn("error_code", F.when(F.col("_dup"), F.lit(DUPLICATE_KEY)).otherwise(F.col("error_code")))
            .withColumn("error_message", F.when(F.col("_dup"), concat_text(
                "Unique constraint violated: plan ID ", plan_id, " is already staged")
            ).otherwise(F.col("error_message")))
            .withColumn("accepted", F.col("accepted") & ~F.col("_dup"))
            .withColumn("staged_plan_id", F.when(F.col("accepted"), F.col("_id")))
            .drop("_id", "_dup"))


def split_known(rows: DataFrame, known_msisdns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose subscriber_msisdn is a known number, the others), exact text.

    ``known_msisdns`` has one column ``msisdn`` of unique values. The semi and
    anti joins let adaptive execution broadcast the known set when its measured
    size is small, and split a hot number's partition when it is not.
    """
    keys = known_msisdns.select(F.col("msisdn").alias("subscriber_msisdn"))
    return (rows.join(keys, "subscriber_msisdn", "left_semi"),
            rows.join(keys, "subscriber_msisdn", "left_anti"))


def stage_subscriber_plans(known_rows: DataFrame, staged_plan_ids: DataFrame) -> DataFrame:
    """Validate enrolment lines of staged subscribers.

    ``staged_plan_ids`` has one column ``staged_plan_id``: the tariffs staged in
    the same run. Repeated lines are all accepted.
    """
    msisdn, plan_id = F.col("subscriber_msisdn"), F.col("plan_id")
    ids = staged_plan_ids.select(F.col("staged_plan_id").alias("_parent")).distinct()
    rows = known_rows.withColumn("_id", whole_number(plan_id)).join(
        ids, F.col("_id") == F.col("_parent"), "left")
    rules = [
        (~is_valid_msisdn(msisdn), -20001, concat_text("Invalid MSISDN: ", msisdn)),
        (plan_id.isNull(), -20002, concat_text("Missing plan ID for: ", msisdn)),
        (F.col("plan_start_date").isNull(), -20003, concat_text("Missing plan start date for: ", msisdn)),
        (F.col("plan_end_date") <= F.col("plan_start_date"), -20004,
         concat_text("Plan start date must be before end date for: ", msisdn)),
        (F.col("_id").isNull(), NOT_A_NUMBER, F.lit("Invalid number in plan_id")),
        (F.col("_parent").isNull(), NO_PARENT,
         concat_text("Parent key not found: plan ID ", plan_id, " is not staged")),
    ]
    return _tag(rows, rules).withColumn(
        "staged_plan_id", F.when(F.col("accepted"), F.col("_id"))).drop("_id", "_parent")


def stage_cdrs(known_rows: DataFrame) -> DataFrame:
    """Validate CDR lines of staged subscribers and normalise duration and cost.

    Accepted rows carry the duration rounded half up to whole seconds and the
    cost rounded half up to cents; both are NULL on rejected rows.
    """
    start, end = F.col("call_start_time"), F.col("call_end_time")
    duration = F.round(F.col("call_duration_sec"), 0)
    cost = round_half_up(F.col("call_cost"), 2, "decimal(10,2)")
    rules = [
        (~is_valid_msisdn(F.col("subscriber_msisdn")), -20001,
         F.lit("Subscriber_msisdn missing or wrong format")),
        (start.isNull(), -20002, F.lit("Missing start time")),
        (~F.col("call_type").isin(*CALL_TYPES), -20003, F.lit("Invalid call type")),
        (F.col("call_duration_sec") < 0, -20004, F.lit("Negative duration")),
        (~F.col("call_direction").isin(*CALL_DIRECTIONS), -20005, F.lit("Invalid call direction")),
        (end <= start, -20006, F.lit("End time before start time")),
        (duration > MAX_DURATION_SEC, TOO_LARGE,
         F.lit("Value larger than specified precision allowed for call_duration_sec")),
        (F.col("call_cost").isNotNull() & cost.isNull(), TOO_LARGE,
         F.lit("Value larger than specified precision allowed for call_cost")),
    ]
    tagged = _tag(known_rows, rules)
    return (tagged
            .withColumn("call_duration_sec", F.when(F.col("accepted"), duration.try_cast("int")))
            .withColumn("call_cost", F.when(F.col("accepted"), cost)))


def quarantine_rows(staged: DataFrame, feed: str, error_time: dt.datetime) -> DataFrame:
    """Error-log rows for the rejects of one loader."""
    process, table, _ = LOADERS[feed]
    return staged.where(~F.col("accepted")).select(
        F.lit(process).alias("process"),
        F.lit(table).alias("affected_table"),
        ts_lit(error_time).alias("error_time"),
        F.col("error_code"),
        F.col("error_message"),
        F.col("raw_record"),
        F.col("source_file_name").alias("source_file"),
        F.col("line_no"),
    )


def loader_summary(staged: DataFrame, feed: str, import_date: dt.datetime) -> DataFrame:
    """One import-log row: accepted rows, rejects, status, last reject message."""
    label = LOADERS[feed][2]
    rejected = ~F.col("accepted")
    agg = staged.agg(
        F.count_if(F.col("accepted")).alias("record_count"),
        F.count_if(rejected).alias("error_count"),
        F.max_by(F.when(rejected, F.col("error_message")),
                 F.when(rejected, F.struct("line_no", "source_file_name"))).alias("error_message"),
    )
    return agg.select(
        F.lit(label).alias("source_file"),
        ts_lit(import_date).alias("import_date"),
        "record_count", "error_count",
        F.when(F.col("error_count") == 0, "SUCCESS").otherwise("COMPLETED_WITH_ERRORS").alias("status"),
        "error_message",
    )
