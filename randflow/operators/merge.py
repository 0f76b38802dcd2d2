"""Upserts of staged rows into core snapshots, all or nothing per table.

Parquet has no MERGE, so each merge builds the candidate next snapshot with a
``change`` column (INSERT, UPDATE or NULL) and a check that lists the rows of
a candidate that would violate a core constraint. :func:`settle` writes the
candidate once, runs the check over the written rows and returns either the
candidate or the unchanged old snapshot. History is
taken from the change column, never from a snapshot diff, so a match with
identical values still records an UPDATE.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.operators.keys import assign_ids, max_id
from randflow.schemas import (CDR_COLUMNS, CORE_STATUSES, SUBSCRIBER_COLUMNS,
                              SUBSCRIBER_PLAN_COLUMNS, TARIFF_COLUMNS)

SUBSCRIBER_ATTRS = ["first_name", "last_name", "date_of_birth", "email_address",
                    "registration_date", "status"]
TARIFF_ATTRS = ["plan_name", "description", "monthly_fee", "call_rate_per_minute",
                "sms_rate_per_message", "data_rate_per_mb", "data_limit_mb",
                "voice_limit_minutes", "sms_limit", "valid_from", "valid_to"]
TARIFF_LIMITS = ["data_limit_mb", "voice_limit_minutes", "sms_limit"]
PLAN_KEY = ["plan_id", "subscriber_msisdn", "plan_start_date"]
CDR_MATCH = ["subscriber_msisdn", "call_type", "call_start_time", "call_end_time"]


@dataclass
class Merge:
    candidate: DataFrame                      # next snapshot if the merge succeeds, with ``change``
    check: Callable[[DataFrame], DataFrame]   # candidate -> violating rows (keys plus ``rule``)

    @property
    def violations(self) -> DataFrame:
        return self.check(self.candidate)


@dataclass
class MergeOutcome:
    snapshot: DataFrame     # the next snapshot (old one if failed), with ``change``
    failed: bool

    @property
    def changes(self) -> DataFrame:
        return self.snapshot.where(F.col("change").isNotNull())


def settle(spark: SparkSession, merge: Merge, old: DataFrame, path: str) -> MergeOutcome:
    """Commit a merge all or nothing under the folder ``path``.

    The candidate is computed once and written to ``<path>/candidate``; the
    check then runs over the written rows, so the merge's joins are not
    evaluated twice. If any row violates a rule, the old snapshot (no
    changes) is written to ``<path>/kept`` and returned instead. Only a
    boolean reaches the driver.
    """
    merge.candidate.write.mode("overwrite").parquet(f"{path}/candidate")
    written = spark.read.parquet(f"{path}/candidate")
    if merge.check(written).isEmpty():
        return MergeOutcome(written, False)
    old.withColumn("change", F.lit(None).cast("string")).write.mode("overwrite").parquet(f"{path}/kept")
    return MergeOutcome(spark.read.parquet(f"{path}/kept"), True)


def _stamp_update(run: dt.datetime, user: str):
    return [ts_lit(run).alias("updated_at"), F.lit(user).alias("updated_by")]


def merge_subscribers(target: DataFrame, staged: DataFrame, run: dt.datetime, user: str) -> Merge:
    """Upsert on msisdn: a match overwrites six attributes, NULLs included."""
    src = staged.select("msisdn", *[F.col(c).alias(f"_s_{c}") for c in SUBSCRIBER_ATTRS],
                        F.lit(True).alias("_src"))
    # One join gives the stored rows, updated or as they were.
    matched = F.col("_src").isNotNull()
    new_values = {c: F.col(f"_s_{c}") for c in SUBSCRIBER_ATTRS} | {"updated_at": ts_lit(run), "updated_by": F.lit(user)}
    stored = target.select(*SUBSCRIBER_COLUMNS).join(src, "msisdn", "left").select(
        *[F.when(matched, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else c for c in SUBSCRIBER_COLUMNS],
        F.when(matched, "UPDATE").alias("change"))
    inserted = assign_ids(staged.select("msisdn", *SUBSCRIBER_ATTRS).join(target.select("msisdn"), "msisdn", "left_anti"),
                          "subscriber_id", ["msisdn"], max_id(target, "subscriber_id")).select(
        "subscriber_id", "msisdn", *SUBSCRIBER_ATTRS, ts_lit(run).alias("created_at"),
        F.lit(user).alias("created_by"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("string").alias("updated_by"), F.lit("INSERT").alias("change"))
    candidate = stored.unionByName(inserted)

    def check(cand: DataFrame) -> DataFrame:
        rule = (F.when(F.col("msisdn").isNull() | (F.octet_length("msisdn") > 15), "msisdn")
                 .when(F.col("first_name").isNull() | (F.octet_length("first_name") > 100), "first_name")
                 .when(F.col("last_name").isNull() | (F.octet_length("last_name") > 100), "last_name")
                 .when(F.octet_length("email_address") > 100, "email_length")
                 .when(~F.col("email_address").like("%@%.%"), "email_format")
                 .when(~F.col("status").isin(*CORE_STATUSES), "status_domain"))
        bad_rows = cand.where(F.col("change").isNotNull()).select("msisdn", rule.alias("rule")).where(
            F.col("rule").isNotNull())
        dup = staged.groupBy("msisdn").count().where(F.col("count") > 1).select(
            "msisdn", F.lit("msisdn_unique").alias("rule"))
        return bad_rows.unionByName(dup)

    return Merge(candidate, check)


def merge_tariffs(target: DataFrame, staged: DataFrame, run: dt.datetime, user: str) -> Merge:
    """Upsert on plan id: a match overwrites eleven attributes, NULLs included."""
    limits = {c: F.round(F.col(c), 0).cast("bigint") for c in TARIFF_LIMITS}
    src = staged.select(F.col("staged_plan_id").alias("plan_id"),
                        *[limits.get(c, F.col(c)).alias(f"_s_{c}") for c in TARIFF_ATTRS],
                        F.lit(True).alias("_src"))
    tgt = target.select(*TARIFF_COLUMNS, F.lit(True).alias("_tgt"))
    joined = tgt.join(src, "plan_id", "full_outer")
    attrs = [F.col(f"_s_{c}").alias(c) for c in TARIFF_ATTRS]
    updated = joined.where(F.col("_src") & F.col("_tgt")).select(
        "plan_id", *attrs, "created_at", "created_by", *_stamp_update(run, user),
        F.lit("UPDATE").alias("change"))
    kept = joined.where(F.col("_src").isNull()).select(*TARIFF_COLUMNS,
                                                       F.lit(None).cast("string").alias("change"))
    inserted = joined.where(F.col("_tgt").isNull()).select(
        "plan_id", *attrs, ts_lit(run).alias("created_at"), F.lit(user).alias("created_by"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("string").alias("updated_by"),
        F.lit("INSERT").alias("change"))
    candidate = kept.unionByName(updated).unionByName(inserted)

    def check(cand: DataFrame) -> DataFrame:
        negative = F.lit(False)
        for c in ["monthly_fee", "call_rate_per_minute", "sms_rate_per_message", "data_rate_per_mb", *TARIFF_LIMITS]:
            negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
        changed = cand.where(F.col("change").isNotNull())
        rule = (F.when(F.col("plan_name").isNull() | F.col("monthly_fee").isNull() | F.col("valid_from").isNull(),
                       "required")
                 .when(negative, "negative_value")
                 .when(F.octet_length("plan_name") > 50, "plan_name_length")
                 .when(F.octet_length("description") > 255, "description_length")
                 .when(F.col("valid_to") < F.col("valid_from"), "date_range"))
        bad_rows = changed.select("plan_id", rule.alias("rule")).where(F.col("rule").isNotNull())
        taken = cand.groupBy("plan_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        clashes = changed.join(taken, "plan_name", "left_semi").select(
            "plan_id", F.lit("plan_name_taken").alias("rule"))
        return bad_rows.unionByName(clashes)

    return Merge(candidate, check)


def merge_subscriber_plans(target: DataFrame, staged: DataFrame, subscribers: DataFrame,
                           tariffs: DataFrame, run: dt.datetime, user: str) -> Merge:
    """Upsert on (plan, number, start): a match changes only the end date.

    Repeated unmatched rows are each inserted. The merge fails when a stored
    row matches two or more staged rows, when an end precedes its start, or
    when an inserted row names a number or plan absent from the parents.
    """
    src = staged.select(F.col("staged_plan_id").alias("plan_id"), "subscriber_msisdn", "plan_start_date",
                        "plan_end_date", "source_file_name", "line_no")
    per_key = src.groupBy(*PLAN_KEY).agg(
        F.count(F.lit(1)).alias("_sources"),
        F.min(F.struct("source_file_name", "line_no", "plan_end_date")).alias("_first"))
    tgt = target.select(*SUBSCRIBER_PLAN_COLUMNS)
    # One join gives the stored rows, updated or as they were.
    matched = F.col("_first").isNotNull()
    stored = tgt.join(per_key, PLAN_KEY, "left").select(
        *[F.when(matched, F.col("_first.plan_end_date")).otherwise(F.col(c)).alias(c) if c == "plan_end_date" else c
          for c in SUBSCRIBER_PLAN_COLUMNS], F.when(matched, "UPDATE").alias("change"))
    fresh = src.join(tgt.select(*PLAN_KEY), PLAN_KEY, "left_anti")
    inserted = assign_ids(fresh, "subscriber_plan_id", ["source_file_name", "line_no"],
                          max_id(target, "subscriber_plan_id")).select(
        "subscriber_plan_id", "subscriber_msisdn", "plan_id", "plan_start_date", "plan_end_date",
        ts_lit(run).alias("created_at"), F.lit(user).alias("created_by"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("string").alias("updated_by"),
        F.lit("INSERT").alias("change"))
    candidate = stored.unionByName(inserted)
    key_cols = ["subscriber_plan_id", *PLAN_KEY]

    def check(cand: DataFrame) -> DataFrame:
        repeated = per_key.where(F.col("_sources") > 1).select(*PLAN_KEY)
        multiple = tgt.join(repeated, PLAN_KEY, "inner").select(*key_cols, F.lit("multiple_match").alias("rule"))
        backwards = cand.where(F.col("change").isNotNull() & (F.col("plan_end_date") < F.col("plan_start_date"))
                               ).select(*key_cols, F.lit("end_before_start").alias("rule"))
        added = cand.where(F.col("change") == "INSERT")
        no_number = added.join(subscribers.select(F.col("msisdn").alias("subscriber_msisdn")),
                               "subscriber_msisdn", "left_anti").select(*key_cols, F.lit("unknown_msisdn").alias("rule"))
        no_plan = added.join(tariffs.select("plan_id"), "plan_id", "left_anti").select(
            *key_cols, F.lit("unknown_plan").alias("rule"))
        return multiple.unionByName(backwards).unionByName(no_number).unionByName(no_plan)

    return Merge(candidate, check)


def new_cdrs(core: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged CDRs that core does not hold under plain equality of the match columns.

    A NULL type or end never matches, so such rows are new on every replay.
    Only core rows inside the batch's start-time range are read; a store
    partitioned by ``call_month`` is pruned to the months the batch holds, so
    one very late CDR adds one month.
    """
    months = staged.where("call_start_time is not null").groupBy(
        F.date_format("call_start_time", "yyyy-MM").alias("month")).agg(
        F.min("call_start_time").alias("first"), F.max("call_start_time").alias("last")).collect()
    if not months:
        return staged.limit(0)
    window = core.where(F.col("call_start_time").between(
        ts_lit(min(m["first"] for m in months)), ts_lit(max(m["last"] for m in months))))
    if "call_month" in core.columns:
        window = window.where(F.col("call_month").isin([m["month"] for m in months]))
    # The batch is small beside the usage stored, so it is the side that is hashed; stored usage is never sorted.
    repeated = window.select(*CDR_MATCH).join(staged.select(*CDR_MATCH).hint("shuffle_hash"), CDR_MATCH, "left_semi")
    return staged.join(repeated.select(*[F.col(c).alias(f"_c_{c}") for c in CDR_MATCH]),
                       [F.col(c) == F.col(f"_c_{c}") for c in CDR_MATCH], "left_anti")


def merge_cdrs(core: DataFrame, staged: DataFrame, run: dt.datetime,
               core_window: DataFrame | None = None, last_id: int | None = None) -> Merge:
    """Insert staged CDRs that core does not yet hold; stored usage never changes.

    ``candidate`` holds only the inserted rows (core is append-only); the merge
    fails if any inserted row has a negative cost. ``core_window`` may give the
    core rows to compare against (e.g. only the months the batch touches).
    ``last_id`` is the highest stored id; without it, all of core is read for it.
    """
    fresh = new_cdrs(core_window if core_window is not None else core, staged)
    inserted = assign_ids(fresh, "cdr_id", ["source_file_name", "line_no"],
                          max_id(core, "cdr_id") if last_id is None else last_id).select(
        *[c for c in CDR_COLUMNS if c not in ("created_at",)], ts_lit(run).alias("created_at"),
        "line_no", F.lit("INSERT").alias("change"))

    def check(cand: DataFrame) -> DataFrame:
        return cand.where(F.col("call_cost") < 0).select(
            "source_file_name", "line_no", F.lit("negative_cost").alias("rule"))

    return Merge(inserted, check)
