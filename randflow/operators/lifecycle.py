"""Lifecycle operators: cascading deletes, overdue marking, archiving, fraud flags."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.functions.columns import concat_text, ts_lit
from randflow.operators.reports import covering_invoices


@dataclass
class CascadeResult:
    deleted: dict[str, DataFrame]     # old rows removed, per table
    survivors: dict[str, DataFrame]   # next snapshot, per table


def cascade_delete(subscribers: DataFrame, plans: DataFrame, cdrs: DataFrame, invoices: DataFrame,
                   doomed: DataFrame) -> CascadeResult:
    """Delete ``doomed`` subscribers (their subscriber_id and msisdn) with their children.

    Enrolments and CDRs go by number, invoices by subscriber id. Each level is
    a semi join for the deleted rows and an anti join for the survivors.
    """
    ids = doomed.select("subscriber_id").distinct()
    numbers = doomed.select(F.col("msisdn").alias("subscriber_msisdn")).distinct()
    deleted = {
        "subscriber": subscribers.join(ids, "subscriber_id", "left_semi"),
        "subscriber_plan": plans.join(numbers, "subscriber_msisdn", "left_semi"),
        "call_detail_record": cdrs.join(numbers, "subscriber_msisdn", "left_semi"),
        "invoice": invoices.join(ids, "subscriber_id", "left_semi"),
    }
    survivors = {
        "subscriber": subscribers.join(ids, "subscriber_id", "left_anti"),
        "subscriber_plan": plans.join(numbers, "subscriber_msisdn", "left_anti"),
        "call_detail_record": cdrs.join(numbers, "subscriber_msisdn", "left_anti"),
        "invoice": invoices.join(ids, "subscriber_id", "left_anti"),
    }
    return CascadeResult(deleted, survivors)


def delete_tariffs(tariffs: DataFrame, plans: DataFrame, doomed_plan_ids: DataFrame) -> CascadeResult:
    """Delete tariffs (column ``plan_id``) with the enrolments in them."""
    ids = doomed_plan_ids.select("plan_id").distinct()
    return CascadeResult(
        deleted={"tariff_plan": tariffs.join(ids, "plan_id", "left_semi"),
                 "subscriber_plan": plans.join(ids, "plan_id", "left_semi")},
        survivors={"tariff_plan": tariffs.join(ids, "plan_id", "left_anti"),
                   "subscriber_plan": plans.join(ids, "plan_id", "left_anti")})


def delete_invoices(invoices: DataFrame, payments: DataFrame, doomed_invoice_ids: DataFrame) -> CascadeResult:
    """Delete invoices (column ``invoice_id``) with their payments."""
    ids = doomed_invoice_ids.select("invoice_id").distinct()
    return CascadeResult(
        deleted={"invoice": invoices.join(ids, "invoice_id", "left_semi"),
                 "payment": payments.join(ids, "invoice_id", "left_semi")},
        survivors={"invoice": invoices.join(ids, "invoice_id", "left_anti"),
                   "payment": payments.join(ids, "invoice_id", "left_anti")})


def mark_overdue(invoices: DataFrame, overdue: DataFrame, when: dt.datetime, user: str) -> DataFrame:
    """Invoice snapshot with the overdue invoices set to OVERDUE and stamped."""
    flagged = overdue.select("invoice_id", F.lit(True).alias("_overdue"))
    marked = invoices.join(flagged, "invoice_id", "left")
    hit = F.coalesce(F.col("_overdue"), F.lit(False))
    return marked.select(
        *[F.when(hit, F.lit("OVERDUE")).otherwise(F.col(c)).alias(c) if c == "status"
          else F.when(hit, ts_lit(when)).otherwise(F.col(c)).alias(c) if c == "updated_at"
          else F.when(hit, F.lit(user)).otherwise(F.col(c)).alias(c) if c == "updated_by"
          else F.col(c) for c in invoices.columns],
        hit.alias("changed"))


def billed_cdr_ids(cdrs: DataFrame, invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The ids of CDRs covered by an invoice of their number."""
    return covering_invoices(cdrs, invoices, subscribers).select("cdr_id").distinct()


def split_by_id(cdrs: DataFrame, covered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(CDRs whose id is in ``covered``, the rest); store ``covered`` first, as both sides read it."""
    return cdrs.join(covered, "cdr_id", "left_semi"), cdrs.join(covered, "cdr_id", "left_anti")


def fraud_flags(cdrs: DataFrame, subscribers: DataFrame, quantile: float = 0.99, multiple: int = 5,
                min_contacts: int = 20) -> DataFrame:
    """Subscriber-days whose outbound activity is far above the population.

    Per number and day: outbound VOICE and SMS rows (``contacts``) and distinct
    destinations. A day is flagged HIGH_VOLUME when its contacts exceed both
    ``min_contacts`` and ``multiple`` times the population's ``quantile`` of
    daily contacts, else WIDE_SPREAD when its distinct destinations exceed the
    same bounds for destinations. The quantile comes from one mergeable sketch
    and is robust to the outliers it is meant to expose.
    """
    outbound = cdrs.where((F.col("call_direction") == "OUTBOUND") & F.col("call_type").isin("VOICE", "SMS"))
    daily = outbound.groupBy("subscriber_msisdn", F.to_date("call_start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.approx_count_distinct("destination_number").alias("destinations"))
    limits = daily.agg(F.percentile_approx("contacts", quantile).alias("c"),
                       F.percentile_approx("destinations", quantile).alias("d")).first()
    contact_limit = max(int(limits["c"] or 0) * multiple, min_contacts)
    spread_limit = max(int(limits["d"] or 0) * multiple, min_contacts)
    flagged = daily.select(
        "subscriber_msisdn", "call_date", "contacts", "destinations",
        F.when(F.col("contacts") > contact_limit, F.lit("HIGH_VOLUME"))
         .when(F.col("destinations") > spread_limit, F.lit("WIDE_SPREAD")).alias("reason"),
        F.lit(contact_limit).alias("contact_limit"), F.lit(spread_limit).alias("spread_limit"),
    ).where(F.col("reason").isNotNull())
    return flagged.join(subscribers.select("subscriber_id", F.col("msisdn").alias("subscriber_msisdn")),
                        "subscriber_msisdn")


def fraud_notifications(flags: DataFrame, sent: dt.datetime) -> DataFrame:
    """One SMS Fraud alert per flagged subscriber-day."""
    return flags.select(
        "subscriber_id", F.lit("Fraud alert").alias("notification_type"), F.lit("SMS").alias("channel"),
        F.lit("SENT").alias("status"), ts_lit(sent).alias("sent_date"),
        concat_text("Unusual activity on ", F.col("subscriber_msisdn"), " on ",
                    F.date_format("call_date", "dd-MMM-yyyy"), ": ", F.col("contacts").cast("string"),
                    " outbound contacts. Call us if this was not you.").alias("message"))
