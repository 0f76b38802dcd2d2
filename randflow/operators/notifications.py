"""Notification rows: composing messages and storing valid ones.

Notifications are table rows; delivery happens elsewhere. Invalid rows go to
the error log instead of failing the job that produced them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.functions.columns import bill_message, concat_text, payment_message, ts_lit
from randflow.schemas import NOTIFICATION_CHANNELS, NOTIFICATION_STATUSES, NOTIFICATION_TYPES

MAX_MESSAGE_BYTES = 4000


def billing_alerts(invoices: DataFrame, sent: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """One e-mail Billing alert per invoice, in the fixed bill message format."""
    return invoices.select(
        *keep, "subscriber_id",
        F.lit("Billing alert").alias("notification_type"),
        F.lit("EMAIL").alias("channel"),
        F.lit("SENT").alias("status"),
        ts_lit(sent).alias("sent_date"),
        bill_message(F.col("billing_period_start"), F.col("total_amount_due"),
                     F.col("due_date")).alias("message"),
    )


def payment_alerts(accepted: DataFrame, sent: dt.datetime | None = None) -> DataFrame:
    """One SMS Payment alert per accepted payment (needs subscriber_id, payment_amount)."""
    sent_col = ts_lit(sent) if sent is not None else F.col("payment_date")
    return accepted.select(
        "payment_seq", "subscriber_id",
        F.lit("Payment alert").alias("notification_type"),
        F.lit("SMS").alias("channel"),
        F.lit("SENT").alias("status"),
        sent_col.alias("sent_date"),
        payment_message(F.col("payment_amount")).alias("message"),
    )


def validate_notifications(rows: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Tag notification rows with ``stored`` and an error message.

    A missing status means SENT. A row is invalid when its type, status or
    channel is outside the allowed values, its subscriber is unknown or its
    message is longer than 4000 bytes.
    """
    known = subscribers.select("subscriber_id", F.lit(True).alias("_known")).distinct()
    tagged = rows.withColumn("status", F.coalesce(F.col("status"), F.lit("SENT"))).join(
        known, "subscriber_id", "left")
    problem = (F.when(~F.col("notification_type").isin(*NOTIFICATION_TYPES) | F.col("notification_type").isNull(),
                      concat_text("Invalid notification type: ", F.col("notification_type")))
                .when(~F.col("status").isin(*NOTIFICATION_STATUSES),
                      concat_text("Invalid notification status: ", F.col("status")))
                .when(~F.col("channel").isin(*NOTIFICATION_CHANNELS) | F.col("channel").isNull(),
                      concat_text("Invalid notification channel: ", F.col("channel")))
                .when(F.col("_known").isNull(),
                      concat_text("Unknown subscriber: ", F.col("subscriber_id")))
                .when(F.octet_length("message") > MAX_MESSAGE_BYTES, F.lit("Message longer than 4000 bytes")))
    return tagged.withColumn("error_message", problem).withColumn(
        "stored", F.col("error_message").isNull()).drop("_known")


def notification_errors(tagged: DataFrame, when: dt.datetime) -> DataFrame:
    """Error-log rows for invalid notifications."""
    return tagged.where(~F.col("stored")).select(
        F.lit("NOTIFICATIONS_PRC").alias("process"),
        F.lit("NOTIFICATION").alias("affected_table"),
        ts_lit(when).alias("error_time"),
        F.lit(None).cast("int").alias("error_code"),
        "error_message",
        F.concat_ws(",", F.col("subscriber_id").cast("string"), F.coalesce("notification_type", F.lit("")),
                     F.coalesce("channel", F.lit(""))).alias("raw_record"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
