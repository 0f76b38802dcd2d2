"""Feed layouts and table rules, kept as data.

One scanner, one validator and one history projection serve every table; the
differences between tables live here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field kinds of a feed: text stays text; date is yyyy-MM-dd; time is
# yyyy-MM-dd HH:mm:ss; number is a plain decimal kept exactly as
# decimal(38,10); money is a plain decimal stored as decimal(10,2).
TEXT, DATE, TIME, NUMBER, MONEY = "text", "date", "time", "number", "money"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = TEXT
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class FeedSpec:
    feed: str                     # file prefix, e.g. "cdr" in cdr_data_20250701.csv
    table: str                    # raw feed table name
    fields: tuple[Field, ...]
    raw_fields: tuple[str, ...]   # fields joined into an error-log raw record
    raw_sep: str = ","

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


CDR_FEED = FeedSpec(
    feed="cdr",
    table="cdr_feed",
    fields=(
        Field("subscriber_msisdn", TEXT, 20, required=True),
        Field("call_type", TEXT, 20),
        Field("call_start_time", TIME),
        Field("call_end_time", TIME),
        Field("call_duration_sec", NUMBER),
        Field("destination_number", TEXT, 20),
        Field("call_cost", NUMBER),
        Field("call_direction", TEXT, 10),
        Field("source_file_name", TEXT, 255),
    ),
    raw_fields=("subscriber_msisdn", "call_type", "call_start_time", "call_end_time",
                "call_duration_sec", "destination_number", "call_cost", "call_direction"),
)

SUBSCRIBER_FEED = FeedSpec(
    feed="subscriber",
    table="subscriber_feed",
    fields=(
        Field("msisdn", TEXT, 20, required=True),
        Field("first_name", TEXT, 100),
        Field("last_name", TEXT, 100),
        Field("date_of_birth", DATE),
        Field("email_address", TEXT, 100),
        Field("registration_date", DATE),
        Field("status", TEXT, 20),
        Field("source_file_name", TEXT, 255),
    ),
    raw_fields=("msisdn", "first_name", "last_name", "date_of_birth", "email_address",
                "registration_date", "status", "source_file_name"),
)

TARIFF_FEED = FeedSpec(
    feed="tariff_plan",
    table="tariff_feed",
    fields=(
        Field("plan_id", TEXT, 20, required=True),
        Field("plan_name", TEXT, 100),
        Field("description", TEXT, 255),
        Field("monthly_fee", MONEY),
        Field("call_rate_per_minute", MONEY),
        Field("sms_rate_per_message", MONEY),
        Field("data_rate_per_mb", MONEY),
        Field("data_limit_mb", MONEY),
        Field("voice_limit_minutes", MONEY),
        Field("sms_limit", MONEY),
        Field("valid_from", DATE),
        Field("valid_to", DATE),
        Field("source_file_name", TEXT, 255),
    ),
    raw_fields=("plan_name", "description", "monthly_fee", "call_rate_per_minute",
                "sms_rate_per_message", "data_rate_per_mb", "data_limit_mb",
                "voice_limit_minutes", "sms_limit", "valid_from", "valid_to"),
)

SUBSCRIBER_PLAN_FEED = FeedSpec(
    feed="subscriber_plan",
    table="subscriber_plan_feed",
    fields=(
        Field("subscriber_msisdn", TEXT, 20, required=True),
        Field("plan_id", TEXT, 20, required=True),
        Field("plan_start_date", DATE),
        Field("plan_end_date", DATE),
        Field("source_file_name", TEXT, 255),
    ),
    raw_fields=("subscriber_msisdn", "plan_id", "plan_start_date", "plan_end_date"),
    raw_sep=", ",
)

FEEDS = {spec.feed: spec for spec in (CDR_FEED, SUBSCRIBER_FEED, TARIFF_FEED, SUBSCRIBER_PLAN_FEED)}

# Allowed values of the constrained columns.
CALL_TYPES = ("VOICE", "SMS", "DATA")
CALL_DIRECTIONS = ("INBOUND", "OUTBOUND")
STAGED_STATUSES = ("ACTIVE", "SUSPENDED", "INACTIVE")
CORE_STATUSES = ("ACTIVE", "SUSPENDED", "TERMINATED", "INACTIVE")
INVOICE_STATUSES = ("PAID", "PARTIALLY_PAID", "UNPAID", "OVERDUE")
NOTIFICATION_TYPES = ("Billing alert", "Payment alert", "Fraud alert", "Payment reminder")
NOTIFICATION_STATUSES = ("READ", "SENT", "FAILED")
NOTIFICATION_CHANNELS = ("SMS", "EMAIL", "APP")

# Largest staged call duration: the column is a five-digit whole number.
MAX_DURATION_SEC = 99_999

# Column lists of the core tables, in stored order.
SUBSCRIBER_COLUMNS = ["subscriber_id", "msisdn", "first_name", "last_name", "date_of_birth",
                      "email_address", "registration_date", "status", "created_at",
                      "created_by", "updated_at", "updated_by"]
TARIFF_COLUMNS = ["plan_id", "plan_name", "description", "monthly_fee", "call_rate_per_minute",
                  "sms_rate_per_message", "data_rate_per_mb", "data_limit_mb",
                  "voice_limit_minutes", "sms_limit", "valid_from", "valid_to", "created_at",
                  "created_by", "updated_at", "updated_by"]
SUBSCRIBER_PLAN_COLUMNS = ["subscriber_plan_id", "subscriber_msisdn", "plan_id",
                           "plan_start_date", "plan_end_date", "created_at", "created_by",
                           "updated_at", "updated_by"]
CDR_COLUMNS = ["cdr_id", "subscriber_msisdn", "call_type", "call_start_time", "call_end_time",
               "call_duration_sec", "destination_number", "call_cost", "call_direction",
               "created_at", "source_file_name"]
INVOICE_COLUMNS = ["invoice_id", "subscriber_id", "billing_period_start", "billing_period_end",
                   "total_amount_due", "generated_date", "due_date", "status", "created_at",
                   "created_by", "updated_at", "updated_by"]
PAYMENT_COLUMNS = ["payment_id", "invoice_id", "payment_date", "payment_amount",
                   "payment_method", "reference_number", "created_at", "created_by"]
NOTIFICATION_COLUMNS = ["notification_id", "subscriber_id", "notification_type", "sent_date",
                        "status", "channel", "message"]

# Columns each history table captures besides the change stamps.
HISTORY_COLUMNS = {
    "subscriber": ["subscriber_id", "msisdn", "first_name", "last_name", "date_of_birth",
                   "email_address", "registration_date", "status", "national_id"],
    "subscriber_plan": ["subscriber_plan_id", "subscriber_msisdn", "plan_id",
                        "plan_start_date", "plan_end_date"],
    "call_detail_record": ["cdr_id", "subscriber_msisdn", "call_type", "call_start_time",
                           "call_end_time", "call_duration_sec", "destination_number",
                           "call_cost", "call_direction"],
    "invoice": ["invoice_id", "subscriber_id", "billing_period_start", "billing_period_end",
                "total_amount_due", "generated_date", "due_date", "status"],
    "payment": ["payment_id", "invoice_id", "payment_date", "payment_amount",
                "payment_method", "reference_number"],
}
