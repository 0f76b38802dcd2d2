"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# South African mobile number: +27 and nine ASCII digits, nothing around it.
# \z rather than $ so that a trailing line break does not pass.
MSISDN_PATTERN = r"^\+27[0-9]{9}\z"
# Accepted e-mail shape, matched ignoring case.
EMAIL_PATTERN = r"(?i)^[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\z"
# Plain decimal: optional sign, digits, optional point and digits, spaces around.
PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, free of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def is_valid_msisdn(col: Column) -> Column:
    """True when the text is a South African mobile number; NULL gives false."""
    return F.coalesce(col.rlike(MSISDN_PATTERN), F.lit(False))


def byte_length(col: Column) -> Column:
    return F.octet_length(col)


def parse_date(col: Column) -> Column:
    """yyyy-MM-dd on the calendar, else NULL (unpadded or impossible dates fail)."""
    return F.when(col.rlike(DATE_PATTERN), col.try_cast("date"))


def parse_time(col: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss on the calendar as timestamp_ntz, else NULL."""
    return F.when(col.rlike(TIME_PATTERN), col.try_cast("timestamp_ntz"))


def parse_decimal(col: Column, type_name: str) -> Column:
    """A plain decimal converted to ``type_name`` (rounding half up), else NULL."""
    return F.when(col.rlike(PLAIN_DECIMAL_PATTERN), F.trim(col).try_cast(type_name))


def whole_number(col: Column) -> Column:
    """The text read as a whole number after trimming spaces, else NULL."""
    return F.when(col.rlike(WHOLE_NUMBER_PATTERN),
                  F.trim(col).try_cast("decimal(38,0)").try_cast("bigint"))


def round_half_up(col: Column, scale: int, type_name: str) -> Column:
    """Round a decimal half up to ``scale`` places and narrow it to ``type_name``."""
    return F.round(col, scale).try_cast(type_name)


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def joined_text(cols: Sequence[str], sep: str = ",") -> Column:
    """Fields joined by ``sep`` with NULL as empty text."""
    return F.concat_ws(sep, *[text_or_empty(F.col(c)) for c in cols])


def first_failure(rules: Sequence[tuple[Column, int, Column]]) -> Column:
    """struct(code, message) of the first rule whose condition is TRUE, else NULL.

    A NULL condition never fires, as in SQL CHECK semantics.
    """
    out = None
    for cond, code, message in rules:
        value = F.struct(F.lit(code).cast("int").alias("code"), message.alias("message"))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def concat_text(*parts) -> Column:
    """Concatenate strings and columns, NULL columns counting as empty text."""
    cols = [F.lit(p) if isinstance(p, str) else text_or_empty(p) for p in parts]
    return F.concat(*cols)


def money_text(amount: Column) -> Column:
    """Amount with thousands commas and two decimals, padded to 11 characters.

    The field holds up to 999,999.99; larger amounts print as 11 '#'.
    """
    return F.when(amount.isNull(), F.lit(None).cast("string")).when(
        F.abs(amount) >= F.lit(1_000_000), F.lit("#" * 11)
    ).otherwise(F.lpad(F.format_number(amount, 2), 11, " "))


def short_money_text(amount: Column) -> Column:
    """Amount with two decimals and no separators, padded to 8 characters.

    The field holds up to 9,999.99; larger amounts print as 8 '#'.
    """
    return F.when(amount.isNull(), F.lit(None).cast("string")).when(
        F.abs(amount) >= F.lit(10_000), F.lit("#" * 8)
    ).otherwise(F.lpad(amount.cast("decimal(12,2)").cast("string"), 8, " "))


def month_year_text(day: Column) -> Column:
    """English month name padded to 9 characters, a space and the year."""
    return F.concat(F.rpad(F.date_format(day, "MMMM"), 9, " "), F.lit(" "),
                    F.date_format(day, "yyyy"))


def bill_message(period_start: Column, amount: Column, due: Column) -> Column:
    return F.concat(F.lit("Your bill for "), month_year_text(period_start), F.lit(" is R"),
                    money_text(amount), F.lit(". Due date: "), F.date_format(due, "dd-MMM-yyyy"))


def payment_message(amount: Column) -> Column:
    return F.concat(F.lit("Payment received: R"), short_money_text(amount), F.lit(" Thank you :)"))
