"""Column defaults for writers that omit columns.

Only columns absent from the DataFrame are filled; a column that is present
keeps its values, explicit NULLs included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit


def defaults_for(table: str, when: dt.datetime, user: str) -> dict:
    """Default column expressions of each stored table."""
    stamp = ts_lit(when)
    return {
        "subscriber": {"status": F.lit("ACTIVE"), "created_at": stamp, "created_by": F.lit(user)},
        "tariff_plan": {"created_at": stamp, "created_by": F.lit(user)},
        "subscriber_plan": {"created_at": stamp, "created_by": F.lit(user)},
        "call_detail_record": {"created_at": stamp},
        "invoice": {"generated_date": stamp, "created_at": stamp, "created_by": F.lit(user)},
        "payment": {"payment_date": stamp, "created_at": stamp, "created_by": F.lit(user)},
        "notification": {"sent_date": stamp, "status": F.lit("SENT")},
    }[table]


def apply_defaults(rows: DataFrame, table: str, when: dt.datetime, user: str) -> DataFrame:
    """Add the table's default columns that ``rows`` lacks."""
    missing = {name: value for name, value in defaults_for(table, when, user).items()
               if name not in rows.columns}
    return rows.withColumns(missing) if missing else rows
