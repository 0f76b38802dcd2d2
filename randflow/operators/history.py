"""Change history: one projection of a change set serves every audited table.

INSERT and UPDATE rows hold the values after the change, DELETE rows the
values before it, each stamped with the change time and user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit
from randflow.schemas import HISTORY_COLUMNS


def store_history(rows: DataFrame, path: str) -> None:
    """Append history rows to a history table, each under a new unique ``audit_id``."""
    rows.select(F.uuid().alias("audit_id"), "*").write.mode("append").parquet(path)


def history_rows(changes: DataFrame, table: str, change_type, when: dt.datetime, user: str,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """History rows of ``table`` for a change set.

    ``change_type`` is a literal such as "INSERT" or the name of a column that
    holds it per row. Captured columns missing from the change set are NULL
    (e.g. ``national_id``, which no feed fills).
    """
    cols = []
    for name in HISTORY_COLUMNS[table]:
        cols.append(F.col(name) if name in changes.columns else F.lit(None).cast("string").alias(name))
    kind = F.col(change_type) if change_type in changes.columns else F.lit(change_type)
    return changes.select(*cols, kind.alias("change_type"), ts_lit(when).alias("change_timestamp"),
                          F.lit(user).alias("changed_by"), *extra)
