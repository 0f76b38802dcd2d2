"""Reading the stored tables.

A :class:`TableSet` names a folder that holds one Parquet table per name
(``<root>/<name>.parquet``, a file or a folder). Reads are lazy, so filters and
column selections reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit


class TableSet:
    """The tables of one store, read from ``root`` or overridden in memory."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 last_ids: dict[str, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})
        self._last_ids = dict(last_ids or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, schema: str) -> DataFrame:
        """The table's files as a stream, each read once."""
        # Written as a pattern: the file source takes any plain path for a folder.
        return self.spark.readStream.schema(schema).parquet(f"{self.root}/{{{name}}}.parquet")

    def holds(self, name: str) -> bool:
        """Whether the store has the table at all."""
        if name in self._overrides:
            return True
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def last_id(self, name: str, id_col: str) -> int:
        """The highest id of a table, 0 where the store has none; the table is read only if nobody noted it."""
        if name in self._last_ids:
            return self._last_ids[name]
        return int(self.table(name).agg(F.max(id_col)).first()[0] or 0) if self.holds(name) else 0

    def with_tables(self, **tables: DataFrame) -> "TableSet":
        """A copy in which the given names read from DataFrames instead."""
        return TableSet(self.spark, self.root, {**self._overrides, **tables},
                        {name: last for name, last in self._last_ids.items() if name not in tables})

    def with_last_ids(self, **last_ids: int) -> "TableSet":
        """A copy that knows the highest ids of these tables."""
        return TableSet(self.spark, self.root, self._overrides, {**self._last_ids, **last_ids})

    # Shorthands for the core tables and feeds.
    subscriber = property(lambda self: self.table("subscriber"))
    tariff_plan = property(lambda self: self.table("tariff_plan"))
    subscriber_plan = property(lambda self: self.table("subscriber_plan"))
    call_detail_record = property(lambda self: self.table("call_detail_record"))
    invoice = property(lambda self: self.table("invoice"))
    payment_request = property(lambda self: self.table("payment_request"))
    file_archive_log = property(lambda self: self.table("file_archive_log"))

    def cdrs_between(self, first: dt.datetime, last: dt.datetime) -> DataFrame:
        """CDRs whose start lies in [first, last]; the bounds reach the scan.

        A store partitioned by ``call_month`` is pruned to the months spanned.
        """
        # The bounds come first: where ``call_month`` is computed, only rows inside them need it.
        cdrs = self.call_detail_record.where(F.col("call_start_time").between(ts_lit(first), ts_lit(last)))
        if "call_month" in cdrs.columns:
            cdrs = cdrs.where(F.col("call_month").isin(month_span(first.date(), last.date())))
        return cdrs


def month_span(first: dt.date, last: dt.date) -> list[str]:
    """yyyy-MM of every calendar month from ``first`` to ``last``."""
    out, cur = [], first.replace(day=1)
    while cur <= last:
        out.append(f"{cur:%Y-%m}")
        cur = (cur + dt.timedelta(days=32)).replace(day=1)
    return out
