"""Core tables as they stood at past moments, from a starting snapshot and the change history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit

FOREVER = dt.datetime(9999, 12, 31)
BEFORE_ALL = dt.datetime(1, 1, 1)


def versions_at(start: DataFrame, history: DataFrame, key: str, columns: list[str], moments: list[dt.datetime]) -> DataFrame:
    """Rows of a table at each moment (``as_of``), in one pass for all moments.

    Every version of a row holds from its change until the next one of the same
    key; a DELETE ends it. A change stamped with the moment itself is in effect.
    """
    first = start.select(*columns, ts_lit(BEFORE_ALL).alias("_from"), F.lit("START").alias("_change"))
    later = history.select(*columns, F.col("change_timestamp").alias("_from"), F.col("change_type").alias("_change"))
    # Changes of one time apply in the order start, insert, update, delete.
    rank = F.array_position(F.array(*map(F.lit, ("START", "INSERT", "UPDATE", "DELETE"))), F.col("_change"))
    order = Window.partitionBy(key).orderBy("_from", rank)
    until = F.coalesce(F.lead("_from").over(order), ts_lit(FOREVER))
    lives = first.unionByName(later).withColumn("_until", until).where("_change <> 'DELETE' and _from < _until")
    asked = F.array(*map(ts_lit, moments))
    return lives.select(*columns, F.explode(F.filter(asked, lambda m: (m >= F.col("_from")) & (m < F.col("_until")))).alias("as_of"))


def counts_at(start: DataFrame, history: DataFrame, group: str, moments: list[dt.datetime], name: str) -> DataFrame:
    """How many rows each ``group`` value had at each moment.

    Rows never move between groups, so inserts and deletes up to the moment are
    added to the starting count and no single row is followed.
    """
    change = F.when(F.col("change_type") == "INSERT", 1).when(F.col("change_type") == "DELETE", -1)
    steps = start.groupBy(group).agg(F.count("*").alias("step")).withColumn("at", ts_lit(BEFORE_ALL)).unionByName(
        history.where("change_type in ('INSERT', 'DELETE')").groupBy(group, F.col("change_timestamp").alias("at")).agg(
            F.sum(change).alias("step")))
    asked = F.array(*map(ts_lit, moments))
    return steps.select(group, "step", F.explode(F.filter(asked, lambda m: m >= F.col("at"))).alias("as_of")).groupBy(
        group, "as_of").agg(F.sum("step").alias(name))


def subscribers_at(start: dict[str, DataFrame], history: dict[str, DataFrame], moments: list[dt.datetime]) -> DataFrame:
    """Subscribers at each moment, with their enrolments, usage rows and invoices then.

    Both maps hold ``subscriber``, ``subscriber_plan``, ``call_detail_record`` and ``invoice``.
    """
    columns = ["subscriber_id", "msisdn", "first_name", "last_name", "email_address", "status"]
    found = versions_at(start["subscriber"], history["subscriber"], "subscriber_id", columns, moments)
    children = {"subscriber_plan": ("subscriber_msisdn", "enrolments"), "call_detail_record": ("subscriber_msisdn", "cdrs"),
                "invoice": ("subscriber_id", "invoices")}
    for table, (group, name) in children.items():
        counts = counts_at(start[table], history[table], group, moments, name)
        if group == "subscriber_msisdn":
            counts = counts.withColumnRenamed(group, "msisdn")
        found = found.join(counts, ["msisdn" if group == "subscriber_msisdn" else group, "as_of"], "left")
    return found.select("as_of", "msisdn", "first_name", "last_name", "email_address", "status",
                        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for _, name in children.values()])
