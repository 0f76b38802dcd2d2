"""What differs between two snapshots of a table, without joining all of it.

Rows are spread over buckets by their key, and each side adds up one hash per
bucket, whatever the order of its rows. Only rows of buckets whose sums differ
are joined, so the work of the join follows the number of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BUCKET = 64


def bucket_sums(rows: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """Row count and sum of row hashes per bucket of ``key``."""
    # 40 bits of a hash leave room to add up millions of rows.
    hashed = F.shiftrightunsigned(F.xxhash64(key, *columns), 24)
    return rows.groupBy(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")).agg(
        F.count("*").alias("rows"), F.sum(hashed).alias("hashes"))


def differing_buckets(before: DataFrame, after: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """Buckets in which the two sides do not hold the same rows."""
    sides = bucket_sums(before, key, columns, buckets).unionByName(bucket_sums(after, key, columns, buckets))
    return sides.groupBy("bucket").agg(
        F.count("*").alias("sides"), F.min("rows").alias("low"), F.max("rows").alias("high"),
        F.min("hashes").alias("least"), F.max("hashes").alias("most")).where(
        "sides < 2 or low <> high or least <> most").select("bucket")


def as_text(column: str, kind: T.DataType) -> Column:
    """A value as text: amounts with two decimals, dates as yyyy-MM-dd."""
    value = F.col(column)
    return (value.cast("decimal(38,2)") if isinstance(kind, T.DecimalType) and kind.scale else value).cast("string")


def changed_values(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per value that differs in a row both sides hold: ``row_key``, ``column_name``, ``old_value``, ``new_value``.

    Two NULLs are equal. Values compare as the text they are shown as. Both
    sides have the columns in the types of ``before``.
    """
    buckets = max(1, before.count() // ROWS_PER_BUCKET)
    types = {field.name: field.dataType for field in before.schema.fields}
    old, new = [side.select(key, *[F.col(c).cast(types[c]).alias(c) for c in columns]) for side in (before, after)]
    differing = differing_buckets(old, new, key, columns, buckets)

    def suspects(side: DataFrame, name: str) -> DataFrame:
        found = side.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets))).join(differing, "bucket", "left_semi")
        return found.select(F.col(key).cast("string").alias("row_key"), F.struct(*[as_text(c, types[c]).alias(c) for c in columns]).alias(name))

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                       for c in columns])
    return suspects(old, "old").join(suspects(new, "new"), "row_key").select("row_key", F.inline(values)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))


def history_gaps(changed: DataFrame, history: DataFrame, snapshot: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Where a load's change history and its new snapshot disagree: ``row_key`` and ``problem``.

    ``changed`` are rows of :func:`changed_values`; ``columns`` are those the history captures.
    """
    recorded = history.where("change_type = 'UPDATE'").select(F.col(key).cast("string").alias("row_key"))
    missing = changed.select("row_key").distinct().join(recorded, "row_key", "left_anti").select(
        "row_key", F.lit("CHANGE_WITHOUT_HISTORY").alias("problem"))
    captured = [F.col(c).cast(snapshot.schema[c].dataType).alias(c) for c in columns]
    stale = history.select(*captured).subtract(snapshot.select(*columns)).select(
        F.col(key).cast("string").alias("row_key"), F.lit("HISTORY_DIFFERS").alias("problem"))
    return missing.unionByName(stale)
