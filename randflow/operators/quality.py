"""Key and reference checks: duplicates within a batch, name clashes, orphans.

All checks are joins and grouped aggregations; none pairs up the rows of a
group, so a key repeated on a third of the lines still costs linear work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(rows: DataFrame, key: str, key_text: Column) -> DataFrame:
    """Lines whose ``key`` appeared on an earlier line (file name, then line number).

    Returns the later lines with ``key_value`` and ``first_line_no``, the line
    number of the key's first line.
    """
    first = rows.groupBy(key).agg(F.min(F.struct("source_file_name", "line_no")).alias("_first"))
    return rows.join(first, key).where(
        F.struct("source_file_name", "line_no") != F.col("_first")
    ).select(key_text.alias("key_value"), "source_file_name", "line_no",
             F.col("_first.line_no").alias("first_line_no"))


def plan_name_clashes(tariff_lines: DataFrame, tariff_plan: DataFrame) -> DataFrame:
    """Tariff lines whose plan_name belongs to a different plan id.

    BATCH: an earlier line of the feed carries the name under another id;
    ``first_line_no`` is the earliest such line. EXISTING: the stored tariff
    table holds the name under another id. Ids compare as whole numbers.
    """
    lines = tariff_lines.where(F.col("plan_name").isNotNull()).select(
        "plan_name", "staged_plan_id", "source_file_name", "line_no")
    pos = F.struct("source_file_name", "line_no")
    # The first line of each name, and the first line whose id differs from it.
    first = lines.groupBy("plan_name").agg(
        F.min(F.struct("source_file_name", "line_no", "staged_plan_id")).alias("_first"))
    other = lines.join(first, "plan_name").where(
        ~F.col("staged_plan_id").eqNullSafe(F.col("_first.staged_plan_id"))
    ).groupBy("plan_name").agg(F.min(F.struct("source_file_name", "line_no", "staged_plan_id")).alias("_other"))
    marked = lines.join(first, "plan_name").join(other, "plan_name", "left")
    first_pos = F.struct(F.col("_first.source_file_name"), F.col("_first.line_no"))
    other_pos = F.struct(F.col("_other.source_file_name"), F.col("_other.line_no"))
    differs_first = ~F.col("staged_plan_id").eqNullSafe(F.col("_first.staged_plan_id"))
    earlier = F.when(differs_first & (first_pos < pos), F.col("_first.line_no")).when(
        ~differs_first & F.col("_other").isNotNull() & (other_pos < pos), F.col("_other.line_no"))
    batch = marked.select(
        F.lit("tariff_plan").alias("table_name"), F.lit("plan_name").alias("key_column"),
        F.col("plan_name").alias("key_value"), "source_file_name", "line_no",
        F.lit("BATCH").alias("conflict"), earlier.alias("first_line_no"),
    ).where(F.col("first_line_no").isNotNull())
    stored = tariff_plan.select("plan_name", F.col("plan_id").alias("_stored_id"))
    existing = lines.join(stored, "plan_name").where(
        ~F.col("staged_plan_id").eqNullSafe(F.col("_stored_id"))
    ).select(
        F.lit("tariff_plan").alias("table_name"), F.lit("plan_name").alias("key_column"),
        F.col("plan_name").alias("key_value"), "source_file_name", "line_no",
        F.lit("EXISTING").alias("conflict"), F.lit(None).cast("bigint").alias("first_line_no"),
    )
    return batch.unionByName(existing)


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` has no equal ``parent_column``."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti")
