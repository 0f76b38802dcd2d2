"""Surrogate keys and size-checked broadcasts.

New ids must be unique, above the stored maximum and the same on every run
whatever the partitioning or cluster size. A global ``row_number`` would put
every row in one task and ``monotonically_increasing_id`` depends on the
partitioning. Instead rows are range-partitioned on their key, numbered in
key order inside each partition, and offset by the row counts of the earlier
partitions: the id is the row's rank in key order, however the ranges fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.session import shared_dir

# Largest row count broadcast after a size check.
BROADCAST_ROW_LIMIT = 1_000_000


def assign_ids(df: DataFrame, id_col: str, order_cols: Sequence[str], start_after: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start_after + rank of the row in ``order_cols`` order.

    Give a unique key in ``order_cols`` so that equal inputs always receive
    equal ids (NULLs sort first). The input is checkpointed to the shared
    folder first, as finding the ranges reads it once more than dealing it
    out; so its plan runs once. The ranges are checkpointed too, so that the
    partition layout that was counted is the one that is numbered. Without
    ``partitions``, adaptive execution sizes the ranges by their bytes, and few
    rows leave few partitions. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    shared_dir(spark)
    rows = df.checkpoint()
    ranged = rows.repartitionByRange(*([partitions] if partitions else []), *order_cols).sortWithinPartitions(
        *order_cols).withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    part_of = F.shiftright(F.col("_pos"), 33)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy(part_of.alias("_part")).count().collect())
    offsets, running = [], int(start_after)
    for part, n in counts:
        offsets.append((part, running))
        running += n
    table = spark.createDataFrame(offsets, "_part long, _offset long")
    index = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    return ranged.withColumn("_part", part_of).join(F.broadcast(table), "_part").withColumn(
        id_col, F.col("_offset") + index + 1).drop("_pos", "_part", "_offset")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a table proven small by counting it; else unchanged.

    Beyond the limit the join stays a shuffle join that adaptive execution may
    still convert at runtime from measured sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
