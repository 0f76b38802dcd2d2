"""A bounded sample of labelled documents, the same in every run, to learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1_000_003
LONGEST = 200_000     # characters; longer documents are scored but never serve as examples


def below(share: Column | float) -> Column:
    """True for about that share of the rows, by the hash in column ``place``."""
    return F.pmod("place", F.lit(_RANGE)) < F.lit(share) * _RANGE


def examples_of_each(rows: DataFrame, group_col: str, size: int, least: int) -> pa.Table:
    """About ``size`` rows shared evenly by all groups, but ``least`` of each, in the order of their ``place``.

    Groups are counted over all rows first; one with fewer rows gives all it
    has. No row is sorted or moved to choose them.
    """
    counts = {r[group_col]: r["count"] for r in rows.groupBy(group_col).count().collect()}
    each = max(size // max(len(counts), 1), least)
    shares = rows.sparkSession.createDataFrame([(group, each / count) for group, count in counts.items()],
                                               f"{group_col} string, share double")
    chosen = rows.join(F.broadcast(shares), group_col).where(below(F.col("share"))).drop("share")
    return chosen.limit(2 * each * max(len(counts), 1)).toArrow().sort_by([("place", "ascending"), (group_col, "ascending")]).combine_chunks()


def labelled_examples(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str, label_col: str,
                      size: int, each: bool) -> pa.Table:
    """``text`` and ``label`` of about ``size`` documents, or as many of each label.

    Which count is settled from ids alone before any text moves.
    """
    own = docs.where(learn & (F.length(text_col) <= LONGEST)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").join(own.select("id").distinct(), "id", "left_semi")
             .groupBy("id").agg(F.min("label").alias("label")).withColumn("place", F.xxhash64("id")).checkpoint())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = [min(1.0, size / max(counts.get(x, 0) if each else sum(counts.values()), 1)) for x in (0, 1)]
    chosen = known.where(below(F.when(F.col("label") == 1, share[1]).otherwise(share[0])))
    found = own.join(F.broadcast(chosen), "id").select("text", "label", "place").limit(4 * size).toArrow()
    return found.sort_by("place").combine_chunks()


def only_chunk(column: pa.ChunkedArray) -> pa.Array:
    found = column.combine_chunks()
    return found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
