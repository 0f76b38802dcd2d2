"""Mix sources to target weights with nested hash thresholds, without sorting.

Every document has a fixed random hash. The words of each source are summed by
hash bucket; running sums show in which bucket the source's budget ends. Only
that bucket is divided again, by the hash's next bits, until it holds one
document. A document is then taken if its hash lies below its source's
threshold. The thresholds of larger budgets contain those of smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 5


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict:
    """Words to take from each source.

    Sources in code point order, null last, get the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    is above is shared again by weight among the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            targets |= {s: weight[s] * unit for s in free}
            break
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return {s: float(targets[s]) for s in order}


def _thresholds(sized: DataFrame, budgets: DataFrame) -> list[tuple[str | None, int]]:
    """(source, threshold): documents with a hash below it hold about the source's budget."""
    found = []
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        near = sized.join(F.broadcast(budgets), sized["source"].eqNullSafe(budgets["of"])).where(
            f"hash >= floor_hash and hash < floor_hash + {1 << (shift + LEVEL_BITS)}L")
        buckets = near.groupBy("of", "budget", "floor_hash", F.expr(f"shiftright(hash, {shift})").alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        running = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        ends = (buckets.withColumn("before", running - F.col("size")).where("before + size > budget and before <= budget")
                .groupBy("of").agg(F.min(F.struct("bucket", "before", "size", "budget", "low", "high")).alias("end"))
                .select("of", "end.*").collect())
        following = []
        for end in ends:
            rest = end.budget - end.before
            if end.low == end.high or level == LEVELS - 1:
                found.append((end.of, end.high + 1 if 2 * rest >= end.size else end.low))
            else:
                following.append((end.of, float(rest), end.bucket << shift))
        if not following:
            break
        budgets = sized.sparkSession.createDataFrame(following, "of string, budget double, floor_hash long")
    return found


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document so that sources reach their target words.

    Returns ``doc`` (the input row as a struct), ``size`` (words of the whole
    text, 0 for null), ``source_size``, ``target`` (both of its source),
    ``copies`` and ``taken`` (copies times size). Each source misses its target
    by at most half of one document. The same rows give the same mix, whatever
    their order or partitions; rows equal in id and size share a hash and are
    taken together. Null sources form a source of their own, last in order. An
    empty table gives an empty mix. One row a source reaches the driver.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), docs[source_col].cast("string").alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        docs[id_col].alias("id")).withColumn(
        "hash", F.expr(f"shiftrightunsigned(xxhash64(id, size), {64 - LEVEL_BITS * LEVELS})"))
    sized = rows.select("source", "size", "hash").checkpoint()
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    budgets = [(s, targets[s] - whole[s] * sizes[s], 0) for s in sizes if sizes[s]]
    limits = dict(_thresholds(sized, spark.createDataFrame(budgets, "of string, budget double, floor_hash long")))
    plan = spark.createDataFrame([(s, sizes[s], targets[s], whole[s], limits.get(s, 0)) for s in sizes],
                                 "of string, source_size long, target double, whole int, below long")
    return (rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["of"]))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + (F.col("hash") < F.col("below")).cast("int"))
                        .otherwise(F.least("whole", F.lit(1))))
            .select("doc", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
