"""Near-duplicate vectors: learned binary codes, multi-index tables, exact rerank.

Iterative quantisation learns rotations under which the signs of the vectors'
coordinates make balanced codes. Each code is cut into short substrings, each
the key of one Hamming table. Similar vectors have codes that differ in few
bits, so some substring is likely equal in both. Vectors that share a table
entry are compared by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.llm.components import connected_components, first_joined
from randflow.llm.vectors import as_matrix, is_finite
from randflow.session import shared_dir

SAMPLE_ROWS = 10_000      # vectors the rotations are learned from
ITERATIONS = 25
RECALL = 0.97             # share of pairs at the very threshold that some table should hold
ENTRY_ROWS = 2048         # rows of a table entry compared at once; larger entries are split


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Iterative quantisation: the rotation whose signs lose least of the vectors."""
    dims = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
    for _ in range(ITERATIONS):
        codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ codes)
        rotation = left @ right
    return rotation


class HammingTables:
    """Rotations, balancing thresholds and substring bounds for a number of vectors."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float):
        dims = sample.shape[1]
        # Entries hold some dozens of unrelated vectors, whatever their number.
        self.bits = max(1, min(dims, 30, round(math.log2(max(rows, 2))) - 6))
        same = 1 - math.acos(cosine) / math.pi
        self.tables = max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - same ** self.bits)))
        each = dims // self.bits
        self.rotations = [learn_rotation(sample, seed) for seed in range(-(-self.tables // each))]
        self.medians = [np.median(sample @ r, axis=0) for r in self.rotations]

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's key in every table."""
        power = 1 << np.arange(self.bits)
        found = []
        for rotation, median in zip(self.rotations, self.medians, strict=True):
            code = unit @ rotation >= median
            for start in range(0, code.shape[1] - self.bits + 1, self.bits):
                found.append(code[:, start:start + self.bits] @ power)
        return np.stack(found[:self.tables], axis=1).astype(np.int32)


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _index(batches: Iterator[pa.RecordBatch], tables) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = tables.value.keys(_unit(as_matrix(batch.column("vector"))))
        kept = batch.select(["class_key", "copies", "vector"]).append_column(
            "keys", pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int32())))
        yield kept


def _compare(key: tuple, rows: pa.Table, cosine: float) -> pa.Table:
    """Link the vectors of one part of a table entry: counts per row, and one link to its group."""
    table, _, first, second = (int(k.as_py()) for k in key)
    part = rows.column("part").to_numpy()
    ids, copies = rows.column("class_key").to_numpy(), rows.column("copies").to_numpy()
    unit = _unit(as_matrix(rows.column("vector").combine_chunks()))
    keys = as_matrix(rows.column("keys").combine_chunks())
    one, two = np.flatnonzero(part == first), np.flatnonzero(part == second)
    a, b = np.nonzero(unit[one] @ unit[two].T >= cosine)
    a, b = one[a], two[b]
    ordered = ids[a] < ids[b] if first == second else np.ones(len(a), bool)
    a, b = a[ordered], b[ordered]
    # Each pair counts in the first table that holds it.
    fresh = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    links = np.bincount(a[fresh], copies[b[fresh]], len(ids)) + np.bincount(b[fresh], copies[a[fresh]], len(ids))
    root = first_joined(a[fresh], b[fresh], len(ids))
    some = np.flatnonzero(links)
    return pa.table({"class_key": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})


def _linked(vectors: DataFrame, cosine: float) -> DataFrame:
    """class_key, links, root for distinct vectors of one length (class_key, copies, vector)."""
    spark = vectors.sparkSession
    # The keys are hashes, so the smallest are a random sample, the same in every run.
    sample = vectors.select("class_key", "vector").orderBy("class_key").limit(SAMPLE_ROWS).toArrow()
    tables = HammingTables(_unit(as_matrix(sample.column("vector").combine_chunks())), vectors.count(), cosine)
    shared = spark.sparkContext.broadcast(tables)
    kind = vectors.schema["vector"].dataType.simpleString()
    indexed = vectors.mapInArrow(lambda x: _index(x, shared),
                                 f"class_key long, copies long, vector {kind}, keys array<int>").checkpoint()
    entries = indexed.select("class_key", F.posexplode("keys").alias("table", "entry"))
    parts = entries.groupBy("table", "entry").agg(F.ceil(F.count("*") / ENTRY_ROWS).cast("int").alias("parts"),
                                                  F.count("*").alias("n")).where("n > 1").drop("n")
    # A large entry is split, and each two of its parts meet in a task of their own.
    dealt = (indexed.select("*", F.posexplode("keys").alias("table", "entry")).join(parts, ["table", "entry"])
             .withColumn("part", F.expr("cast(pmod(class_key, parts) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
             .drop("parts", "other"))
    return dealt.groupBy("table", "entry", "first", "second").applyInArrow(
        lambda key, rows: _compare(key, rows, cosine), "class_key long, links long, root long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (it is that id). Vectors that are null, empty or
    zero or hold null or non-finite components link with nothing, and vectors
    link only with those of their own length. Repeated rows link with each
    other. An empty table gives an empty result.

    Equal vectors are compared once and counted as often as they occur. No pair
    below the threshold is linked; pairs just above it are found with a
    probability of about RECALL, closer ones almost surely.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.when(usable, F.xxhash64(F.col(vector_col))).alias("class_key"))
    classes = rows.where("class_key is not null").groupBy("class_key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("smallest")).checkpoint()
    found = spark.createDataFrame([], "class_key long, links long, root long")
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        found = found.union(_linked(classes.where(F.size("vector") == length).select("class_key", "copies", "vector"), cosine))
    found = found.checkpoint()
    labels = connected_components(found.toDF("a", "links", "b")).toDF("class_key", "label")
    links = found.groupBy("class_key").agg(F.sum("links").alias("links"))
    grouped = (classes.drop("vector").join(links, "class_key", "left").join(labels, "class_key", "left")
               .withColumn("label", F.coalesce("label", "class_key")))
    lowest = grouped.groupBy("label").agg(F.min("smallest").alias("component_id"))
    summary = grouped.join(lowest, "label").select(
        "class_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.drop("vector").join(summary, "class_key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))
