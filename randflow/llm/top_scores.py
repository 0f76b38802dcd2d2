"""Exact top-k search by inner product with sorted lists and score bounds.

For every dimension, candidates are read in order of what they add to a
query's score, the best first, and never looked up one by one. What has been
read gives each candidate a lower and an upper bound. Reading stops once few
candidates can still reach the k-th best lower bound; only those are scored in
full. Candidates and queries are dealt into blocks of fixed size, every query
block meets every candidate block, and the blocks' best rows are ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from randflow.llm.vectors import as_matrix, is_finite
from randflow.session import shared_dir

CANDIDATE_BLOCK = 8192
# Every candidate is sent once per block of queries; queries take little memory.
QUERY_BLOCK = 16_384
SCALE = 1024
# Depth of one round of sequential reads, as a share of a list.
READ_SHARE = 1 / 16


class SortedLists:
    """One list per dimension of a block of candidates, sorted by component."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.order = np.argsort(matrix, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(matrix.T, self.order, axis=1)

    def best(self, weights: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but the query's own, ties to smaller ids."""
        size, dims = self.matrix.shape
        # What the last entry of each list would add: the least a candidate can get there.
        least = weights * np.where(weights >= 0, self.values[:, 0], self.values[:, -1])
        lower = np.full(size, least.sum())
        unread = np.ones((size, dims), np.float32)
        step, depth = max(int(size * READ_SHARE), k + 1, 64), 0
        own = self.ids == own_id
        contenders = np.arange(size)
        while depth < size and len(contenders) > 4 * k:
            end = min(depth + step, size)
            frontier = np.empty(dims)
            for d in range(dims):
                part = slice(depth, end) if weights[d] < 0 else slice(size - end, size - depth)
                rows = self.order[d, part]
                lower[rows] += weights[d] * self.values[d, part] - least[d]
                unread[rows, d] = 0
                frontier[d] = weights[d] * self.values[d, end - 1 if weights[d] < 0 else size - end]
            depth = end
            others = lower[~own]
            if len(others) <= k:
                break
            bar = np.partition(others, len(others) - k)[len(others) - k]
            # Single precision may err upwards or downwards a little: allow for it.
            gaps = frontier - least
            upper = lower + unread @ gaps.astype(np.float32) + 1e-4 * gaps.sum() + 1
            contenders = np.flatnonzero(upper >= bar)
        contenders = contenders[~own[contenders]]
        scores = self.matrix[contenders] @ weights
        ids = self.ids[contenders]
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]


def _search(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = {"query_id": [], "vec_id": [], "score": []}
    if candidates.num_rows and queries.num_rows:
        lists = SortedLists(candidates.column("id").to_numpy(),
                            np.floor(SCALE * as_matrix(candidates.column("vector").combine_chunks())))
        weights = np.floor(SCALE * as_matrix(queries.column("vector").combine_chunks()))
        for query, row in zip(queries.column("id").to_pylist(), weights, strict=True):
            ids, scores = lists.best(row, query, k)
            found["query_id"].append(np.full(len(ids), query))
            found["vec_id"].append(ids)
            found["score"].append(scores)
    return pa.table({name: pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.int64)) for name, parts in found.items()})


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """The k candidates with the highest integer inner product for every query row.

    Components count as ``floor(1024 * x)``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query
    with fewer than k candidates gets all. Vectors that are null or empty or
    hold null or non-finite components take no part, nor do null ids. Vectors
    meet those of their own length. Rows that share an id count once, as the
    smallest vector, and never answer their own query. An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = (vectors.withColumn("_query", is_query).where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(F.struct(vector_col, "_query")).alias("row"))
              .select("id", F.col(f"row.{vector_col}").alias("vector"), F.col("row._query").alias("is_query"))
              .withColumn("dims", F.size("vector")).checkpoint())
    rows, asked = usable.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    blocks, query_blocks = -(-rows // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = usable.select("id", "vector", "dims", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = usable.where("is_query").select("id", "vector", "dims", dealt(query_blocks).alias("query_block"),
                                              every(blocks).alias("block"))
    cell = ["dims", "block", "query_block"]
    found = candidates.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        lambda left, right: _search(left, right, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
