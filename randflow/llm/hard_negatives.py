"""Hard negatives for contrastive training, by exact integer inner products.

Scores come from Kronecker-packed products. The components that many candidates
have in one dimension are shifted to be non-negative and laid side by side in
the fields of one wide integer. Multiplying it by an anchor's component
multiplies all fields at once; the sum over the dimensions holds every
candidate's score in its field, exact because fields are wide enough that none
runs over into the next.

Candidates and anchors are dealt into blocks of fixed size. First anchors meet
the blocks of their own label, which gives their positives; then they meet all
blocks and keep the best rows of other labels inside each positive's range.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from randflow.llm.examples import only_chunk
from randflow.llm.vectors import as_matrix, is_finite
from randflow.session import shared_dir

SCALE = 256
CANDIDATE_BLOCK = 8192
ANCHOR_BLOCK = 16384
_LONG = 1 << 63


def whole_components(column: pa.ChunkedArray) -> np.ndarray:
    """floor(SCALE * x) as integers, of any size where doubles are large."""
    found = np.floor(SCALE * as_matrix(only_chunk(column)))
    if not found.size or np.abs(found).max() < 1 << 30:
        return found.astype(np.int64)
    return np.array([[int(x) for x in row] for row in found], object)


class PackedCandidates:
    """One wide integer per dimension, with a field for each candidate."""

    def __init__(self, rows: np.ndarray, largest: int):
        """``largest``: no component of an anchor is greater, whatever its sign."""
        self.size, dims = rows.shape
        self.least = int(rows.min())
        shifted = rows - self.least
        reach = dims * largest * int(shifted.max()) + 1
        bits = (2 * reach).bit_length()
        self.width = 4 if bits <= 32 else 8 * -(-bits // 64)
        self.columns = [int.from_bytes(self._fields(column), "little") for column in shifted.T]
        # Added to every field, so that scores below zero borrow nothing from the next one.
        self.lift = reach
        self.lifts = int.from_bytes(self._fields(np.full(self.size, reach, object if self.width > 8 else np.int64)), "little")

    def _fields(self, values: np.ndarray) -> bytes:
        if self.width <= 8:
            return values.astype(f"<u{self.width}").tobytes()
        return b"".join(int(v).to_bytes(self.width, "little") for v in values)

    def scores(self, anchor: list[int]) -> np.ndarray:
        """The inner product of every candidate with the anchor; beyond a long's range, the nearest long."""
        fields = (sum(map(mul, anchor, self.columns)) + self.lifts).to_bytes(self.size * self.width, "little")
        shift = self.least * sum(anchor) - self.lift
        if self.width == 4 or self.width == 8 and abs(shift) < _LONG >> 1:
            return np.frombuffer(fields, f"<u{self.width}").astype(np.int64) + shift
        exact = (int.from_bytes(fields[i:i + self.width], "little") + shift for i in range(0, len(fields), self.width))
        return np.array([min(max(score, -_LONG), _LONG - 1) for score in exact], np.int64)


def first_ranked(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _score_blocks(candidates: pa.Table, anchors: pa.Table):
    """Each anchor's place and its scores with all candidates."""
    if candidates.num_rows and anchors.num_rows:
        asked = whole_components(anchors.column("vector"))
        packed = PackedCandidates(whole_components(candidates.column("vector")), max(1, int(np.abs(asked).max())))
        for place, anchor in enumerate(asked.tolist()):
            yield place, packed.scores(anchor)


def _table(columns: dict[str, list]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for name, parts in columns.items()})


def _positives(candidates: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    ids, asked = candidates.column("id").to_numpy(), anchors.column("id").to_pylist()
    found = {"anchor_id": [], "positive_id": [], "positive_score": []}
    for place, scores in _score_blocks(candidates, anchors):
        others = np.flatnonzero(ids != asked[place])
        best = others[first_ranked(ids[others], scores[others], k)]
        for name, part in zip(found, (np.full(len(best), asked[place]), ids[best], scores[best]), strict=True):
            found[name].append(part)
    return _table(found)


def _negatives(candidates: pa.Table, anchors: pa.Table, k: int, least: int) -> pa.Table:
    ids, labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()
    asked, own = anchors.column("id").to_pylist(), anchors.column("label").to_pylist()
    positives = anchors.column("positives").to_pylist()
    found = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
    for place, scores in _score_blocks(candidates, anchors):
        # Only a positive above zero has a range: -(-x // 100) rounds up.
        ranges = [(p["id"], p["score"], -(-least * p["score"] // 100)) for p in positives[place] if p["score"] >= 0]
        if not ranges:
            continue
        near = np.flatnonzero((scores >= min(r[2] for r in ranges)) & (scores <= max(r[1] for r in ranges))
                              & (labels != own[place]))
        for positive, high, low in ranges:
            inside = near[(scores[near] >= low) & (scores[near] <= high)]
            best = inside[first_ranked(ids[inside], scores[inside], k)]
            for name, part in zip(found, (np.full(len(best), asked[place]), np.full(len(best), positive),
                                          np.full(len(best), high), ids[best], scores[best]), strict=True):
                found[name].append(part)
    return _table(found)


def _meet(candidates: DataFrame, anchors: DataFrame, key: list[str], search: Callable, schema: str) -> DataFrame:
    """Search every block of candidates for every block of anchors with the same ``key``.

    Both sides of a key are dealt into blocks of bounded size by their counts,
    so a key with a large share of the rows is many small tasks.
    """
    counts = candidates.groupBy(*key).agg(F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("parts"))
    asked = anchors.groupBy(*key).agg(F.ceil(F.count("*") / ANCHOR_BLOCK).cast("int").alias("anchor_parts"))
    sizes = counts.join(asked, key).withColumnsRenamed({k: f"_{k}" for k in key}).checkpoint()

    def dealt(rows: DataFrame, part: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        own = F.pmod(F.xxhash64("id"), F.col(f"{part}s")).cast("int")
        return rows.join(sizes, [rows[k] == sizes[f"_{k}"] for k in key]).select(
            *[F.col(c).alias(c) for c in rows.columns], own.alias(part),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    cell = [*key, "part", "anchor_part"]
    return dealt(candidates, "part", "anchor_part").groupBy(*cell).cogroup(
        dealt(anchors, "anchor_part", "part").groupBy(*cell)).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels.

    A score is the inner product of components taken as ``floor(256 * x)``;
    higher ones come first, ties by smaller id. An anchor's positives are its
    first rows of the same label. Negatives score from ``least`` percent of the
    positive's score up to that score. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id or label is null, or their vector is null or
    empty or holds a null or non-finite component. Vectors meet those of their
    own length. Rows that share an id count once, as the one with the smallest
    label and vector. An empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    rows = (vectors.withColumn("_anchor", is_anchor)
            .where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
                                F.col("_anchor").alias("anchor"))).alias("row"))
            .select("id", "row.*").withColumn("dims", F.size("vector")).checkpoint())
    candidates, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    near = _meet(candidates, anchors, ["dims", "label"], lambda c, a: _positives(c, a, positives),
                 "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id").checkpoint()

    found = _meet(candidates, asked, ["dims"], lambda c, a: _negatives(c, a, negatives, least),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
