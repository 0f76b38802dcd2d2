"""Vector join and top-k search against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from randflow.llm.top_scores import top_scores
from randflow.llm.vector_join import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"
NAN, INF = float("nan"), float("inf")


def made_up_vectors() -> list[tuple]:
    """Random vectors made up for the test, with noisy and exact copies and unusable ones."""
    rng = np.random.default_rng(4)
    rows = [v for v in rng.normal(size=(500, 32))]
    for i in range(60):
        rows += [rows[i] + rng.normal(size=32) * rng.choice([0.05, 0.3, 0.4]) for _ in range(i % 4)]
    rows += [rows[7]] * 90 + [rows[8] * 3]
    out = [(i, [float(x) for x in np.float32(v)], 1) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [NAN] + [1.0] * 31, [INF] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    return out + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def usable(rows, zero: bool) -> dict[int, np.ndarray]:
    return {i: np.array(v, float) for i, v, _ in rows
            if v and None not in v and np.isfinite(v).all() and (zero or any(v))}


def test_links_equal_brute_force(spark):
    rows = made_up_vectors()
    vectors = usable(rows, zero=False)
    cos = {a: {b for b in vectors if b != a and len(vectors[a]) == len(vectors[b]) and vectors[a] @ vectors[b]
               >= 0.9 * np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b])} for a in vectors}
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(rows)
    expected = {i: len(cos.get(i, ())) for i, _, _ in rows}
    assert all(got[i].n_links <= expected[i] for i in expected)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(expected.values())
    assert got[7].n_links >= 90 and got[1007].component_id == 1006 and not got[1007].kept
    assert all(got[i].component_id == i and got[i].kept for i, n in expected.items() if n == 0)
    for i, near in cos.items():
        if got[i].n_links == expected[i]:
            assert {got[j].component_id for j in near} <= {got[i].component_id}


def test_top_scores_equal_brute_force(spark):
    rows = made_up_vectors()
    vectors = {i: np.floor(1024 * v).astype(int) for i, v in usable(rows, zero=True).items()}
    found = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 25 == 0).collect()
    got = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = {}
    for q in (i for i in vectors if i % 25 == 0):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        expected[q] = [(n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)]
    assert got == {q: r for q, r in expected.items() if r}


@pytest.mark.parametrize("job", [similar_vectors, lambda v: top_scores(v, F.lit(True))])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
