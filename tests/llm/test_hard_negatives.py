"""Hard negatives against exact scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from randflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, part int"


def made_up_vectors() -> list[tuple]:
    """Vectors made up for the test around a few centres, with copies, ties and unusable ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 6)) * 0.3 + 0.5
    rows = [(i, (centres[i % 3] + rng.normal(size=6) * 0.1).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[10][1], i % 2) for i in range(60)] + [(500, [-3.0] * 6, 1), (505, [0.0] * 6, 1)]
    rows += [(600, None, 1), (601, [], 1), (605, [None] + [1.0] * 5, 1), (610, [math.nan] + [1.0] * 5, 1),
             (615, [math.inf] + [1.0] * 5, 1), (620, rows[0][1], None), (None, rows[0][1], 1), (625, [1.0, 2.0], 1),
             (626, [1.0, 2.0], 1), (627, [1.0, 1.9], 2)]
    return [(*r, 1, 1) for r in rows]


def expected(rows: list[tuple]) -> set[tuple]:
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and None not in v and all(map(math.isfinite, v))}
    found = set()
    for anchor, (own, label) in usable.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (v, _) in usable.items()
                        if i != anchor and len(v) == len(own))
        for minus, positive in [s for s in scores if usable[s[1]][1] == label][:5]:
            near = [(i, -s) for s, i in scores if usable[i][1] != label and -80 * minus <= -100 * s <= -100 * minus]
            found |= {(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block", [8192, 90])
def test_equal_to_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", block // 3)
    rows = made_up_vectors()
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == expected(rows)


@pytest.mark.parametrize("size", [1, 1 << 12, 1 << 28, 1 << 40])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    rows, anchors = (rng.integers(-size, size + 1, (n, 7)) for n in (50, 9))
    packed = hn.PackedCandidates(rows.astype(object) if size > 1 << 30 else rows, size)
    for anchor in anchors.tolist():
        exact = [sum(a * int(b) for a, b in zip(anchor, row)) for row in rows]
        assert packed.scores(anchor).tolist() == [min(max(s, -1 << 63), (1 << 63) - 1) for s in exact]


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0], 1, 1, 1), (1, [1.0], 1, 1, 1), (1, [1.0], 1, 1, 1), (2, [0.9], 2, 1, 1), (2, [0.9], 2, 1, 1)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
