"""Components of chains, stars and random graphs, in one task and over many."""

from __future__ import annotations

import random

import pytest

from randflow.llm.components import connected_components


def graph() -> list[tuple]:
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1001 + i) for i in range(150)]
    loose = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)]
    return chain + star + loose + [(5, 5), (None, 7), (7, None)] + chain[:5]


@pytest.mark.parametrize("task_links", [1_000_000, 40])
def test_components(spark, task_links):
    links, label = graph(), {}
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long"), task_links).collect()}
    edges = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    label = {n: n for e in edges for n in e}
    for _ in range(len(label)):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert found.keys() == label.keys()
    assert len(set(zip(found.values(), (label[n] for n in found), strict=True))) == len(set(label.values())) == len(set(found.values()))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
