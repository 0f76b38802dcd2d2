"""The mix against its targets, and the targets against hand-made cases."""

from __future__ import annotations

import random

import pytest

from randflow.llm.source_mix import mix_sources, source_targets


def test_targets_stop_at_twice_the_source_and_share_the_rest():
    sizes = {"b": 100, "a": 10, None: 100, "c": 90}
    targets = source_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert list(targets) == ["a", "b", "c", None]
    assert targets["a"] == 20
    assert sum(targets.values()) == pytest.approx(450)
    assert targets[None] == 200 and targets["b"] == pytest.approx(230 * 2 / 3) and targets["c"] == pytest.approx(230 / 3)


def test_each_source_meets_its_target_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i, None if i % 50 == 0 else " ".join(["ab"] * rng.choice([1, 5, 40, 900])), rng.choice(["x", "y", "é", None]), 1)
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs).select("doc.*", "copies", "taken", "target", "source_size").drop("size").collect()
    again = mix_sources(docs.repartition(13, "text")).select("doc.doc_id", "copies").collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted(map(tuple, again))
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 450
        assert own[0].source_size == sum(len((r.text or "").split()) for r in own)


def test_empty_table_and_texts_without_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(1, None, None), (None, " ", None)], schema)
    assert [r.taken for r in mix_sources(rows).collect()] == [0, 0]
