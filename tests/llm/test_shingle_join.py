"""Groups of near copies against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from randflow.llm import shingle_join
from randflow.llm.shingle_join import similar_groups


def expected_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets[key] = shingles or ({tuple(words)} if words else set())
    label = {key: key for key in sets}
    keys = sorted(sets)
    changed = True
    pairs = [(a, b) for a in keys for b in keys if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {key: (len(sets[key]), label[key]) for key in keys}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Texts made up for the test: copies with more and more edits, a shared passage, odd ones."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(900)]
    passage = " ".join(rng.choices(words, k=40))
    rows: list[tuple[int, str | None]] = [
        (0, None), (1, ""), (2, " \t\n "), (3, "One two"), (4, "one\ttwo"), (5, "one two three"), (6, "ONE Two."),
        (7, "two one"), (8, "a a a a a a a a a a"), (9, "a a a a a"), (10, "É a b c d e"), (11, "é a b c d e")]
    for base in range(12):
        text = rng.choices(words, k=rng.choice([6, 30, 120, 600]))
        for _ in range(14):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            text = copy if rng.random() < 0.3 else text
            tail = f" {passage}" if rng.random() < 0.3 else ""
            rows.append((len(rows), " ".join(copy) + tail))
    rows.append((len(rows), " ".join(rng.choices(words, k=30_000))))
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("gram", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == expected_groups(rows)


def test_groups_of_an_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (7, "x y"), (None, "x y"), (9, None)]
    got = sorted(tuple(r) for r in similar_groups(spark.createDataFrame(rows, schema)).fillna(-1).collect())
    assert got == [(-1, 1, 7), (7, 1, 7), (7, 2, 7), (7, 2, 7), (9, 0, 9)]


def test_only_wanted_texts_are_cut_into_shingles(monkeypatch):
    cut, whole = [], shingle_join.shingle_sets
    monkeypatch.setattr(shingle_join, "shingle_sets", lambda texts, width: cut.append(len(texts)) or whole(texts, width))

    class Wanted:
        value = np.arange(shingle_join.FILTER_BITS) == 3

    batch = pa.record_batch({"text": ["a b c", "d e f", None, "a b c"], "text_key": [3, 4, 5, 3]})
    assert len(list(shingle_join._rows_of(iter([batch]), 5, Wanted))) == 1 and cut == [2]
