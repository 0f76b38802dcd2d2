"""Runs of repeated words and collapsed texts against a search of all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from randflow.llm.periodic_runs import MIN_WORDS, collapse_runs
from randflow.llm.queries import repetition_report
from randflow.llm.wavelet import WaveletTree

SCHEMA = "doc_id long, text string, runs string, doc string"


def made_up_texts() -> list[str | None]:
    """Words made up for the test, with stretches repeated inside each other, and odd texts."""
    rng, texts = random.Random(5), [None, "", " \n\t ", "one", "Ab ab " * 9, "x " * 40_000, "é é é é " * 12]
    for _ in range(400):
        words = [chr(97 + rng.randrange(rng.choice([1, 2, 3, 26]))) for _ in range(rng.choice([5, 12, 13, 40, 150]))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words)), rng.randint(1, rng.choice([3, 12, 70]))
            words[at:at + period] = words[at:at + period] * rng.randint(1, 6)
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words) + rng.choice(["", " "]))
    return texts + texts[10:12]


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) from comparing the text with itself at every distance."""
    codes, found = np.unique(words, return_inverse=True)[1] if words else np.zeros(0), {}
    for period in range(1, min(len(words) // 2, 500) + 1):
        edges = np.diff(np.r_[0, codes[:-period] == codes[period:], 0])
        for start, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True):
            if end + period - start >= max(MIN_WORDS, 2 * period):
                found.setdefault((start, end + period - start), period)
    return sorted((*stretch, period) for stretch, period in found.items())


def split(text: str | None) -> list[str]:
    return [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 50 else None, t, str(i), "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {int(r.doc.runs): r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = split(text)
        runs = all_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == collapsed(words, runs)
    assert got[5].collapsed == "x" and got[5].runs[0].length == 40_000


def test_report(spark):
    rows = [(1, "a b c " * 5 + "d " * 12, "", ""), (2, "none here", "", ""), (3, None, "", "")]
    one, two, three = repetition_report(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 0, 15, 3, 5000)
    assert one.runs_sha256 == hashlib.sha256(b"0,15,3\n15,12,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(two)[1:6] == (0, None, None, None, None) and two.collapsed_sha256 == hashlib.sha256(b"none here").hexdigest()
    assert three.runs_sha256 == three.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_wavelet_tree_answers_order_queries():
    rng = np.random.default_rng(1)
    for size in (1, 2, 63, 64, 65, 700):
        values = rng.permutation(size)
        tree = WaveletTree(values)
        first, last, bound = rng.integers(0, size + 1, (3, 300))
        first, last = np.minimum(first, last), np.maximum(first, last)
        assert tree.below(first, last, bound).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(first, last, bound)]
        some = last > first
        rank = rng.integers(0, 1 << 30, 300)[some] % (last - first)[some]
        assert tree.ranked(first[some], last[some], rank).tolist() == [
            int(np.sort(values[a:b])[k]) for a, b, k in zip(first[some], last[some], rank)]
