"""Benchmark text in documents against a comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from randflow.llm.decontamination import WINDOW, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, items string, words int", "item_id long, text string, doc string"


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    """Items and documents made up for the test; some documents quote parts of items."""
    rng = random.Random(3)

    def prose(size: int) -> list[str]:
        return [rng.choice(["Wa", "né", "tó", "ku", "Z9", "漢字"]) + rng.choice("abcde") for _ in range(size)]

    items = [(i, " ".join(prose(rng.choice([3, 9, 10, 11, 40])))) for i in range(40)]
    items += [(40, None), (41, "?! -"), (42, "Zyx"), (None, " ".join(prose(12))), (3, " ".join(prose(15))), (50, items[4][1])]
    docs = [None, "", " .. ", "zYX", "a zyx. " * 30_000]
    for i in range(300):
        words = prose(rng.choice([1, 8, 60, 200]))
        if i % 2:
            quoted = WORD.findall(rng.choice(items)[1] or "")
            start = rng.randrange(3)
            words[5:5] = [w.upper() if w.isascii() else w for w in quoted[start:start + rng.choice([9, 10, 50])]]
        docs.append("".join(w + rng.choice([" ", ", ", "_", "\n"]) for w in words))
    return [(i, t, "x", 1) for i, t in enumerate(docs + docs[8:10])], [(*item, "x") for item in items]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("most_words", [10_000, 100])
def test_hits_equal_brute_force(spark, most_words):
    docs, items = made_up_tables()
    windows: dict[tuple, set] = {}
    for name, text, _ in items:
        words = words_of(text)
        for start in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[start:start + WINDOW]), set()).add(name)
    found = find_benchmark_text(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS),
                                most_words=most_words)
    got = {r.doc.doc_id: r for r in found.collect()}
    assert len(got) == len(docs)
    for number, text, _, _ in docs:
        words, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                owners = windows.get(tuple(words[start:start + size]), ())
                names.update(owners)
                hit.update(range(start, start + size) if owners else ())
        row = got[number]
        assert row.words == len(words) and row.items == sorted(str(n) for n in names if n is not None)
        # The characters of each stretch hold exactly its words.
        quoted = [words_of(text[h.start:h.end]) for h in row.hits]
        assert [len(q) for q in quoted] == [h.words for h in row.hits]
        assert sum(quoted, []) == [words[i] for i in sorted(hit)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 1)], DOCS), spark.createDataFrame([], ITEMS)
    assert find_benchmark_text(docs.limit(0), items).collect() == []
    assert [tuple(r)[1:] for r in find_benchmark_text(docs, items).collect()] == [(2, [], [])]
