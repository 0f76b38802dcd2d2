"""Benchmark decontamination: document words that repeat test questions or answers.

Test items are cut into windows of consecutive words. All windows enter one
Aho-Corasick automaton whose alphabet is the words of the items: a document is
normalised to one symbol a word and read once, and every window found is mapped
back to the characters of the original text. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from randflow.llm.doc_batches import with_text_results
from randflow.llm.text_arrays import find_words, text_chunks, word_hashes

WINDOW = 10               # words
AUTOMATON_WORDS = 300_000  # item words in one automaton: it takes some 200 MB then
# ASCII characters other than letters and digits end a word; all others belong to one.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_UNKNOWN = 0x10FFFF


def _as_symbols(codes: np.ndarray) -> str:
    """One character for each number from 0; surrogates are left out."""
    return (codes + 0x800 * ((codes >= 0xD800) & (codes < _UNKNOWN))).astype("<u4").tobytes().decode("utf-32-le")


@dataclass
class ItemWindows:
    """The windows of some test items, and the automaton that finds them."""

    names: list[str | None]
    hashes: np.ndarray
    bounds: np.ndarray       # item i has words bounds[i] to bounds[i + 1]
    sizes: np.ndarray = field(default=None)
    owners: list[list[int]] = field(default=None)
    automaton: ahocorasick.Automaton = field(default=None)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"sizes": None, "owners": None, "automaton": None}

    def build(self) -> None:
        self.known = np.unique(self.hashes)
        symbols = _as_symbols(np.searchsorted(self.known, self.hashes))
        windows: dict[str, dict[int, None]] = {}
        for item, (first, last) in enumerate(zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True)):
            for start in range(first, max(last - WINDOW, first) + 1 if last > first else first):
                windows.setdefault(symbols[start:min(start + WINDOW, last)], {})[item] = None
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, window in enumerate(windows):
            self.automaton.add_word(window, number)
        self.automaton.make_automaton()
        self.sizes = np.array([len(w) for w in windows], np.int64)
        self.owners = [list(items) for items in windows.values()]

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last word and the number of every window in consecutive documents."""
        if self.automaton is None:
            self.build()
        if not self.owners:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        codes = np.where(self.known[at] == hashes, at, _UNKNOWN)
        # An unknown symbol after each document keeps windows from crossing into the next.
        text = _as_symbols(np.insert(codes, bounds[1:], _UNKNOWN))
        found = np.array(list(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        owner = np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), found[:, 0])
        return found[:, 0] - owner, found[:, 1]


def cut_items(names: list[str | None], texts: pa.Array, most_words: int = AUTOMATON_WORDS) -> list[ItemWindows]:
    """Test items in parts of about ``most_words`` words; one part for all but huge benchmarks."""
    parts, first = [], 0
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in text_chunks(texts):
        words = find_words(chunk, _BREAK)
        hashes.append(word_hashes(chunk, words))
        sizes.append(np.diff(words.bounds))
    hashes, bounds = np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    while first < len(names):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_words, side="right")) - 1)
        parts.append(ItemWindows(names[first:last], hashes[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]))
        first = last
    return parts


def _hits(parts: list[ItemWindows], texts: pa.Array) -> dict[str, pa.Array]:
    sizes, stretches, counts = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.int64)], [np.zeros(1, np.int64)]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    chunks = []
    for chunk in text_chunks(texts):
        words = find_words(chunk, _BREAK)
        chunks.append((chunk, words, np.zeros(len(words.starts) + 1, np.int64)))
        sizes.append(np.diff(words.bounds))
    for part in parts:
        for chunk, words, cover in chunks:
            last, window = part.find(word_hashes(chunk, words), words.bounds)
            if len(last):
                np.add.at(cover, last + 1 - part.sizes[window], 1)
                np.add.at(cover, last + 1, -1)
                owner = np.searchsorted(words.bounds, last, side="right") - 1
                for doc, number in np.unique(np.stack([owner, window]), axis=1).T.tolist():
                    items[chunk.first + doc].update(part.names[i] for i in part.owners[number])
        if len(parts) > 1:
            part.automaton = None     # one automaton at a time bounds the memory
    for chunk, words, cover in chunks:
        hit = np.cumsum(cover[:-1]) > 0
        begins, ends = hit & ~np.r_[False, hit[:-1]][:len(hit)], hit & ~np.r_[hit[1:], False][:len(hit)]
        edges = words.bounds[(words.bounds > 0) & (words.bounds < len(hit))]
        begins[edges], ends[edges - 1] = hit[edges], hit[edges - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        owner = np.searchsorted(words.bounds, first, side="right") - 1
        counts.append(np.bincount(owner, minlength=len(chunk.bounds) - 1))
        if len(first):
            chars = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
            before = chars[chunk.bounds[owner]]
            stretches.append(np.stack([chars[words.starts[first]] - before, chars[words.ends[last]] - before, last - first + 1]))
    start, end, length = np.concatenate(stretches, axis=1)
    hits = pa.StructArray.from_arrays([pa.array(start), pa.array(end), pa.array(length)], ["start", "end", "words"])
    return {"words": pa.array(np.concatenate(sizes)),
            "hits": pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), hits),
            "items": pa.array([sorted(found - {None}) for found in items], pa.list_(pa.string()))}


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", most_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Where every whole document repeats WINDOW consecutive words of a test item.

    Words are runs of letters, digits and characters beyond ASCII; only A to Z
    are lower-cased. An item with fewer words is one window. Returns ``doc``
    (the input row as a struct), ``words`` (how many it has), ``hits``
    (stretches of repeated words: ``start`` and ``end`` in characters of the
    text, and their number of ``words``) and ``items`` (ids of the items found,
    as sorted strings).

    Null and empty texts have no words, and such items no windows. Rows that
    share an item id are one item; windows of items without an id count as hits
    but name no item. Repeated documents get their own rows; an empty table
    gives none. The benchmark is sent to all tasks at 8 bytes a word; beyond
    ``most_words`` words, several automata are used in turn.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).toArrow()
    items = items.combine_chunks()
    texts = items.column("text").combine_chunks()
    parts = docs.sparkSession.sparkContext.broadcast(cut_items(
        items.column("name").to_pylist(), texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, most_words))
    return with_text_results(docs, text_col, lambda found: _hits(parts.value, found),
                             "words bigint, hits array<struct<start:bigint,end:bigint,words:bigint>>, items array<string>")
