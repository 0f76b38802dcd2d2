"""Whole Arrow text columns as numpy arrays: word spans, word hashes and shingles.

The functions work on the bytes of many documents at once, so a task spends a
few nanoseconds a byte and no Python object a word. Texts are cut into chunks
of whole documents; one document is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A word is a run of bytes other than the space and the five ASCII controls
# 0x09 to 0x0D. Only A to Z are lower-cased.
SEPARATORS = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 18
PIECE_BYTES = 1 << 18     # hashed at once

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread bijection of unsigned 64-bit integers (splitmix finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_PLACE_CODES = mix(np.arange(301, 401, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** i modulo 2**64 for i below ``length``; grown as longer texts come."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


@dataclass
class TextChunk:
    """Consecutive documents of a column: their bytes and each one's bounds."""

    first: int            # position of the first document in the column
    data: np.ndarray      # uint8
    bounds: np.ndarray    # int64, one more than documents, from 0


@dataclass
class Words:
    """The words of a chunk: byte spans and each document's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray    # document d has words bounds[d] to bounds[d + 1]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a string column into chunks of whole documents of about ``limit`` bytes.

    A null text has no bytes. A document longer than the limit is a chunk of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextChunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(chunk: TextChunk, separator: np.ndarray = _IS_SEPARATOR) -> Words:
    """Byte spans of all words; no word crosses from one document into the next."""
    inside = ~separator[chunk.data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(chunk.bounds), np.int64))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = chunk.bounds[(chunk.bounds > 0) & (chunk.bounds < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, chunk.bounds))


def _prefix_sums(data: np.ndarray, lower: bool = True) -> np.ndarray:
    """Sums over all bytes before each place, from which any span's hash follows."""
    size = len(data)
    sums = np.zeros(size + 1, np.uint64)
    np.multiply(_BYTE_CODES[_LOWER[data] if lower else data], _power_table(_MULTIPLIER, size)[:size], out=sums[1:])
    return np.cumsum(sums, out=sums)


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def word_hashes(chunk: TextChunk, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, lower-cased or as it stands, equal wherever the word stands.

    Long texts are hashed piece by piece, so scratch memory does not grow with them.
    """
    found, first = np.empty(len(words.starts), np.uint64), 0
    while first < len(found):
        begin = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, begin + PIECE_BYTES, side="right")))
        starts, ends = words.starts[first:last] - begin, words.ends[first:last] - begin
        found[first:last] = _span_hashes(_prefix_sums(chunk.data[begin:begin + ends[-1]], lower), starts, ends)
        first = last
    return found


def ngram_hashes(chunk: TextChunk, words: Words, lengths: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, hashes of every word's n-grams of so many characters, and where each word's begin.

    A word shorter than the length is one n-gram. The beginnings have one more
    entry than there are words. Words must begin and end between characters.
    """
    sums = _prefix_sums(chunk.data)
    chars = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    first = np.searchsorted(chars, words.starts)
    sizes = np.searchsorted(chars, words.ends) - first
    chars = np.append(chars, len(chunk.data))
    for length in lengths:
        counts = np.maximum(sizes - length, 0) + 1
        begins = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(begins[-1]) + np.repeat(first - begins[:-1], counts)
        yield _span_hashes(sums, chars[at], chars[at + np.repeat(np.minimum(sizes, length), counts)]), begins


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each document's distinct word shingles as sorted 64-bit hashes, in column order.

    A document with fewer than ``width`` words has one shingle, its whole
    sequence; a null text or one without words has none.
    """
    for chunk in text_chunks(column):
        words = find_words(chunk)
        hashes = word_hashes(chunk, words)
        rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for place in range(width):
            rolled += hashes[place:place + len(rolled)] * _PLACE_CODES[place]
        rolled = mix(rolled)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if end - start >= width:
                found = np.sort(rolled[start:end - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif end > start:
                whole = (hashes[start:end] * _PLACE_CODES[width:width + end - start]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(end - start)]))
            else:
                yield np.zeros(0, np.uint64)
