"""Repetitive stretches of documents: every run of words that repeats with a period.

A run is a stretch with smallest period q and at least MIN_WORDS words and two
periods that cannot grow to either side. It holds some block of 2**k words,
aligned to half its length, together with the same block one period later. So
each block asks where it occurs next, in a window that fits its level:

* Prefix doubling sorts the suffixes that start with four recurring words into
  a suffix array, in which the occurrences of a block are neighbours.
* A wavelet tree over that array gives a block's occurrences inside a window:
  their number and, as range successors, the first two. Within a window no
  longer than the block they are an arithmetic progression.
* The distances to them are candidate periods. Each is extended to both sides
  by comparing fingerprints of stretches.

Words are compared by 64-bit hashes, stretches by 62-bit fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from randflow.llm.doc_batches import with_text_results
from randflow.llm.text_arrays import TextChunk, Words, find_words, mix, text_chunks, word_hashes
from randflow.llm.wavelet import WaveletTree

MIN_WORDS = 12
FIRST_BLOCK = 4
CHUNK_BYTES = 1 << 20
_PLACES = mix(np.arange(1, FIRST_BLOCK + 2, dtype=np.uint64)) | np.uint64(1)
_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1566083941)


class Fingerprints:
    """Tells whether two stretches of equal length hold the same words."""

    def __init__(self, words: np.ndarray):
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES, strict=True):
            power = np.ones(len(words) + 1, np.uint64)
            done = 1
            while done < len(power):
                more = min(done, len(power) - done)
                power[done:done + more] = power[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
                done += more
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % np.uint64(prime) * power[:-1] % np.uint64(prime), out=sums[1:])
            self.powers.append(power.astype(np.uint32))
            self.sums.append((sums % np.uint64(prime)).astype(np.uint32))

    def equal(self, start: np.ndarray, shift: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from ``start`` recur ``shift`` words later."""
        same = np.ones(len(start), bool)
        for prime, power, sums in zip(_PRIMES, self.powers, self.sums, strict=True):
            near, far = ((sums[at + length].astype(np.int64) - sums[at]) % prime for at in (start, start + shift))
            same &= near * power[shift] % prime == far
        return same


def repeated_blocks(hashes: np.ndarray, bounds: np.ndarray):
    """The suffix array of recurring words, and per level the aligned blocks that recur.

    Returns the suffixes in order and a list of (length, places of the blocks,
    first and last slot of each one's occurrences). Blocks recur within their
    own document only.
    """
    size = len(hashes)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts, ends = bounds[owner], bounds[owner + 1]
    at = np.flatnonzero(np.arange(size) + FIRST_BLOCK <= ends)
    key = mix(owner[at].astype(np.uint64)) * _PLACES[-1]
    for place in range(FIRST_BLOCK):
        key += hashes[at + place] * _PLACES[place]
    order = np.argsort(key, kind="stable")
    key = key[order]
    again = np.r_[key[1:] == key[:-1], False] if len(key) else np.zeros(0, bool)
    again |= np.r_[False, again[:-1]] if len(key) else again
    suffixes, key = at[order][again], key[again]

    # Equal ranks mean equal blocks; places whose block occurs once have a rank of their own.
    rank = np.arange(size, 2 * size + 1)
    slots, length, levels = np.arange(len(suffixes)), FIRST_BLOCK, []
    while len(slots):
        new = np.r_[True, key[1:] != key[:-1]]
        group = np.cumsum(new) - 1
        counts = np.bincount(group)
        places = suffixes[slots]
        rank[places] = slots[new][group]
        several = counts[group] > 1
        slots, places, counts = slots[several], places[several], counts[group][several]
        aligned = (places - starts[places]) % (length // 2) == 0
        first = rank[places[aligned]]
        levels.append((length, places[aligned], first, first + counts[aligned]))
        after = places + length
        key = rank[places] * (2 * size + 2) + np.where(after < ends[places], rank[np.minimum(after, size)], 2 * size + 1)
        order = np.argsort(key, kind="stable")
        suffixes[slots], key = places[order], key[order]
        length *= 2
    return suffixes, levels


def candidate_periods(suffixes: np.ndarray, levels: list) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Per level the blocks that recur at a distance that may be a period: (places, distances, length)."""
    places = np.sort(suffixes)
    tree = WaveletTree(np.searchsorted(places, suffixes))
    found = []
    for length, blocks, first, last in levels:
        least, most = (1 if length == FIRST_BLOCK else length * 3 // 2 - 1), 3 * length - 2
        middle = (least + most + 1) // 2
        edges = [tree.below(first, last, np.searchsorted(places, blocks + edge)) for edge in (least, middle, most + 1)]
        starts, periods = [], []
        for before, after in zip(edges, edges[1:], strict=False):
            some = np.flatnonzero(after > before)
            block, before, count = blocks[some], before[some], (after - before)[some]
            skipped = before - tree.below(first[some], last[some], np.searchsorted(places, block))
            nearest = places[tree.ranked(first[some], last[some], before)]
            second = places[tree.ranked(first[some], last[some], before + (count > 1))]
            step = second - nearest
            # Where the progression starts at the block itself, only its step can be a smallest period.
            joined = (count > 1) & (nearest - block == skipped * step)
            count = np.where(joined, skipped == 1, count)
            each = np.repeat(np.arange(len(block)), count)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            starts.append(block[each])
            periods.append((nearest - block)[each] + nth * step[each])
        starts, periods = np.concatenate(starts), np.concatenate(periods)
        # Blocks in a row with the same distance belong to one stretch: its first one is enough.
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        follows = np.r_[False, (periods[1:] == periods[:-1]) & (starts[1:] - starts[:-1] == length // 2)][:len(starts)]
        found.append((starts[~follows], periods[~follows], length))
    return found


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last one, and period of all runs, by place.

    ``bounds`` tells where each document's words begin; no run crosses them.
    """
    none = np.zeros(0, np.int64)
    suffixes, levels = repeated_blocks(hashes, bounds)
    if not len(suffixes):
        return none, none, none
    prints, runs = Fingerprints(hashes), []
    for start, period, length in candidate_periods(suffixes, levels):
        at = np.searchsorted(bounds, start, side="right")
        left, right = np.zeros_like(start), np.full_like(start, length)
        room_left, room_right = start - bounds[at - 1], bounds[at] - start - period
        for step in (1 << np.arange(int(np.diff(bounds).max()).bit_length())[::-1]).tolist():
            fits = np.flatnonzero(right + step <= room_right)
            fits = fits[prints.equal((start + right)[fits], period[fits], step)]
            right[fits] += step
            fits = np.flatnonzero(left + step <= room_left)
            fits = fits[prints.equal((start - left)[fits] - step, period[fits], step)]
            left[fits] += step
        begin, end = start - left, start + period + right
        enough = end - begin >= np.maximum(MIN_WORDS, 2 * period)
        runs.append(np.stack([begin, end, period])[:, enough])
    begin, end, period = np.concatenate(runs, axis=1)
    # A stretch found with several periods counts with the smallest.
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    new = np.r_[True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])][:len(begin)]
    begin, end, period = begin[new], end[new], period[new]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def keep_words(chunk: TextChunk, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each document joined by one space: bytes, and each text's size."""
    starts, ends = words.starts[kept], words.ends[kept]
    counts = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.bounds])
    last = np.cumsum(counts)[counts > 0] - 1
    spaced = np.ones(len(starts), np.int64)
    spaced[last] = 0
    sizes = ends - starts
    to = np.cumsum(sizes + spaced) - sizes - spaced
    total = int(sizes.sum() + spaced.sum())
    out = np.full(total, 32, np.uint8)
    inside = np.zeros(total + 1, np.int8)
    inside[to] += 1
    inside[to + sizes] -= 1
    source = np.zeros(len(chunk.data) + 1, np.int8)
    source[starts] += 1
    source[ends] -= 1
    out[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)] = chunk.data[np.cumsum(source[:-1], dtype=np.int8).astype(bool)]
    ends_at = np.concatenate([[0], np.cumsum(sizes + spaced)])[np.concatenate([[0], np.cumsum(counts)])]
    return out, np.diff(ends_at)


def _runs_of(texts: pa.Array) -> dict[str, pa.Array]:
    parts, counts, collapsed, sizes = [], [np.zeros(1, np.int64)], [b""], [np.zeros(1, np.int64)]
    for chunk in text_chunks(texts, CHUNK_BYTES):
        words = find_words(chunk)
        begin, end, period = find_runs(word_hashes(chunk, words, lower=False), words.bounds)
        owner = np.searchsorted(words.bounds, begin, side="right") - 1
        parts.append(np.stack([begin - words.bounds[owner], end - begin, period]))
        counts.append(np.bincount(owner, minlength=len(words.bounds) - 1))
        repeats = (np.bincount(begin + period, minlength=len(words.starts) + 1)
                   - np.bincount(end, minlength=len(words.starts) + 1))
        data, size = keep_words(chunk, words, np.cumsum(repeats[:-1]) == 0)
        collapsed.append(data.tobytes())
        sizes.append(size)
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
    runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = np.cumsum(np.concatenate(sizes))
    return {"runs": pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), runs),
            "collapsed": pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(b"".join(collapsed)))
            .cast(pa.string())}


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find every run of each whole document and cut it to its first period.

    Returns ``doc`` (the input row as a struct), ``runs`` (``start`` and
    ``length`` in words, and ``period``, by start and then period) and
    ``collapsed``: the words that remain, joined by single spaces. A word goes
    if any run holds it after that run's first period.

    Null and empty texts have no runs and an empty collapsed text. Repeated
    rows and null ids get their own rows; an empty table gives none.
    """
    return with_text_results(docs, text_col, _runs_of,
                             "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
