"""Order queries over any stretch of a list of numbers: a wavelet tree, one bit vector a level."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Answers many queries at once, each in one step a bit.

    Every level keeps one bit of each number and deals the numbers stably to
    its two sides, so a stretch of the list stays a stretch on either side.
    """

    def __init__(self, values: np.ndarray):
        self.bits = int(len(values)).bit_length()
        self.marks, self.before, self.zeros = [], [], []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros((len(values) // 64 + 1) * 64, bool)
            padded[:len(values)] = ones
            marks = np.packbits(padded, bitorder="little").view(np.uint64)
            self.marks.append(marks)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)]))
            self.zeros.append(len(values) - int(ones.sum()))
            values = np.concatenate([values[~ones], values[ones]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word, mask = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[level][word] + np.bitwise_count(self.marks[level][word] & mask)

    def below(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers in places ``first`` to ``last`` - 1 are less than ``bound`` (at most the list's length)."""
        found = np.zeros(len(first), np.int64)
        for level in range(self.bits):
            a, b = self._ones(level, first), self._ones(level, last)
            high = (bound >> (self.bits - 1 - level) & 1).astype(bool)
            found += np.where(high, last - first - (b - a), 0)
            first = np.where(high, self.zeros[level] + a, first - a)
            last = np.where(high, self.zeros[level] + b, last - b)
        return found

    def ranked(self, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` (from 0) smaller ones in places ``first`` to ``last`` - 1.

        The successor of x there is the number ranked ``below(first, last, x)``.
        """
        found = np.zeros(len(first), np.int64)
        for level in range(self.bits):
            a, b = self._ones(level, first), self._ones(level, last)
            low = last - first - (b - a)
            high = rank >= low
            rank = np.where(high, rank - low, rank)
            found = found << 1 | high
            first = np.where(high, self.zeros[level] + a, first - a)
            last = np.where(high, self.zeros[level] + b, last - b)
        return found
