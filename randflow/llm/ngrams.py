"""Hashed character n-gram counts of whole texts, and their corpus statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dense block: documents times slots stays below this.
BLOCK_CELLS = 1 << 21
PIECE_CHARS = 1 << 18    # a longer text is counted piece by piece
ECHO_WEIGHT = 16
_CODES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass(frozen=True)
class NgramSpace:
    """Character n-grams of 1 to ``longest`` characters, hashed into 2**bits slots.

    With ``echoes``, each word that repeats the one before it adds ECHO_WEIGHT to slot 0.
    """

    bits: int = 13
    longest: int = 3
    lower: bool = True
    echoes: bool = False

    @property
    def slots(self) -> int:
        return 1 << self.bits

    def _counts_of(self, text: str) -> np.ndarray:
        counts = np.zeros(self.slots, np.float32)
        for start in range(0, len(text), PIECE_CHARS):
            # The n-grams that begin in this piece end in the next one.
            piece = text[start:start + PIECE_CHARS + self.longest - 1]
            chars = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
            rolled, found = np.zeros(len(chars), np.uint32), []
            for n in range(min(self.longest, len(chars))):
                rolled = rolled[:len(chars) - n] * np.uint32(0x01000193) + chars[n:] * _CODES[n]
                mixed = rolled[:PIECE_CHARS] ^ (rolled[:PIECE_CHARS] >> np.uint32(15))
                found.append((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - self.bits))
            counts += np.bincount(np.concatenate(found), minlength=self.slots)
        if self.echoes:
            words = text.split() if len(text) <= PIECE_CHARS else (m[0] for m in re.finditer(r"\S+", text))
            counts[0] += ECHO_WEIGHT * sum(starmap(eq, pairwise(words)))
        return counts

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Counts (documents by slots, float32) of consecutive documents; null counts as empty."""
        most, rows = max(1, BLOCK_CELLS // self.slots), []
        for text in texts:
            text = text.as_py() or ""
            rows.append(self._counts_of(text.lower() if self.lower else text))
            if len(rows) == most:
                yield np.stack(rows)
                rows = []
        if rows:
            yield np.stack(rows)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Dampened counts times inverse document frequency, rows scaled to length 1."""
    weighted = np.sqrt(counts) * idf
    length = np.sqrt(np.einsum("ij,ij->i", weighted, weighted))
    return weighted / np.maximum(length, 1e-12)[:, None]


def inverse_frequencies(texts: DataFrame, space: NgramSpace) -> np.ndarray:
    """log((1 + documents) / (1 + documents with the slot)) + 1 over all of ``text``.

    Tasks return one row each per slot; the sums have a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(space.slots + 1, np.int64)
        for batch in batches:
            seen[-1] += batch.num_rows
            for block in space.blocks(batch.column(0)):
                seen[:-1] += np.count_nonzero(block, axis=0)
        yield pa.record_batch({"slot": pa.array(np.arange(len(seen))), "n": pa.array(seen)})

    sums = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(space.slots + 1)
    seen[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    return (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)
