"""The share of pairs just above the threshold that the Hamming tables bring together."""

from __future__ import annotations

import numpy as np
import pytest

from randflow.llm.vector_join import HammingTables


def share_found(sample: np.ndarray, rows: int, cosine: float, pairs: int = 4000) -> float:
    """Recall on made-up pairs at ``cosine``, with tables sized for ``rows`` vectors."""
    draw = np.random.default_rng(5)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    one = unit[draw.integers(len(unit), size=pairs)]
    away = unit[draw.integers(len(unit), size=pairs)] + 0.3 * draw.normal(size=one.shape) / np.sqrt(one.shape[1])
    away -= (away * one).sum(axis=1, keepdims=True) * one
    two = cosine * one + np.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    tables = HammingTables(unit, rows, 0.9)
    return float((tables.keys(one) == tables.keys(two)).any(axis=1).mean())


@pytest.mark.parametrize("rows", [2_000, 20_000_000, 1_000_000_000])
def test_most_pairs_at_the_threshold_share_a_table_entry(rows):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 64))
    sample = centres[draw.integers(20, size=3000)] + draw.normal(size=(3000, 64)) * np.linspace(0.3, 1.5, 64)
    assert share_found(sample, rows, 0.9001) >= 0.93
