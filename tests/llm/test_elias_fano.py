"""Elias-Fano search against a plain search in the sorted numbers."""

from __future__ import annotations

import numpy as np
import pytest

from lexiclass.llm.elias_fano import Sequence, encode


@pytest.mark.parametrize("top", [1, 70, 10**6, 2**40, 2**63 - 1, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 64, 3000])
def test_positions_equal_plain_search(top, size):
    draw = np.random.default_rng(size)
    some = lambda n: draw.integers(0, top, n, dtype=np.uint64, endpoint=True)
    dense = np.arange(700, dtype=np.uint64) if top > 700 and size > 64 else np.zeros(0, np.uint64)
    numbers = np.unique(np.concatenate([some(size), dense]))
    asked = np.concatenate([numbers[::-1], numbers, numbers + np.uint64(1), some(500)])
    place = np.searchsorted(numbers, asked)
    found = place < len(numbers)
    found[found] = numbers[place[found]] == asked[found]
    assert (Sequence(encode(numbers)).find(asked) == np.where(found, place, -1)).all()
