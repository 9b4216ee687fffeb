"""Packing where many texts match a seed equally well. All texts are made up here."""

import numpy as np
import pytest

from clickwatch.llm.packing import fill_windows, leaders


def test_leaders_are_a_prefix_of_one_order():
    rng = np.random.default_rng(1)
    for size in (1, 2, 17, 300):
        scores = rng.integers(0, 4, size).astype(float)
        whole = sorted(range(size), key=lambda i: (-scores[i], i))
        for count in range(1, size + 1):
            assert leaders(scores, count).tolist() == whole[:count]


@pytest.mark.parametrize("seed", range(20))
def test_every_token_lies_in_one_piece_when_scores_are_equal(seed):
    rng = np.random.default_rng(seed)
    texts = [np.array([*rng.integers(3, 3 + 1 + seed % 4, rng.integers(0, 60)), 2]) for _ in range(400)]
    held = [np.zeros(len(t), dtype=int) for t in texts]
    ends = {}
    for text, start, length, number, offset in fill_windows(texts, np.ones(16), 30.0, 512):
        assert length > 0 and offset == ends.get(number, 0)
        held[text][start : start + length] += 1
        ends[number] = offset + length
    assert all((h == 1).all() for h in held)
    assert all(n == 512 or n & (n - 1) == 0 for n in ends.values())
