"""BagMinHash: signatures whose agreement rate estimates weighted Jaccard similarity.

Every element owns a Poisson process over (time, weight level). A text that
holds the element ``w`` times sees the points below level ``w``; each point
falls to one signature slot, and a slot keeps the earliest point seen. Two
bags agree in a slot exactly when its earliest point over the union lies
below both weights, which happens with probability sum(min) / sum(max).

Levels are grouped in dyadic blocks (one level, then blocks of 1, 2, 4, ...
levels), so an element repeated a thousand times costs about ten processes,
not a thousand. Points are drawn in order of time, and a process ends as soon
as its next point is later than every slot of its text.
"""

from __future__ import annotations

import numpy as np

from clickwatch.llm.words import mix


def signatures(element: np.ndarray, owner: np.ndarray, count: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Signatures (texts x slots, uint64) of bags given as (element, text, count) rows.

    A text without elements has the largest value in every slot.
    """
    keys, owners, counts, block = _processes(element, owner, count)
    times = np.zeros(len(keys))
    best = np.full(texts * slots, np.inf)
    latest = np.full(texts, np.inf)
    low = np.where(block == 0, 0, 1 << np.maximum(block - 1, 0))
    width = np.where(block == 0, 1, low).astype(np.float64)
    step = 0
    while len(keys):
        step += 1
        draw = mix(keys + mix(step))
        times = times - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / width
        alive = times < latest[owners]
        keys, owners, counts, low, width, times, draw = (
            a[alive] for a in (keys, owners, counts, low, width, times, draw)
        )
        place = mix(draw)
        level = low + ((place >> np.uint64(32)).astype(np.float64) * 2.0**-32 * width).astype(np.int64)
        seen = level < counts
        slot = (place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
        np.minimum.at(best, owners[seen] * slots + slot[seen].astype(np.int64), times[seen])
        latest = best.reshape(texts, slots).max(axis=1)
    return best.view(np.uint64).reshape(texts, slots)


def _processes(element, owner, count):
    """One row for each element and dyadic block of levels that its count reaches."""
    blocks = np.ones(len(count), dtype=np.int64)
    above = count > 1
    blocks[above] = np.floor(np.log2(count[above] - 1)).astype(np.int64) + 2
    row = np.repeat(np.arange(len(count)), blocks)
    block = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    keys = mix(element[row] ^ mix(block.astype(np.uint64)))
    return keys, owner[row], count[row], block


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` slots (texts x bands)."""
    bands = signature.shape[1] // rows
    out = np.repeat(mix(np.arange(bands))[None, :], len(signature), axis=0)
    for j in range(rows):
        out = mix(out ^ signature[:, j : bands * rows : rows])
    return out
