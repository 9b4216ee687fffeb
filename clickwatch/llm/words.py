"""Words of whole texts as 64-bit hashes, computed on byte buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are lower-cased. Hashes depend on the
word alone, so every executor gives a word the same number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
BUFFER_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each value (the splitmix64 finaliser)."""
    x = np.atleast_1d(np.asarray(x, dtype=np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BUFFER_BYTES + 2), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= BUFFER_BYTES + 2:
            _POWERS[base] = have
    return have[:n]


def _hash_buffer(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of one buffer."""
    raw = np.frombuffer(data, dtype=np.uint8)
    space = _IS_SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(raw) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64)), starts, ends


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of ``data``, hashed in buffers cut at white space."""
    found = [(h, s + at, e + at) for at, part in _cut(data) for h, s, e in [_hash_buffer(part)]]
    return tuple(np.concatenate(column) for column in zip(*found))


def slices(texts: list[bytes | str | None], limit: int = BUFFER_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes in all, so work arrays stay small."""
    at = size = 0
    for i, text in enumerate(texts):
        own = len(text) if text else 0
        if i > at and size + own > limit:
            yield slice(at, i)
            at, size = i, 0
        size += own
    if at < len(texts):
        yield slice(at, len(texts))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, each word's first byte in its text, and text bounds.

    Words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. A null text
    has no words.
    """
    hashes, starts, counts = [], [], np.zeros(len(texts) + 1, dtype=np.int64)
    for part in slices(texts):
        at, to = part.start, part.stop
        group = [(t or b"").lower() for t in texts[at:to]]
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in group])))
        h, s, _ = word_spans(b"\n".join(group))
        owner = np.searchsorted(offsets, s, side="right") - 1
        hashes.append(h)
        starts.append(s - offsets[owner])
        counts[at + 1 : to + 1] = np.bincount(owner, minlength=to - at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), counts
    return np.concatenate(hashes), np.concatenate(starts), np.cumsum(counts)


def _cut(data: bytes) -> Iterator[tuple[int, bytes]]:
    at = 0
    while len(data) - at > 2 * BUFFER_BYTES:
        to = max(data.rfind(bytes([s]), at, at + BUFFER_BYTES) for s in _SPACES)
        if to <= at:  # a single word longer than a buffer
            to = min((p for s in _SPACES if (p := data.find(bytes([s]), at + 1)) > 0), default=len(data))
        yield at, data[at:to]
        at = to
    yield at, data[at:]


def run_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 128-bit number for each run of words ``first`` to ``last`` (exclusive), as two columns.

    Equal runs of words have equal numbers wherever they lie.
    """
    columns = []
    for base in (_BASE, _BASE_INVERSE):
        inverse = pow(base, -1, 1 << 64)
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(base, len(hashes)), out=sums[1:])
        columns.append(mix((sums[last] - sums[first]) * _powers(inverse, len(hashes) + 1)[first] + (last - first).astype(np.uint64)))
    return np.stack(columns, axis=1)


def shingles(hashes: np.ndarray, bounds: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``k`` words.

    A text of one to ``k - 1`` words has one shingle made of all its words; a
    text without words has none.
    """
    sizes = np.diff(bounds)
    n = np.where(sizes >= k, sizes - k + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(sizes)), n)
    first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + bounds[:-1][owner]
    length = np.minimum(sizes, k)[owner]
    out = np.zeros(len(owner), dtype=np.uint64)
    for j in range(k):
        held = length > j
        at = np.where(held, first + j, 0)
        out = mix(out + np.where(held, hashes[at] if len(hashes) else 0, np.uint64(j)))
    return out, owner


def bags(shingle: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of each text: distinct shingles, their text and their count."""
    order = np.lexsort((shingle, owner))
    s, o = shingle[order], owner[order]
    new = np.ones(len(s), dtype=bool)
    new[1:] = (s[1:] != s[:-1]) | (o[1:] != o[:-1])
    first = np.flatnonzero(new)
    return s[first], o[first], np.diff(np.append(first, len(s)))
