"""Hashed word shingles of texts, computed with numpy for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A word's hash is a
polynomial over its bytes, read from running sums over the whole batch, so no Python object is
made per word.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: A random 64-bit value for every byte.
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: Bytes hashed in one go; a longer text is a batch of its own.
_BATCH = 1 << 18


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the multiplier and of its inverse, extended on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            m = max(n, _BATCH + 1)
            steps = np.full(m, _MULTIPLIER)
            steps[0] = 1
            back = np.full(m, _INVERSE)
            back[0] = 1
            up, down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
            if m > 16 * _BATCH:
                return up, down
            cls.up, cls.down = up, down
        return cls.up, cls.down


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word of ``data``, which begins and ends with white space."""
    raw = np.frombuffer(data, np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    up, down = _Powers.upto(len(raw) + 1)
    total = np.cumsum(_BYTE[raw] * up[:len(raw)])
    return mix64((total[end - 1] - total[start - 1]) * down[start]), start


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """For every text, the sorted distinct 64-bit hashes of its ``width``-word shingles.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    out: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass").lower() if text else b""
        if held and size + len(data) > _BATCH:
            out += _sets(held, width)
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    return out + _sets(held, width) if held else out


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    codes, start = word_hashes(b" " + b" ".join(texts) + b" ")
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    first = np.searchsorted(start, bounds).tolist()
    n = len(codes)
    rolled = np.full(n, width, np.uint64)
    for i in range(width):
        m = max(0, n - i)
        rolled[:m] = (rolled[:m] ^ codes[i:]) * _MULTIPLIER
        rolled ^= rolled >> np.uint64(29)
    rolled = mix64(rolled)
    out = []
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= width:
            part = np.sort(rolled[a:b - width + 1])
            keep = np.empty(len(part), bool)
            keep[0] = True
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            out.append(part[keep])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for code in codes[a:b]:
                whole = mix64((whole ^ code) * _MULTIPLIER)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted distinct arrays."""
    if not len(a) or not len(b):
        return 0
    both = np.concatenate((a, b))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))
