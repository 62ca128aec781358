"""HyperMinHash sketches: per bucket, the leading-zero count and some mantissa bits of the
smallest hash, in 16 bits.

Bucket choice and value come from one 64-bit hash per element, so a sketch costs one pass
over a set.  Empty buckets of small sets borrow the register of a filled bucket, chosen by a
fixed random ranking, so that two sets agree in any bucket with a chance equal to their
Jaccard similarity, whatever their sizes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from dropline.llm.shingles import mix64

#: Buckets of a sketch: 2 ** INDEX_BITS.
INDEX_BITS = 8
BUCKETS = 1 << INDEX_BITS
#: Bits kept below the leading one of a bucket's smallest hash.
MANTISSA_BITS = 10


@lru_cache(maxsize=1)
def _borrow_order() -> tuple[np.ndarray, np.ndarray]:
    """For every bucket, a random order of all buckets to borrow from, and its inverse."""
    order = np.random.default_rng(20240229).permuted(
        np.tile(np.arange(BUCKETS, dtype=np.uint16), (BUCKETS, 1)), axis=1)
    return np.ascontiguousarray(order.T), np.argsort(order, axis=1).astype(np.uint16)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set given as sorted distinct 64-bit hashes; all zero for the empty set."""
    out = np.zeros(BUCKETS, np.uint16)
    if not len(hashes):
        return out
    bucket = (hashes >> np.uint64(64 - INDEX_BITS)).astype(np.int64)
    first = np.ones(len(bucket), bool)
    np.not_equal(bucket[1:], bucket[:-1], out=first[1:])
    filled = bucket[first]
    out[filled] = compress(hashes[first] << np.uint64(INDEX_BITS))
    if len(filled) < BUCKETS:
        order, ranks = _borrow_order()
        full = out > 0
        empty = np.flatnonzero(~full)
        if len(filled) < BUCKETS // 8:
            out[empty] = out[filled[ranks[:, filled][empty].argmin(axis=1)]]
            return out
        for turn in order:
            lender = turn[empty]
            found = full[lender]
            out[empty[found]] = out[lender[found]]
            empty = empty[~found]
            if not len(empty):
                break
    return out


def compress(values: np.ndarray) -> np.ndarray:
    """Leading zeros (6 bits) and the mantissa below the leading one (10 bits), plus nothing else.

    ``frexp`` of the top 53 bits gives both: the exponent counts the zeros.
    """
    top = (values >> np.uint64(11)).astype(np.float64)
    fraction, exponent = np.frexp(np.maximum(top, 1.0))
    zeros = np.minimum(53 - exponent, 62).astype(np.uint16)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    return (zeros + np.uint16(1)) << np.uint16(MANTISSA_BITS) | mantissa


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many consecutive registers."""
    rows = registers.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows.shape[1]):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def chance_agreement(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Share of registers in which disjoint sets of these sizes agree by accident.

    A bucket's smallest value is close to exponential with the set's elements per bucket as its
    rate.  Two such values agree when they share a cell; within one leading-zero level all cells
    have the same width, so the product of the densities integrates in closed form.
    """
    a = np.maximum(np.asarray(n_a, float), 1.0)[..., None] / BUCKETS
    b = np.maximum(np.asarray(n_b, float), 1.0)[..., None] / BUCKETS
    high = 0.5 ** np.arange(40)
    low = high / 2
    width = low / (1 << MANTISSA_BITS)
    return (width * a * b / (a + b) * (np.exp(-(a + b) * low) - np.exp(-(a + b) * high))).sum(-1)


def jaccard(agree: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of agreeing registers, less accidental agreement."""
    chance = chance_agreement(n_a, n_b)
    return np.clip((agree - chance) / (1 - chance), 0.0, 1.0)
