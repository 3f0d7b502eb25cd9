"""Rolling 64-bit hashes over whole texts, computed array-wise inside a task."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
#: A random 64-bit value for each byte, and an odd base with its inverse modulo 2**64.
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next text."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hash` reads the hash of any span."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span ``[start, end)``; equal spans hash alike wherever they stand."""
    return mixed((prefix[end] - prefix[start]) * _power(_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def gram_hash(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at each position."""
    n = len(prefix) - size
    return mixed((prefix[size:] - prefix[:n]) * _power(_INVERSE, n)) if n > 0 else np.zeros(0, dtype=np.uint64)


def word_shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` lower-cased words; a shorter text is one run."""
    data = np.frombuffer((text or b"").lower(), dtype=np.uint8)
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _IS_SPACE[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    words = span_hash(prefix_hash(data), start, end)
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + len(total)]
    return np.unique(mixed(total + np.uint64(size)))
