"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(2 * len(_powers[0]), n + 1, 1 << 16)
        steps = [np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
        for x in steps:
            x[0] = 1
        _powers = tuple(np.multiply.accumulate(x) for x in steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_codes(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit codes of the distinct runs of ``words`` words.

    Words are what ASCII white space separates, with A-Z in lower case.  A
    text with fewer words is one run; one without words (or null) has none."""
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not data:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(codes == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(codes))
    runs = max(1, len(starts) - words + 1)
    starts, ends = starts[:runs], ends[-runs:]
    up, down = _powers_to(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * up[: len(codes)], out=total[1:])
    return np.unique(mixed((total[ends] - total[starts]) * down[starts]))
