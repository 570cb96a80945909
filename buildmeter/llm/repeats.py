"""Names for runs of a sequence, by prefix doubling.

The name of a run of length ``2**(j + 1)`` is made of those of its halves, and
two overlapping runs of a power of two name any length between.  Equal runs have
equal names wherever they stand, so the runs that share a name are an interval
of the suffix array: the suffixes whose common prefix is at least that long.
Only names are shuffled; no global sort is needed to compare suffixes.
"""

from __future__ import annotations

import numpy as np

from buildmeter.llm.shingles import mixed


def run_names(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit names of the non-empty runs ``codes[start:end]``."""
    lengths = ends - starts
    levels = np.frexp(lengths)[1] - 1
    names, current, width = np.empty(len(starts), np.uint64), mixed(codes), 1
    for level in range(levels.max() + 1 if len(levels) else 0):
        here = levels == level
        names[here] = mixed(current[starts[here]] + mixed(current[ends[here] - width] ^ lengths[here].astype(np.uint64)))
        current = mixed(current[:-width] + mixed(current[width:] ^ np.uint64(level + 1)))
        width *= 2
    return names
