"""Hashes of all substrings of a length, and anchors chosen by content.

An anchor is the position with the smallest hash in a window.  Because the choice
depends on the window alone, equal passages in two texts have the same anchors, and
comparing anchors finds what comparing all positions would.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
# Longest text hashed in one piece; anchors carry their position in this many bits.
PIECE_BITS = 22


def _grown(at: int, factor: int, n: int) -> np.ndarray:
    if len(_powers[at]) < n:
        steps = np.full(2 * n, factor, np.uint64)
        steps[0] = 1
        _powers[at] = np.multiply.accumulate(steps)
    return _powers[at][:n]


def prefix_sums(text: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any span."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[text] * _grown(0, _FACTOR, len(text)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """The hashes of the spans; equal spans have equal hashes wherever they lie."""
    back = _grown(1, pow(_FACTOR, -1, 2**64), len(sums))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    if done < width:
        values = np.minimum(values[: len(values) - (width - done)], values[width - done :])
    return values


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window the position of its smallest hash, the first if several."""
    mask = np.uint64(2**PIECE_BITS - 1)
    placed = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    return (window_minima(placed, width) & mask).astype(np.int64)
