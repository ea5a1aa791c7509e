"""Winnowing on numpy arrays: which positions of a sequence stand for it.

In every window of consecutive grams the smallest hash is kept.  Two sequences that share
a span as long as one window plus the gram's length therefore keep a common gram in it.
"""

from __future__ import annotations

import numpy as np

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on the whole value (in place)."""
    values ^= values >> np.uint64(32)
    values *= _MIX[1]
    values ^= values >> np.uint64(29)
    return values


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive unit hashes (uint64)."""
    count = len(units) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = units[:count].copy()
    for i in range(1, length):
        out *= _MIX[0]
        out += units[i : i + count]
    return mixed(out)


def slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every window of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``width``; all of a tie.

    A sequence shorter than one window keeps every position.
    """
    if len(hashes) < width:
        return np.arange(len(hashes))
    least = slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
