"""Content-chosen anchors: equal windows pick the same place, wherever they stand.

Each window of a sequence picks the smallest hash of its short pieces. Equal
windows pick equal pieces at the same distance from their start, so windows need
to be compared only with those that picked an equal piece, and neighbouring windows
mostly share their pick.
"""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    return x ^ (x >> np.uint64(29))


def piece_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` symbols."""
    n = len(symbols) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out = out * _FACTOR + symbols[k:k + n]
        out ^= out >> np.uint64(30)
    return out


def find_anchors(symbols: np.ndarray, window: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of neighbouring windows with one pick: first window, number of
    windows, place of the picked piece and its hash. Equal pieces in one window:
    the first counts."""
    hashes = piece_hashes(symbols, piece)
    width = window - piece + 1
    n = len(hashes) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    low = (mix(hashes) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:n], low[width - reach:width - reach + n])
    at = (low[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return first, np.diff(np.append(first, n)), at[first], hashes[at[first]]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``symbols[start:end]``: sums of symbols times powers,
    moved to a common origin."""
    n = len(symbols) + 1
    power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, _FACTOR)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(symbols + np.uint64(1)) * power[:-1], dtype=np.uint64)])
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, _INVERSE)]))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
