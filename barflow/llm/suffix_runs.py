"""Sorted runs of fixed-length strings: front-coded for the exchange, merged by a loser tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows of bytes as common prefix lengths (with the row before) and tails."""
    if not len(strings):
        return b"", b""
    same = np.cumprod(strings[1:] == strings[:-1], axis=1, dtype=np.uint8).sum(axis=1)
    common = np.concatenate([[0], same]).astype(np.uint8)
    return common.tobytes(), strings[np.arange(strings.shape[1]) >= common[:, None]].tobytes()


def decode(common: bytes, tails: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """``(common prefix with the string before, string)`` of a front-coded run."""
    before, at = b"", 0
    for shared in common:
        before = before[:shared] + tails[at:at + size - shared]
        at += size - shared
        yield shared, before


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """``(run, common prefix with the string put out before, string)`` in sorted order.

    A loser tree keeps, for each run, how much its head shares with the string that
    last beat it. Of two heads the one that shares more with the last winner is the
    smaller; only heads that share equally much are compared, from there on.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[tuple[int, bytes] | None] = [next(r, None) for r in runs] + [None] * (width - len(runs))
    text = [h[1] if h else b"" for h in heads]
    shared = [0 if h else -1 for h in heads]  # -1: the run has ended

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, k = text[a], text[b], shared[a]
        if k < 0 or x == y:
            if k >= 0:
                shared[b] = len(y)
            return a, b
        while x[k] == y[k]:
            k += 1
        a, b = (a, b) if x[k] < y[k] else (b, a)
        shared[b] = k
        return a, b

    losers = [0] * width
    winners = list(range(width))
    level = width
    while level > 1:
        level //= 2
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        winners = [w for w, _ in pairs]
        for i, (_, loser) in enumerate(pairs):
            losers[level + i] = loser
    best = winners[0]
    while shared[best] >= 0:
        yield best, shared[best], text[best]
        shared[best], text[best] = next(runs[best], (-1, b""))
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
