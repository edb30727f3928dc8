"""Repeated substrings by a Burrows-Wheeler transform, in numpy."""

from __future__ import annotations

import numpy as np

# Stands between texts; no byte equals it.
SEPARATOR = 256


def sort_rotations(symbols: np.ndarray, length: int) -> np.ndarray:
    """Order all rotations by their first ``length`` symbols or more, by doubling."""
    rank, width = symbols.astype(np.int64), 1
    for _ in range(2):
        rank = rank << (9 * width) | np.roll(rank, -width)
        width *= 2
    while True:
        order = np.argsort(rank, kind="stable")
        if width > length:
            return order
        new = np.concatenate(([0], np.cumsum(rank[order[1:]] != rank[order[:-1]])))
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        rank = rank * len(rank) + np.roll(rank, -width)
        width *= 2


def long_prefixes(order: np.ndarray, symbols: np.ndarray, length: int) -> np.ndarray:
    """Mark each place in ``order`` whose rotation shares ``length`` symbols with the one before.

    Intervals of rotations with a common prefix are extended backwards by one symbol at a
    time, breadth first, through the Burrows-Wheeler transform. The end of a new interval is
    where the common prefix is just as long as the interval's string, so values are found
    in rising order; an interval whose end is known already adds nothing and is left. What
    is still open after ``length`` rounds shares at least that many symbols.
    """
    n, last = len(order), np.roll(symbols, 1)[order].astype(np.int64)
    # Where each rotation's predecessor stands: stable order by the symbol before it.
    before = np.empty(n, np.int64)
    before[np.argsort(last, kind="stable")] = np.arange(n)
    open_ = np.ones(n + 1, bool)
    open_[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        rows = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        key = np.repeat(np.arange(len(low)), size) * 512 + last[rows]
        by = np.argsort(key, kind="stable")
        edge = np.flatnonzero(np.diff(key[by], prepend=-1, append=-1))
        place = before[rows[by]]
        low, high = place[edge[:-1]], place[edge[1:] - 1] + 1
        fresh = open_[high]
        low, high = low[fresh], high[fresh]
        open_[high] = False
        if not len(low):
            break
    return open_[:n]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the ``length`` bytes from each place also start anywhere else."""
    symbols = np.concatenate([x for t in texts for x in (np.frombuffer(t, np.uint8).astype(np.int16), [SEPARATOR])])
    order = sort_rotations(symbols, length)
    shared = long_prefixes(order, symbols, length)
    repeated = np.empty(len(symbols), bool)
    repeated[order] = shared | np.append(shared[1:], False)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [repeated[e - len(t) - 1 : max(e - length, e - len(t) - 1)] for e, t in zip(ends, texts)]
