"""One level of a trie as a double array, walked for many places of a text at once."""

from __future__ import annotations

import numpy as np

# Free slots that are tried at a time for a state with several symbols.
TRIED = 256


class DoubleArray:
    """Steps from states to states by symbols, at ``base[state] + symbol`` of one shared array.

    ``parents`` and ``symbols`` name the steps, in order of parent, each at most once; step i
    leads to state ``first + i``. Slots of different parents interleave: ``owner`` tells whose
    a slot is.
    """

    def __init__(self, parents: np.ndarray, symbols: np.ndarray, first: int):
        self.states, starts, sizes = np.unique(parents, return_index=True, return_counts=True)
        slots = np.zeros(len(parents), np.int64)
        taken = np.zeros(2 * len(parents) + int(symbols.max(initial=0)) + 2, bool)
        at, reset = 0, 0
        # States with most symbols are hardest to place and go first.
        for state in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            if 2 * sizes[state] <= reset or not reset:
                # Smaller states may fit between those before them.
                at, reset = 0, int(sizes[state])
            own = slice(starts[state], starts[state] + sizes[state])
            slots[own], taken = self._place(symbols[own].astype(np.int64) - int(symbols[own.start]), at, taken)
            taken[slots[own]] = True
            at = int(slots[own.start])
        # A single symbol fits anywhere.
        single = starts[sizes == 1]
        if np.count_nonzero(~taken) < len(single):
            taken = np.append(taken, np.zeros(len(single), bool))
        slots[single] = np.flatnonzero(~taken)[: len(single)]
        self.base = slots[starts] - symbols[starts]
        self.owner = np.full(int(slots.max(initial=0)) + 1, -1, np.int32)
        self.owner[slots] = parents
        self.target = np.zeros(len(self.owner), np.int32)
        self.target[slots] = first + np.arange(len(slots))

    @staticmethod
    def _place(shape: np.ndarray, at: int, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Free slots of the given shape from ``at`` on, and the array, longer if need be."""
        while True:
            if at + TRIED + shape[-1] >= len(taken):
                taken = np.append(taken, np.zeros(len(taken) + TRIED + int(shape[-1]), bool))
            fits = np.arange(at, at + TRIED)
            # A few symbols rule out most places.
            for some in (shape[:8], shape[8:64], shape[64:]):
                fits = fits[~taken[fits[:, None] + some].any(axis=1)]
            if len(fits):
                return int(fits[0]) + shape, taken
            at += TRIED

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where each state leads by its symbol, 0 where there is no such step."""
        if not len(self.states):
            return np.zeros(len(states), np.int64)
        known = np.minimum(np.searchsorted(self.states, states), len(self.states) - 1)
        slot = self.base[known] + symbols
        inside = (slot >= 0) & (slot < len(self.owner)) & (self.states[known] == states)
        slot = np.where(inside, slot, 0)
        return np.where(inside & (self.owner[slot] == states), self.target[slot], 0)
