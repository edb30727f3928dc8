"""A hierarchical Pitman-Yor model of spellings: a tree of Chinese restaurants, sampled by Gibbs."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Characters of context. Each counts by its five low bits, which tell letters apart and
# bound the tree at 2**20 restaurants.
DEPTH = 4
CONCENTRATION = 1.0
BURN_IN, SAMPLES = 4, 3
STOP = b"\n"


def discount(customers: np.ndarray) -> float:
    """The usual estimate from the numbers of dishes ordered once and twice."""
    once, twice = np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


def seat(customers: np.ndarray, fresh: np.ndarray, d: float, draw: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers anew, one after the other, and return the numbers of tables.

    ``fresh`` is the weight of a new table: the parent's probability of the dish times the
    restaurant's (concentration + discount * tables). Customers beyond the eighth come in
    parties of an eighth of those seated, within which the chance of a new table is held.
    """
    tables, seated = np.minimum(customers, 1).astype(np.float64), 1
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        party = np.minimum(max(1, seated // 8), customers[open_] - seated).astype(np.int64)
        chance = fresh[open_] / (fresh[open_] + np.maximum(seated - d * tables[open_], 1e-9))
        tables[open_] += draw.binomial(party, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        open_ = open_[customers[open_] > seated]
    return tables


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One key per character and stop, context above character, and each word's first place."""
    data = [w + STOP for w in words]
    lengths = np.array([len(d) for d in data], np.int64)
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    place, context = np.arange(len(raw)) - np.repeat(starts, lengths), np.zeros(len(raw), np.int64)
    for back in range(1, DEPTH + 1):
        context[back:] |= np.where(place[back:] >= back, raw[:-back] & 31, 0) << (5 * (back - 1))
    return context << 8 | raw, starts


@dataclass
class Level:
    """All restaurants with contexts of one length: their dishes, and samples of both."""

    keys: np.ndarray
    parent: np.ndarray
    rooms: np.ndarray = field(init=False)
    room: np.ndarray = field(init=False)
    probability: np.ndarray = field(default=None)
    rest: np.ndarray = field(default=None)

    def __post_init__(self):
        self.rooms, self.room = np.unique(self.keys >> 8, return_inverse=True)


class SpellingModel:
    """Learns from (key, customers) of the longest contexts; shorter contexts are shared parents.

    A restaurant's tables are customers of its parent, the restaurant of the context
    without its farthest character; the last parent is uniform over bytes. Each sweep seats
    all dishes of all restaurants anew, from the longest contexts up, given the parents'
    current probabilities. ``SAMPLES`` sweeps are kept after ``BURN_IN``.
    """

    def __init__(self, keys: np.ndarray, customers: np.ndarray, seed: int = 3):
        draw, order = np.random.default_rng(seed), np.argsort(keys)
        keys, counts = keys[order], {DEPTH: customers[order].astype(np.int64)}
        self.levels: list[Level] = [None] * (DEPTH + 1)
        for depth in range(DEPTH, -1, -1):
            mask = (1 << (5 * max(depth - 1, 0))) - 1
            above, parent = np.unique((keys >> 8 & mask) << 8 | keys & 255, return_inverse=True)
            self.levels[depth] = Level(keys, parent)
            keys = above
        probability = [np.full(len(v.keys), 1 / 256) for v in self.levels]
        tables = [np.ones(len(v.keys)) for v in self.levels]
        kept = []
        for sweep in range(BURN_IN + SAMPLES):
            state = []
            for depth in range(DEPTH, -1, -1):
                level, d = self.levels[depth], discount(counts[depth])
                above = probability[depth - 1][level.parent] if depth else 1 / 256
                weight = CONCENTRATION + d * np.bincount(level.room, tables[depth])
                tables[depth] = seat(counts[depth], weight[level.room] * above, d, draw)
                if depth:
                    counts[depth - 1] = np.bincount(level.parent, tables[depth]).astype(np.int64)
            for depth, level in enumerate(self.levels):
                d, above = discount(counts[depth]), probability[depth - 1][level.parent] if depth else 1 / 256
                guests, weight = np.bincount(level.room, counts[depth]), CONCENTRATION + d * np.bincount(level.room, tables[depth])
                rest = weight / (CONCENTRATION + guests)
                own = (counts[depth] - d * tables[depth]) / (CONCENTRATION + guests[level.room])
                probability[depth] = own + rest[level.room] * above
                state.append((probability[depth], rest))
            if sweep >= BURN_IN:
                kept.append(state)
        for depth, level in enumerate(self.levels):
            level.probability = np.stack([s[depth][0] for s in kept], axis=1)
            level.rest = np.stack([s[depth][1] for s in kept], axis=1)
            level.parent = level.room = None

    def _characters(self, keys: np.ndarray, depth: int) -> np.ndarray:
        if depth < 0:
            return np.full((len(keys), SAMPLES), 1 / 256)
        level = self.levels[depth]
        keys = (keys >> 8 & ((1 << (5 * depth)) - 1)) << 8 | keys & 255
        at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
        out = level.probability[at]
        new = np.flatnonzero(level.keys[at] != keys)
        if len(new):
            room = np.minimum(np.searchsorted(level.rooms, keys[new] >> 8), len(level.rooms) - 1)
            known = level.rooms[room] == keys[new] >> 8
            out[new] = np.where(known[:, None], level.rest[room], 1) * self._characters(keys[new], depth - 1)
        return out

    def words(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithms of the words' probabilities: one row per word, one column per sample."""
        keys, starts = spelled(words)
        return np.add.reduceat(np.log(self._characters(keys, DEPTH)), starts, axis=0)
