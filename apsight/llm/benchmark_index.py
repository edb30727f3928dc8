"""An inverted index of benchmark items with BM25 impacts and block maxima, searched by WAND."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np

K1, B = 1.2, 0.75
# Items per block; blocks hold items of like length, whose impacts are alike.
BLOCK = 4
_WORDS = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def terms(text: str) -> list[str]:
    """Words in lower case without punctuation."""
    return _WORDS.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The last sentence of an item is its answer, the rest its question.

    An item of one sentence is halved.
    """
    parts = [p for p in map(terms, _SENTENCE.split(text)) if p]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    words = parts[0] if parts else []
    return words[: len(words) // 2], words[len(words) // 2 :]


class Postings:
    """One term's items in order, their impacts, and the highest impact in each block of items."""

    def __init__(self, found: list[tuple[int, float]]):
        self.items = [i for i, _ in found]
        self.impacts = [x for _, x in found]
        self.highest = max(self.impacts)
        self.blocks: dict[int, float] = {}
        for i, x in found:
            self.blocks[i // BLOCK] = max(x, self.blocks.get(i // BLOCK, 0.0))


class BenchmarkIndex:
    """Items as (id, text). Impacts are shares of an item's score for its own text."""

    def __init__(self, items: list[tuple[int, str]]):
        items = sorted(items, key=lambda item: len(terms(item[1])))
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(t) for _, t in items]
        bags = [Counter(q + a) for q, a in self.parts]
        self.lengths = [sum(b.values()) for b in bags]
        mean = sum(self.lengths) / max(1, len(bags)) or 1
        spread = Counter(t for b in bags for t in b)
        found: dict[str, list[tuple[int, float]]] = {}
        for i, bag in enumerate(bags):
            impact = {
                t: np.log(1 + (len(bags) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * self.lengths[i] / mean))
                for t, n in bag.items()
            }
            whole = sum(impact.values())
            for t, x in impact.items():
                found.setdefault(t, []).append((i, float(x / whole)))
        self.vocabulary = {t: n for n, t in enumerate(found, 1)}
        self.postings = [None, *map(Postings, found.values())]
        # All terms' block maxima in a row; term 0 stands for words that no item has.
        maxima = [list(p.blocks.items()) if p else [] for p in self.postings]
        self.first = np.cumsum([0, *map(len, maxima)])
        self.block = np.array([n for m in maxima for n, _ in m], np.int64)
        self.maximum = np.array([x for m in maxima for _, x in m])

    def promising(self, query: np.ndarray, threshold: float) -> bool:
        """Whether the terms' maxima in any block add up to ``threshold``."""
        start = self.first[query]
        count = self.first[query + 1] - start
        places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return bool(len(places)) and np.bincount(self.block[places], self.maximum[places]).max() >= threshold

    def search(self, query: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score ``threshold`` or more, by block-max WAND."""
        lists = [[0, self.postings[t]] for t in query if t]
        found = []
        while lists:
            lists.sort(key=lambda x: x[1].items[x[0]])
            bound, pivot = 0.0, -1
            for k, (_, p) in enumerate(lists):
                bound += p.highest
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = lists[pivot][1].items[lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1].items[lists[pivot + 1][0]] == item:
                pivot += 1
            # Lists up to the pivot can hold the item; their current blocks bound its score.
            ahead = [bisect_left(p.items, item, at) for at, p in lists[: pivot + 1]]
            bound = sum(p.blocks.get(item // BLOCK, 0.0) for _, p in lists[: pivot + 1])
            if bound >= threshold:
                score = sum(p.impacts[a] for a, (_, p) in zip(ahead, lists) if a < len(p.items) and p.items[a] == item)
                if score >= threshold:
                    found.append((item, score))
            for a, entry in zip(ahead, lists):
                entry[0] = a + (a < len(entry[1].items) and entry[1].items[a] == item)
            lists = [x for x in lists if x[0] < len(x[1].items)]
        return found


def overlap(part: list[str], passage: list[str], size: int) -> float:
    """Share of the part's word n-grams that the passage has; parts under ``size`` words count whole."""
    size = min(size, len(part))
    if not size:
        return 1.0
    grams = lambda words: {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    own = grams(part)
    return len(own & grams(passage)) / len(own)


def in_order(part: list[str], passage: list[str]) -> float:
    """Share of the part's words that the passage has in the same order, others between them or not."""
    places: dict[str, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    # Longest common subsequence, one bit per word of the part: zeros count its length.
    every = (1 << len(part)) - 1
    state = every
    for word in passage:
        met = state & places.get(word, 0)
        state = (state + met | state - met) & every
    return 1 - state.bit_count() / len(part) if part else 1.0


def held(question: list[str], answer: list[str], passage: list[str], size: int, least: float) -> tuple[float, float] | None:
    """How much of an item's question and answer a passage has, or None if it does not hold the item.

    It does if it has the share ``least`` of the word n-grams of both parts, or of the whole
    item with as large a share of each part's words in order. One word may differ in any part,
    since in a short one it can stand for every n-gram.
    """
    parts = question, answer
    grams = [overlap(p, passage, size) for p in parts]
    shares = [in_order(p, passage) for p in parts]
    result = max(grams[0], shares[0]), max(grams[1], shares[1])
    if min(grams) >= least:
        return result
    # Question and answer can stand apart, so n-grams across their border need not be there.
    number = [max(1, len(p) - size + 1) if p else 0 for p in parts]
    pooled = sum(n * g for n, g in zip(number, grams)) / max(1, sum(number))
    near = all(round((1 - share) * len(p)) <= max(1, (1 - least) * len(p)) for share, p in zip(shares, parts))
    return result if near and max(pooled, overlap(question + answer, passage, size)) >= least else None
