"""Byte-level BPE ids of whole texts, with a per-worker memory of words already encoded."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

# Texts are cut before spaces. The tokenizer's own split never joins a character to a
# space that follows it, so the pieces give the same ids as the whole text.
_BEFORE_SPACES = re.compile(r"(?<=\S)(?= )")
# Further cuts at which the tokenizer's split also ends: letters before a full stop, comma or
# line feed, and one line feed after punctuation before letters.
_IN_PIECE = re.compile(r"(?<=[^\W\d_])(?=[.,\n])|(?<=[.,]\n)(?=[^\W\d_])")
# Pieces that are remembered within a task, and those that stay: the first ones are the most frequent.
MAX_KNOWN = 300_000
KEPT = 50_000
# Characters that are cut into pieces at a time: as Python objects, the pieces take many times their text.
CUT_TOGETHER = 1 << 19


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids by the tokenizers library.

    Each distinct piece (a word with the space before it) is encoded once and kept; beyond
    ``MAX_KNOWN`` pieces all but the first are forgotten. Texts that contain one of the
    tokenizer's special tokens are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of new pieces, encoding each of their parts once."""
        known = self.known
        parts = {p: _IN_PIECE.split(p) for p in pieces}
        new = list({x for found in parts.values() for x in found if x not in known})
        known.update(zip(new, self._ids(new)))
        known.update({p: b"".join([known[x] for x in found]) for p, found in parts.items() if len(found) > 1})

    def forget(self) -> None:
        """Keep the first pieces only. Call it after a task, since the worker lives on."""
        self.known = dict(islice(self.known.items(), KEPT))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, in order."""
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= CUT_TOGETHER:
                found += self._encode(waiting)
                waiting, size = [], 0
        return found + self._encode(waiting)

    def _encode(self, texts: list[str]) -> list[bytes]:
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        if whole:
            skip = set(whole)
            rest = iter(self._encode([t for i, t in enumerate(texts) if i not in skip]))
            own = iter(self._ids([texts[i] for i in whole]))
            return [next(own) if i in skip else next(rest) for i in range(len(texts))]
        cut = []
        for text in texts:
            if "  " in text:
                cut.append(_BEFORE_SPACES.split(text))
            else:
                # Every piece but the first begins with a space.
                first, *others = text.split(" ")
                cut.append([first, *map(" ".__add__, others)])
        if len(self.known) > MAX_KNOWN:
            self.forget()
        known = self.known
        self._learn({p for pieces in cut for p in pieces if p not in known})
        return [b"".join([known[p] for p in pieces]) for pieces in cut]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for one tokenizer file."""
    return WordEncoder(path)
