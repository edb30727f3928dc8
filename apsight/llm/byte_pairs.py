"""Byte-level BPE ids of whole texts and back, worked out up a tree of halves.

A text is halved until its parts are short; the tiktoken library encodes those. Two neighbours
are joined by encoding a window over their border anew, which grows until the tokens outside
cannot change. There are two proofs of that:

* The window ends where the split pattern always ends a match, such as between a word and the
  space after it. Nothing beyond such a place takes part in the encoding.
* The window lies inside one long match, such as a line of dashes. There a sequence of tokens
  is the encoding of its bytes exactly if every two neighbours encode to themselves: merges go
  by rank, so the first merge across a border would also happen with the two tokens alone.

Joining is associative, so any tree gives the same ids, and no step costs more than its length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from apsight.llm.text import chunks, whole_text

# How the vocabulary's texts are split before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places at which the pattern ends a match whatever stands around them.
_BORDER = re.compile(r"(?<=[^\W_])(?=[\x00-/:-@\[-`{-\x7f。、，])|(?<=[!-~])(?= )|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
# Text of one kind, which the pattern takes as one match.
_RUN = re.compile(r"[A-Za-zぁ-ゖァ-ヺ一-鿿가-힣]+|[0-9]+|[!-&(-/:-@\[-`{-~]+| +")
# Characters, and ids, that one leaf of the tree holds at most.
LEAF = 4096
# Characters on each side of a border that are looked at first.
WINDOW = 64
# Pairs of tokens that are remembered as stable or not.
MAX_PAIRS = 100_000


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary file in tiktoken's format."""

    def __init__(self, path: str, leaf: int = LEAF, window: int = WINDOW):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(map(reversed, self.ranks.items()))
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.leaf, self.window = leaf, window
        self.pairs: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        if len(ids) <= self.leaf:
            return b"".join([self.tokens[i] for i in ids.tolist()])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_ordinary(text), dtype="<u4")

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self._plain(text[start:end])
        half = (start + end) // 2
        return self._join(text, start, half, end, self._encode(text, start, half), self._encode(text, half, end))

    def _join(self, text: str, start: int, at: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of text[start:end] from those of its parts before and after ``at``."""
        width = self.window
        while True:
            low, high = max(start, at - width), min(end, at + width)
            # One character more lets a border at ``at`` itself be seen from the left.
            before = [m.start() for m in _BORDER.finditer(text, low + 1, at + 1) if m.start() <= at]
            after = _BORDER.search(text, at, high)
            first = before[-1] if before else start if low == start else None
            last = after.start() if after else end if high == end else None
            if first is not None and last is not None:
                kept = self._without(left[::-1], text[first:at])[::-1]
                return np.concatenate((kept, self._plain(text[first:last]), self._without(right, text[at:last])))
            if width == self.window and _RUN.fullmatch(text, low, high) and (found := self._join_inside(left, right, width)) is not None:
                return found
            width *= 8

    def _without(self, ids: np.ndarray, text: str) -> np.ndarray:
        """``ids`` without the first ones, which stand for ``text``."""
        size = len(text.encode())
        return ids[np.searchsorted(np.cumsum(self.sizes[ids[:size]]), size) + 1 :] if size else ids

    def _join_inside(self, left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray | None:
        """Join two parts of one match, or None if tokens up to ``width`` bytes away may change."""
        reach = 1
        while True:
            outer = left[-reach - 1 :], right[: reach + 1]
            if min(map(len, outer)) <= reach or max(self.sizes[ids].sum() for ids in outer) > width:
                return None
            inner = self._merge(self.decode(left[-reach:]) + self.decode(right[:reach]))
            if self._stable(outer[0][0], inner[0]) and self._stable(inner[-1], outer[1][-1]):
                return np.concatenate((left[:-reach], np.array(inner, "<u4"), right[reach:]))
            reach *= 2

    def _stable(self, a: int, b: int) -> bool:
        """True if two neighbouring tokens of one match stay as they are."""
        pair = int(a), int(b)
        if pair not in self.pairs:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs = {}
            self.pairs[pair] = self._merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == list(pair)
        return self.pairs[pair]

    def _merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the first on ties, until no two make a token."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                return [self.ranks[p] for p in parts]
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The worker's coder for one vocabulary file."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: little-endian unsigned 32-bit token ids.

    A null text is read as empty and gets no ids; strings that look like special tokens are
    ordinary text. Every row gives one row, repeated ids and null ones too. ``ranks_file``
    is a path that all workers can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks_file)
        for batch in chunks(batches):
            ids = [coder.encode(text).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of the text, to the ``doc_id`` and ``ids`` of encoded documents.

    Null ids give null bytes.
    """
    kept = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks_file)
        for batch in chunks(batches):
            found = [None if ids is None else coder.decode(np.frombuffer(ids, "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])

    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
