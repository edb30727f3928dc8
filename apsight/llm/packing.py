"""Pack tokenised documents into fixed-length training sequences by bounded-space best fit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from apsight.llm.text import chunks, whole_text
from apsight.llm.tokens import encoder

MAX_TOKENS = 1024
OPEN_BINS = 4096
END_ID = 2
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """A fixed number of open sequences, found through a bitset keyed by free space.

    Bit ``f`` is set while some open sequence has ``f`` free places, so the best fit for
    a piece of ``n`` tokens is the lowest set bit at or above ``n``. When no open
    sequence fits and all places are taken, the fullest one closes.
    """

    def __init__(self, size: int, places: int):
        self.size, self.places, self.open, self.bits, self.made = size, places, 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.places:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.size - free


def pieces(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes the rest."""
    first = n_tokens % size or min(n_tokens, size)
    return [(0, first), *((at, size) for at in range(first, n_tokens, size))]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = MAX_TOKENS,
    open_bins: int = OPEN_BINS,
    end_id: int = END_ID,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``max_tokens``.

    Each document is encoded whole and ``end_id`` is appended; only documents longer than
    a sequence are cut. Each task packs the documents it reads batch by batch and closes
    its open sequences at its end, so nothing is shuffled and memory stays at
    ``open_bins`` counters. Returns one row per piece: its place in the document
    (``start``, ``length``), its ids (little-endian unsigned 32-bit) and its place in a
    sequence (``sequence_id``, ``offset``, gapless from 0).

    Null and empty texts give one piece that holds the end id alone. Repeated rows are
    packed as often as they occur; an empty table gives no rows; other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        bins = OpenBins(max_tokens, open_bins)
        base = TaskContext.get().partitionId() << 40
        end = end_id.to_bytes(4, "little")
        for batch in chunks(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                for k, (start, length) in enumerate(pieces(len(ids) // 4, max_tokens)):
                    rows.append((doc_id, k, start, length, ids[4 * start : 4 * (start + length)]))
            # Long pieces open sequences, short ones then fill them.
            rows.sort(key=lambda row: -row[3])
            for i, row in enumerate(rows):
                number, offset = bins.place(row[3])
                rows[i] = (*row, base + number, offset)
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        encoder(tokenizer).forget()

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(pack, SCHEMA)
