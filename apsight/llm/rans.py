"""A range asymmetric numeral system over token ids, in numpy: interleaved lanes, static table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 512
# Steps between checkpoints: a decoder can start at each.
STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Symbol frequencies that sum to ``2**SCALE_BITS``; every symbol counted keeps at least 1."""

    symbols: np.ndarray
    frequency: np.ndarray

    @classmethod
    def from_counts(cls, symbols: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        order = np.argsort(symbols)
        symbols, counts = symbols[order].astype(np.uint32), counts[order].astype(np.float64)
        total = 1 << SCALE_BITS
        if len(symbols) > total // 2:
            raise ValueError(f"at most {total // 2} distinct ids can share one table")
        frequency = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * (total - len(symbols)))).astype(np.int64)
        if len(frequency):
            frequency[np.argmax(frequency)] += total - frequency.sum()
        return cls(symbols, frequency.astype(np.uint64))

    def prepare(self) -> None:
        """Lay out the lookup arrays, once per worker."""
        self.start = np.concatenate(([0], np.cumsum(self.frequency)[:-1])).astype(np.uint64)
        self.place = np.zeros(int(self.symbols.max(initial=0)) + 1, np.uint32)
        self.place[self.symbols] = np.arange(len(self.symbols), dtype=np.uint32)
        self.at_slot = np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.frequency.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes, bytes]:
    """Encode one block: (words, lane states at each checkpoint, word position of each checkpoint).

    Id ``i`` belongs to lane ``i % LANES``. Steps are coded from the last to the first, so
    that decoding runs forwards.
    """
    symbols = table.place[ids]
    frequency, start = table.frequency[symbols], table.start[symbols]
    state = np.full(LANES, _LOW, np.uint64)
    words, states, left, scale = [], [], [], np.uint64(SCALE_BITS)
    full, written = np.uint64(63 - SCALE_BITS), 0
    for step in range((len(ids) - 1) // LANES, -1, -1):
        f = frequency[step * LANES : (step + 1) * LANES]
        x = state[: len(f)]
        over = x >= (f << full)
        if over.any():
            words.append(x[over].astype("<u4"))
            written += len(words[-1])
            x[over] >>= _WORD
        quotient = x // f
        x[:] = (quotient << scale) + (x - quotient * f) + start[step * LANES : (step + 1) * LANES]
        if step % STEPS == 0:
            states.append(state.astype("<u8").tobytes())
            left.append(written)
    at = np.array([written - n for n in reversed(left)], "<u4")
    return b"".join(w.tobytes() for w in reversed(words)), b"".join(reversed(states)), at.tobytes()


def decode_block(
    n_ids: int, words: bytes, states: bytes, at: bytes, table: FrequencyTable, first: int = 0, last: int | None = None
) -> np.ndarray:
    """Decode the ids between checkpoints ``first`` and ``last`` (all by default)."""
    stream, positions = np.frombuffer(words, "<u4").astype(np.uint64), np.frombuffer(at, "<u4")
    begin, end = first * STEPS * LANES, n_ids if last is None else min(n_ids, last * STEPS * LANES)
    if end <= begin:
        return np.zeros(0, np.uint32)
    state = np.frombuffer(states, "<u8")[first * LANES : (first + 1) * LANES].astype(np.uint64)
    position, out = int(positions[first]), np.empty(end - begin, np.uint32)
    mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for low in range(begin, end, LANES):
        x = state[: min(LANES, end - low)]
        slot = x & mask
        symbol = table.at_slot[slot]
        out[low - begin : low - begin + len(x)] = symbol
        x[:] = table.frequency[symbol] * (x >> scale) + slot - table.start[symbol]
        under = x < _LOW
        n = int(np.count_nonzero(under))
        if n:
            x[under] = (x[under] << _WORD) | stream[position : position + n]
            position += n
    return table.symbols[out]
