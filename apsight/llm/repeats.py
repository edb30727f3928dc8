"""Remove byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.llm.dealing import meet
from apsight.llm.suffixes import repeated_starts
from apsight.llm.text import chunks, discard, saved, whole_text, written

MIN_BYTES = 200
# Strings meet by the least hash of the grams of this many bytes in them.
GRAM = 32
# Which grams occur twice is kept in a bit map of this many bits, whatever the corpus.
MAP_BITS = 27
# Stretches with one gram that a task compares at most; more are dealt as pairs of parts.
GROUP = 4096
# Bytes that one transform covers.
TRANSFORM_BYTES = 1 << 20
# Text bytes hashed at a time; each takes about a hundred bytes of memory meanwhile.
HASHED_BYTES = 1 << 20
_PLACE_BITS = np.uint64(28)
_BASE = 0x9E3779B97F4A7C15
STRETCHES = "row binary, start long, windows long, times long, gram long, bytes binary"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    factors = (np.append(np.uint64(1), np.full(n, b, np.uint64)) for b in (_BASE, inverse))
    return tuple(np.cumprod(f, dtype=np.uint64) for f in factors)


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cut texts in stretches of neighbouring ``length``-byte windows with the same least gram.

    Returns text number, first window, number of windows and the gram's hash. Equal windows
    have the same least gram at the same place in them, wherever they are.
    """
    raw = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    n, span = len(raw) - length, length - GRAM + 1
    power, inverse = _powers(len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * power[:-1], dtype=np.uint64)))
    hashed = (total[GRAM:] - total[:-GRAM]) * inverse[: len(raw) - GRAM + 1]
    hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    # The leftmost of equal hashes wins, as its place is part of what is compared.
    ranked = (hashed >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashed), dtype=np.uint64)
    blocks = np.append(ranked, np.full(-len(ranked) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[span - 1 : span - 1 + n])
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(n) + length <= (first + sizes)[owner]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(change)
    count = np.add.reduceat(whole.astype(np.int64), start) if n else start
    start, count = start[count > 0], count[count > 0]
    gram = hashed[(least[start] & np.uint64((1 << 28) - 1)).astype(np.int64)].view(np.int64)
    return owner[start], start - first[owner[start]], count, gram


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[bytes], np.ndarray, list[bytes]]]:
    """Texts in pieces of bounded size, with the names of their rows and where they start there.

    Pieces of one text overlap, so that each ``length``-byte window lies in exactly one.
    """
    rows, starts, texts, size = [], [], [], 0
    for batch in chunks(batches, HASHED_BYTES):
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            data = text.encode()
            for at in range(0, len(data) - length + 1, HASHED_BYTES):
                rows.append(row)
                starts.append(at)
                texts.append(data[at : at + HASHED_BYTES + length - 1])
                size += len(texts[-1])
                if size >= HASHED_BYTES:
                    yield rows, np.array(starts), texts
                    rows, starts, texts, size = [], [], [], 0
    if texts:
        yield rows, np.array(starts), texts


def _repeated_grams(docs: DataFrame, length: int) -> np.ndarray:
    """A bit map of the grams that occur at the head of more than one stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, texts in _segments(batches, length):
            gram = stretches(texts, length)[3]
            slots, n = np.unique(gram.view(np.uint64) >> np.uint64(64 - MAP_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(n)], ["slot", "n"])

    slots = docs.select("row", "text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1")
    pages = slots.groupBy(F.shiftright("slot", 16).alias("page")).agg(F.collect_list((F.col("slot") % (1 << 16)).cast("int")).alias("bits"))
    found = np.zeros(1 << MAP_BITS, bool)
    for page, bits in pages.toPandas().itertuples(index=False):
        found[(page << 16) + np.array(bits, np.int64)] = True
    return np.packbits(found, bitorder="little")


def _first_of_runs(texts: list[bytes], found: tuple[np.ndarray, ...], length: int) -> np.ndarray:
    """The stretches that differ from the one right before them.

    In a line of dashes, or another text that repeats itself at once, all others are equal.
    """
    owner, start, count, gram = found
    same = np.zeros(len(owner), bool)
    same[1:] = (owner[1:] == owner[:-1]) & (gram[1:] == gram[:-1]) & (count[1:] == count[:-1]) & (start[1:] == start[:-1] + count[:-1])
    for i in np.flatnonzero(same).tolist():
        text, at, n = texts[owner[i]], int(start[i]), int(count[i])
        same[i] = text[at : at + n + length - 1] == text[at - n : at + length - 1]
    return np.flatnonzero(~same)


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches whose gram may occur elsewhere, with their bytes.

    A stretch that follows itself ``times`` times is one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_grams(docs, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, texts in _segments(batches, length):
            found = stretches(texts, length)
            slot = (found[3].view(np.uint64) >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            keep = shared.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
            found = tuple(x[keep] for x in found)
            first = _first_of_runs(texts, found, length)
            times = np.diff(np.append(first, len(found[0])))
            owner, start, count, gram = (x[first] for x in found)
            data = [texts[o][s : s + c + length - 1] for o, s, c in zip(owner, start, count)]
            columns = [pa.array([rows[o] for o in owner], pa.binary()), *map(pa.array, (start + offsets[owner], count, times, gram)), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "windows", "times", "gram", "bytes"])

    return docs.select("row", "text").mapInArrow(run, STRETCHES)


def _compare(units: DataFrame, length: int) -> DataFrame:
    """Runs of windows (``low`` to ``high``) in distinct stretches that another one of their unit has too."""

    def runs(names: list[int], texts: list[bytes]) -> pa.RecordBatch:
        found = []
        for name, repeated in zip(names, repeated_starts(texts, length)):
            edge = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
            found += [(name, a, b) for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())]
        columns = zip(*found) if found else [[], [], []]
        kinds = pa.binary(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["content", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, size, unit, last = [], [], 0, None, None
        for batch in batches:
            for name, text, own in zip(*(batch[c].to_pylist() for c in ("content", "bytes", "unit"))):
                if (own, name) == last:  # repeated rows have the same places
                    continue
                last = own, name
                if own != unit and size >= TRANSFORM_BYTES:
                    yield runs(names, texts)
                    names, texts, size = [], [], 0
                unit = own
                names.append(name)
                texts.append(text)
                size += len(text)
        if names:
            yield runs(names, texts)

    return units.repartition("unit").sortWithinPartitions("unit", "content").mapInArrow(run, "content binary, low long, high long")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut every byte that lies in a ``min_bytes``-byte string found at two places or more.

    Texts are UTF-8 bytes, and strings never reach from one document into another; they are
    judged on the input, so all copies go. Stretches of text that share their least gram
    meet in one task, which compares them by a suffix order. Equal stretches count as
    repeated at once, by a hash of 128 bits, and are compared with the others only once.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed`` (start and length of
    each maximal run). Null and short texts stay whole, as empty or as they are; repeated
    rows remove each other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    digest = lambda column: F.unhex(F.md5(column))
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("text"))
    read = docs.select("doc_id", whole_text().alias("text")).withColumn("row", digest(name))
    found, stretch_folder = written(_stretches(read, min_bytes).withColumn("content", digest("bytes")), "stretches")
    # One place of each distinct stretch stands for all; only its bytes are compared.
    contents = found.groupBy("content", "gram", "windows").agg(F.sum("times").alias("n"), F.min(F.struct("row", "start")).alias("place"))
    contents, content_folder = written(contents, "distinct-stretches")
    copies = contents.filter("n > 1").select("content", F.lit(0).cast("long").alias("low"), F.col("windows").alias("high"))
    units = meet(contents.select("content", "gram", "place.*"), "gram", "content", GROUP).select("row", "start", "unit")
    compared = _compare(found.select("row", "start", "content", "bytes").join(units, ["row", "start"]).select("content", "bytes", "unit"), min_bytes)
    runs, run_folder = written(copies.union(compared), "repeated-runs")
    places = found.select("row", "start", "content", ((F.col("times") - 1) * F.col("windows")).alias("more")).join(runs, "content")
    span = F.struct((F.col("start") + F.col("low")).alias("a"), (F.col("start") + F.col("more") + F.col("high") + min_bytes - 1).alias("b"))
    spans = saved(places.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("spans")), "repeated-spans")
    for folder in (stretch_folder, content_folder, run_folder):
        discard(spark, folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                data, runs = text.encode(), []
                for span in spans or []:
                    if runs and span["a"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span["b"])
                    else:
                        runs.append([span["a"], span["b"]])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), kept, [{"start": a, "length": b - a} for a, b in runs]))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            kinds = pa.int64(), pa.int64(), pa.binary(), spans_type
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "kept", "removed"])

    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,length:long>>"
    return read.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
