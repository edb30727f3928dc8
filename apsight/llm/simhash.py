"""Near-duplicate documents by 64-bit SimHash, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apsight.llm.components import connected_components
from apsight.llm.dealing import meet
from apsight.llm.text import chunks, saved, whole_text, words

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# The 64 bits are dealt in bands. Fingerprints in reach of each other agree in all but
# MAX_DISTANCE bands at least, so each link shows up under some choice of the others.
BANDS = (0, 11, 22, 33, 44, 54, 64)
TILE = 512
# Fingerprints of one key that a task compares at most; more are dealt as pairs of parts.
GROUP = 1 << 15


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text: a bit is 1 if set in over half of its shingles' hashes."""
    found = words(text)
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[i:] for i in range(min(shingle_words, len(found)))]))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (long) of every whole text; without words it is 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [simhash(t, shingle_words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _keys(max_distance: int) -> Column:
    """One key for each choice of the bands that a link can leave untouched."""
    width = len(BANDS) - 1
    keys = []
    for number, chosen in enumerate(combinations(range(width), width - max_distance)):
        mask = sum((1 << BANDS[i + 1]) - (1 << BANDS[i]) for i in chosen)
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))
    return F.array(*keys)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows: afterwards linked rows have the same, lowest label."""
    while True:
        x, y = label[a], label[b]
        if np.array_equal(x, y):
            return
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while not np.array_equal(label, shorter := label[label]):
            label[:] = shorter


def compare_tiles(key: np.ndarray, ones: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Label rows by links at ``max_distance`` bits or fewer, tile against tile.

    Rows are sorted by key and number of set bits. Two tiles meet if a key continues from
    one into the other, unless its set bits there differ by more than the distance.
    """
    label, n = np.arange(len(prints)), len(prints)
    for a in range(0, n, TILE):
        last = min(a + TILE, n) - 1
        for b in range(a, n, TILE):
            if b > a and (key[b] != key[last] or ones[b] - ones[last] > max_distance):
                break
            near = np.bitwise_count(prints[a : last + 1, None] ^ prints[None, b : b + TILE]) <= max_distance
            rows, columns = np.nonzero(near)
            _merge(label, rows + a, columns + b)
    return label


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with a ``node`` to name it. The
    links keep every connection but not every pair: each task returns one link per row at
    most, so a group of many near copies stays linear.
    """
    if max_distance >= len(BANDS) - 1:
        raise ValueError(f"distances below {len(BANDS) - 1} are supported")
    keyed = prints.select("node", "fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(_keys(max_distance)).alias("key"))
    units = meet(keyed, "key", "node", GROUP).select("node", "fingerprint", "ones", "unit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            node, prints, ones, unit = rows
            label = compare_tiles(unit, ones, prints.view(np.uint64), max_distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])

        for batch in batches:
            kept = [np.concatenate((x, y.to_numpy().astype(np.int64))) for x, y in zip(kept, batch.columns)]
            # The last unit may go on in the next batch.
            whole = int(np.searchsorted(kept[3], kept[3][-1])) if len(kept[3]) else 0
            if whole:
                yield links([x[:whole] for x in kept])
                kept = [x[whole:] for x in kept]
        if len(kept[0]):
            yield links(kept)

    return units.repartition("unit").sortWithinPartitions("unit", "ones").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id that links can reach.

    Documents link if their fingerprints differ in ``max_distance`` bits or fewer. Copies
    share one fingerprint and are compared once. Null, empty and blank texts have
    fingerprint 0, which links like any other; a row without a doc_id takes part in no
    group's name but gets its group's id; an empty table gives no rows.
    """
    found = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL"), "distinct")
    groups = connected_components(near_links(distinct, max_distance))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Columns stay as they are. Rows that repeat a doc_id count once; rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    spare = groups.filter("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(saved(spare, "spare"), "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    # Only rows that share an id need to meet.
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]))
