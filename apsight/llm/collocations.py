"""Phrases whose words stand together more often than their parts would suggest.

Phrases of up to four words are mined level by level. Every place of every text has a state:
the frequent phrase that starts there, if any. A phrase can only be frequent if the phrases
without its last and without its first word are, so texts are searched for places where two
frequent phrases overlap, and what is seen there often enough becomes a step of a trie. The
tries are broadcast, in parts of bounded size; numpy moves the states of all places one level
down at once and counts the states that are reached. Sums of these counts over all texts are
the phrases' frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apsight.llm.double_array import DoubleArray
from apsight.llm.text import chunks, discard, saved, whole_text, written
from apsight.operators.encoding import global_row_number

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one has this percentage of its occurrences.
COVERED_PERCENT = 80
PER_LANGUAGE = 2000
# Words, or steps of a trie, that are broadcast at a time.
BROADCAST_STEPS = 4_000_000
# Text bytes that are split into words at a time.
SPLIT_BYTES = 2 << 20
# Words of the corpus for each bucket in which counts of phrases are summed.
BUCKET_WORDS = 2_000_000
# Different phrases that a task counts before it passes the counts on.
HELD_COUNTS = 2_000_000
# Parts in which a language's phrases are ranked before the best of all parts are.
RANKING_PARTS = 64

_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1  # between words
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2  # between pieces, which phrases don't cross
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words of some texts, each with the number of its text and of its piece."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
    text = np.searchsorted(offsets, starts, side="right") - 1
    return words, text, np.searchsorted(np.flatnonzero(kind == 2), starts) + text


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), whole_text().alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each ``word`` of each ``lang`` occurs; a null word stands for all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, SPLIT_BYTES):
            words, text, _ = split_words(batch.column(1))
            found, langs = words.dictionary_encode(), batch.column(0).dictionary_encode()
            width = len(found.dictionary)
            lang = langs.indices.to_numpy()[text].astype(np.int64)
            pairs, n = np.unique(lang * width + found.indices.to_numpy(), return_counts=True)
            totals = np.bincount(lang, minlength=len(langs.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([langs.dictionary.take(pa.array(pairs // max(width, 1))), langs.dictionary]),
                    pa.concat_arrays([found.dictionary.take(pa.array(pairs % max(width, 1))), pa.nulls(len(totals), pa.string())]),
                    pa.array(np.concatenate((n, totals))),
                ],
                ["lang", "word", "n"],
            )

    return _texts(docs).mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _parts(rows: DataFrame, size: int) -> Iterator[tuple[pa.Table, bool]]:
    """Numbered rows in order, in tables of ``size`` at most, and whether more follow."""
    n = rows.count()
    for first in range(1, n + 1, size):
        yield rows.filter(F.col("number").between(first, first + size - 1)).orderBy("number").toArrow(), first + size <= n


def _place_words(docs: DataFrame, words: DataFrame, size: int) -> tuple[DataFrame, str | None]:
    """Every text as ``symbols``: its words' numbers, with 0 for other words and between pieces.

    Returns the table and its folder, or no folder if there is no word and so no row.
    """
    rows, folder = _texts(docs).withColumn("symbols", F.lit(None).cast("binary")), None
    for part, more in _parts(words.select("number", "lang", "word"), size):
        known = {}
        for lang in part["lang"].unique().to_pylist():
            own = part.filter(pc.equal(part["lang"], lang))
            known[lang] = own["word"].combine_chunks(), np.append(own["number"].to_numpy(), 0)
        vocabulary = docs.sparkSession.sparkContext.broadcast(known)

        def run(batches: Iterator[pa.RecordBatch], vocabulary=vocabulary, more=more) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, SPLIT_BYTES):
                words, text, piece = split_words(batch.column(1))
                found, langs = words.dictionary_encode(), batch.column(0).dictionary_encode()
                lang, symbols = langs.indices.to_numpy()[text], np.zeros(len(words), np.int32)
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    if name in vocabulary.value:
                        listed, numbers = vocabulary.value[name]
                        at = pc.fill_null(pc.index_in(found.dictionary, listed), -1).to_numpy()
                        own = lang == i
                        symbols[own] = numbers[at][found.indices.to_numpy()[own]]
                gaps = np.flatnonzero((np.diff(piece) > 0) & (np.diff(text) == 0)) + 1
                ends = np.searchsorted(text, np.arange(1, batch.num_rows + 1))
                ends = ends + np.searchsorted(gaps, ends)
                placed = np.split(np.insert(symbols, gaps, 0), ends[:-1])
                before = batch.column(2).to_pylist()
                filled = [p if b is None else p + np.frombuffer(b, np.int32) for p, b in zip(placed, before)]
                texts = batch.column(1) if more else pa.nulls(batch.num_rows, pa.string())
                numbers = pa.array([f.astype(np.int32).tobytes() for f in filled], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), texts, numbers], ["lang", "text", "symbols"])

        before = folder
        rows, folder = written(rows.mapInArrow(run, "lang string, text string, symbols binary"), "placed-words")
        if before:
            discard(docs.sparkSession, before)
    return rows.select("symbols").filter("symbols is not null"), folder


def _joined(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The texts' columns of numbers, one text after the other with room between them."""
    gap = bytes(4 * MAX_WORDS)
    return [np.frombuffer(gap.join([*column.to_pylist(), b""]), np.int32) for column in batch.columns]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    edge = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])[: len(joined)])
    return joined[edge], np.add.reduceat(np.concatenate(counts)[order], edge) if len(edge) else np.zeros(0, np.int64)


def _planes(numbers: np.ndarray) -> bytes:
    """All numbers' first bytes, then all second ones and so on, which a shuffle compresses well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    """The numbers that :func:`_planes` was given."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _bucketed(keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of keys; ``keys`` are in order and stay so."""
    bucket = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)).tolist()
    cuts = [order[a:b] for a, b in zip(edges, edges[1:])]
    columns = [pa.array([_planes(x[cut]) for cut in cuts], pa.binary()) for x in (keys, counts)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order[edges[:-1]]] if cuts else [], pa.int64()), *columns], ["bucket", "keys", "counts"])


def _tally(placed: DataFrame, length: int, min_count: int, buckets: int) -> DataFrame:
    """States reached ``min_count`` times (``symbol`` 0), and symbols that follow one as often.

    ``placed`` has the texts' ``symbols``, and in ``states`` the frequent phrase of ``length``
    words at each place. A phrase can go on where another one starts at its second word. Most
    pairs of a state and a symbol are rare, so tasks send their counts packed, by buckets of pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in chunks(batches):
            symbols, states = _joined(batch)
            at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            for seen in (states[states > 0].astype(np.int64) << 32, states[at].astype(np.int64) << 32 | symbols[at + length]):
                pairs, n = np.unique(seen, return_counts=True)
                keys.append(pairs)
                counts.append(n)
                held += len(pairs)
            if held > HELD_COUNTS:
                pairs, n = _summed(keys, counts)
                keys, counts, held = [pairs], [n], len(pairs)
                if 2 * held > HELD_COUNTS:
                    yield _bucketed(pairs, n, buckets)
                    keys, counts, held = [], [], 0
        if held:
            yield _bucketed(*_summed(keys, counts), buckets)

    def frequent(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = _summed(keys, counts)
        pairs, n = pairs[n >= min_count], n[n >= min_count]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs >> 32, pairs & 0xFFFFFFFF, n)], ["state", "symbol", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, current = [], [], None
        for batch in batches:
            for bucket, packed, n in zip(*batch.columns):
                if keys and bucket.as_py() != current:
                    yield frequent(keys, counts)
                    keys, counts = [], []
                current = bucket.as_py()
                keys.append(_numbers(packed.as_py()))
                counts.append(_numbers(n.as_py()))
        if keys:
            yield frequent(keys, counts)

    packed = placed.select("symbols", "states").mapInArrow(count, "bucket long, keys binary, counts binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add, "state long, symbol long, n long")


def _advance(placed: DataFrame, steps: DataFrame, length: int, size: int) -> tuple[DataFrame, str | None]:
    """Move the states of all places on by the symbol ``length`` words ahead.

    Returns the table and its folder, or no folder if there is no step and so no row.
    """
    spark = placed.sparkSession
    rows, folder = placed.withColumn("next", F.lit(None).cast("binary")), None
    for part, more in _parts(steps, size):
        parents, symbols = part["state"].to_numpy(), part["symbol"].to_numpy()
        trie = spark.sparkContext.broadcast(DoubleArray(parents, symbols, int(part["number"][0].as_py())))

        def run(batches: Iterator[pa.RecordBatch], trie=trie, more=more) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                ahead, states = _joined(batch.select([0, 1]))
                found = np.zeros(len(states), np.int32)
                at = np.flatnonzero(states[:-length] > 0)
                found[at] = trie.value.step(states[at], ahead[at + length])
                sizes = np.array([len(b) // 4 for b in batch.column(0).to_pylist()])
                starts = np.cumsum(sizes + MAX_WORDS) - sizes - MAX_WORDS
                own = [found[s : s + n] for s, n in zip(starts, sizes)]
                before = batch.column(2).to_pylist()
                filled = [o if b is None else o + np.frombuffer(b, np.int32) for o, b in zip(own, before)]
                states = batch.column(1) if more else pa.nulls(batch.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), states, pa.array([f.tobytes() for f in filled], pa.binary())], ["symbols", "states", "next"])

        before = folder
        rows, folder = written(rows.mapInArrow(run, "symbols binary, states binary, next binary"), "phrase-states")
        if before:
            discard(spark, before)
    return rows.filter("next is not null").select("symbols", F.col("next").alias("states")), folder


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, broadcast: int = BROADCAST_STEPS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``min_count`` times in a language, and its words.

    The first table has ``lang``, ``phrase``, ``size`` (words) and ``n``, the second ``lang``
    and ``n``, all its word occurrences.
    """
    counts = saved(count_words(docs).filter((F.col("n") >= min_count) | F.col("word").isNull()), "word-counts")
    numbered = lambda rows, order: global_row_number(rows, order).withColumn("number", F.col("row_number") + 1).drop("row_number")
    words = numbered(counts.filter("word is not null"), ["lang", "word"])
    placed, folder = _place_words(docs, words, broadcast)
    placed = placed.withColumn("states", F.col("symbols"))
    occurrences = counts.filter("word is null").agg(F.sum("n")).first()[0] or 0
    buckets = 1 + occurrences // BUCKET_WORDS
    level = words.select("number", "lang", F.col("word").alias("phrase"))
    phrases = [words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")]
    seen = saved(_tally(placed, 1, min_count, buckets), "phrase-counts")
    for length in range(1, MAX_WORDS):
        steps = numbered(seen.filter("symbol > 0").select("state", "symbol"), ["state", "symbol"])
        before = folder
        placed, folder = _advance(placed, steps, length, broadcast)
        if before and folder:
            discard(docs.sparkSession, before)
        follower = words.select(F.col("number").alias("symbol"), "word")
        level = steps.join(level.withColumnRenamed("number", "state"), "state").join(follower, "symbol")
        level = level.select("number", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"))
        seen = saved(_tally(placed, length + 1, min_count, buckets), "phrase-counts")
        reached = seen.filter("symbol = 0").select(F.col("state").alias("number"), "n")
        phrases.append(level.join(reached, "number").select("lang", "phrase", F.lit(length + 1).alias("size"), "n"))
    found = phrases[0]
    for more in phrases[1:]:
        found = found.unionByName(more)
    return saved(found, "phrases"), counts.filter("word is null").select("lang", "n")


def collocations(docs: DataFrame, per_language: int = PER_LANGUAGE, min_count: int = MIN_COUNT, broadcast: int = BROADCAST_STEPS) -> DataFrame:
    """Each language's phrases of two to four words that hold together most.

    A phrase of ``a`` occurrences is cut in two where the parts, with ``l`` and ``r``
    occurrences, explain it best; its ``score`` is 2,000,000 * a / (l + r), rounded down. A
    phrase inside a longer one with nearly as many occurrences is left out. ``n`` is the number
    of words in the language; documents without one count as ``und``. Null and empty texts have
    no words, and repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, min_count, broadcast)
    counts = phrases.select("lang", "phrase", "n")
    candidates = phrases.filter("size > 1").withColumnRenamed("n", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # The product may pass 64 bits.
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    words = F.split("phrase", " ")
    inner = [
        F.when(F.col("size") > size, F.when(F.col("size") >= start + size - 1, F.array_join(F.slice(words, start, size), " ")))
        for size in range(2, MAX_WORDS)
        for start in range(1, MAX_WORDS - size + 2)
    ]
    longer = candidates.filter("size > 2").select("lang", "a", F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
    rows = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    for keys in (["lang", part], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= per_language)
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
