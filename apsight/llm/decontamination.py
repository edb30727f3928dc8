"""Find training documents that contain benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.llm.benchmark_index import BenchmarkIndex, held, terms
from apsight.llm.text import chunks, saved, whole_text

# Share of an item's own BM25 score from which a passage is a candidate. A passage with
# MIN_OVERLAP of an item's shingles has as large a share of its words.
THRESHOLD = 0.65
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# Passages have at least this many words; twice the longest item where that is more.
PASSAGE = 128
# Benchmark text that one index holds at most; a larger benchmark is searched in turns.
INDEX_CHARS = 16 << 20
RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _passages(words: list[str], index: BenchmarkIndex, size: int) -> Iterator[tuple[set[int], list[str]]]:
    """Overlapping passages whose terms can reach the threshold in some block of items."""
    known = index.vocabulary
    ids = np.array([known.get(w, 0) for w in words], np.int64)
    for at in range(0, max(1, len(ids) - size // 2), size // 2):
        query = np.unique(ids[at : at + size])
        if index.promising(query, THRESHOLD):
            yield set(query.tolist()), words[at : at + size]


def contaminated(index: BenchmarkIndex, text: str, size: int) -> dict[int, tuple[float, float, float]]:
    """Items found in one text: (best BM25 share, question overlap, answer overlap) by item."""
    found: dict[int, tuple[float, float, float]] = {}
    for query, passage in _passages(terms(text), index, size):
        for item, score in index.search(query, THRESHOLD):
            shares = held(*index.parts[item], passage, SHINGLE_WORDS, MIN_OVERLAP)
            if shares:
                found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in whole training texts: one row per document and item.

    Every overlapping passage of every document is a BM25 query against an index of the
    benchmark's items (``item_id``, ``text``). Candidates count if the passage has 80 % of
    the five-word shingles of the item, and of its question and its answer 80 % of the words
    in order or all but one. Passages are long enough to hold each item whole. The index is sent to all workers, so it is built for
    ``INDEX_CHARS`` of benchmark text at a time.

    Null and wordless texts match nothing, and neither do items without words; of repeated
    items each is reported; an empty benchmark or corpus gives no rows.
    """
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").orderBy("item_id", "text")
    read, result = docs.select("doc_id", whole_text().alias("text")), None

    def turn(group: list[tuple[int, str]]) -> DataFrame:
        index = BenchmarkIndex(group)
        size = max(PASSAGE, 2 * max(index.lengths))
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in chunks(batches):
                rows = [
                    (doc_id, index.ids[item], *values)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for item, values in contaminated(index, text, size).items()
                ]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                    names = [field.split()[0] for field in RESULT.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        return read.mapInArrow(run, RESULT)

    group, chars = [], 0
    for row in items.toLocalIterator():
        if not terms(row["text"]):
            continue
        group.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if chars >= INDEX_CHARS:
            result = turn(group) if result is None else result.union(turn(group))
            group, chars = [], 0
    if group:
        result = turn(group) if result is None else result.union(turn(group))
    return docs.sparkSession.createDataFrame([], RESULT) if result is None else result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item; columns stay as they are."""
    found = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(saved(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)
