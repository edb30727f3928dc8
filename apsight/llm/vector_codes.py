"""Short codes for vectors: each quarter is replaced by the number of a similar codebook entry.

The codebooks come from a few rounds of k-means on whole numbers. Most parts keep their entry
from one round to the next, and bounds on distances tell which (Drake and Hamerly's adaptive
bounds). Each part keeps a list of its closest entries with a lower bound on the distance to
each, and one outer bound for all entries not on the list. When entries move, the bounds give
way by as much. Only where a bound doesn't exceed the distance to the part's own entry are
distances computed again, in whole numbers: to the listed entries, or to all if the outer bound
is too low. Later rounds keep lists only as long as most parts needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.llm.text import discard, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Larger components would overflow sums of squares in 64 bits.
MAX_COMPONENT = 2.0**17
# Listed entries per part: at first, and at least.
LISTED = 16
MIN_LISTED = 2
# Share of vectors whose parts the next round's lists are long enough for.
COVERED = 0.95
# Bounds are stored as 32-bit floats; this keeps them below, and moves above, their exact values.
SLACK = 1e-6
# Beyond this size sums of products are no longer exact in 64-bit floats.
MAX_EXACT = 2**22


def whole_numbers(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a usable vector, as ``vec_id``, ``label`` and whole-number ``vector``."""
    fits = lambda x: F.abs(x) <= MAX_COMPONENT
    kept = vectors.filter((F.size(column) > 0) & (F.size(column) % PARTS == 0) & F.forall(column, fits))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return kept.select("vec_id", "label", scaled.alias("vector"))


def distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two whole-number tables."""
    if max(np.abs(x).max(initial=0), np.abs(book).max(initial=0)) <= MAX_EXACT:
        a, b = x.astype(float), book.astype(float)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - entry) ** 2).sum(1) for entry in book], axis=1)


class PartBounds:
    """What is known of one part position in a batch: listed entries, their bounds and the outer bound."""

    def __init__(self, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
        self.near, self.low, self.outer = near, low, outer

    @classmethod
    def unknown(cls, rows: int, listed: int) -> PartBounds:
        """Bounds that call for all distances."""
        return cls(np.zeros((rows, listed), np.uint8), np.zeros((rows, listed)), np.full(rows, -1.0))

    def assign(self, x: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each row's nearest entry after the entries moved; the lower index wins ties.

        Afterwards the nearest entry is the first on each list. Returns the squared distances to
        it and how many listed entries had to be considered.
        """
        rows = np.arange(len(x))
        self.low = self.low - moved[self.near]
        self.outer = self.outer - moved.max()
        # In order, a bound also holds for all entries behind it.
        self.low = np.minimum.accumulate(np.column_stack((self.low, self.outer))[:, ::-1], axis=1)[:, :0:-1]
        best = ((x - book[self.near[:, 0]]) ** 2).sum(1)
        own = np.sqrt(best)
        needed = np.maximum(1, (self.low <= own[:, None]).sum(1))
        everything = self.outer <= own
        some = np.flatnonzero(~everything & (needed > 1))
        if len(some):
            near = np.sort(self.near[some], axis=1)
            exact = ((x[some, None] - book[near]) ** 2).sum(2)
            self._list(some, near, exact, exact.argsort(axis=1, kind="stable"))
        every = np.flatnonzero(everything)
        if len(every):
            exact, listed = distances(x[every], book), self.near.shape[1]
            # The first of the nearest entries must be on the list whatever else is as near.
            first, at = exact.argmin(1), np.arange(len(every))
            smallest = exact[at, first]
            exact[at, first] = -1
            order = exact.argpartition(min(listed, len(book) - 1), axis=1)[:, : listed + 1]
            order = np.take_along_axis(order, np.take_along_axis(exact, order, 1).argsort(axis=1, kind="stable"), 1)
            exact[at, first] = smallest
            self._list(every, np.broadcast_to(np.arange(len(book)), exact.shape), exact, order[:, :listed])
            beyond = exact[at, order[:, listed]] if order.shape[1] > listed else np.full(len(every), np.inf)
            self.outer[every] = np.sqrt(beyond)
            needed[every] = listed
        same = np.setdiff1d(rows, np.concatenate((some, every)), assume_unique=True)
        self.low[same, 0] = own[same]
        return ((x - book[self.near[:, 0]]) ** 2).sum(1), needed

    def _list(self, rows: np.ndarray, entries: np.ndarray, exact: np.ndarray, order: np.ndarray) -> None:
        """Put the entries in order on the lists of ``rows``, with their exact distances as bounds."""
        width = order.shape[1]
        self.near[rows, :width] = np.take_along_axis(entries, order, 1)
        self.low[rows, :width] = np.sqrt(np.take_along_axis(exact, order, 1))
        self.low[rows, width:] = np.inf

    def shortened(self, listed: int) -> PartBounds:
        """The same with at most ``listed`` entries on the lists; the outer bound covers the rest."""
        outer = np.minimum(self.outer, self.low[:, listed:].min(axis=1, initial=np.inf))
        return PartBounds(self.near[:, :listed], self.low[:, :listed], outer)


def _floats(column: pa.Array, rows: int) -> np.ndarray:
    """Lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray, listed: int) -> DataFrame:
    """Assign all parts anew and keep their bounds for the next round.

    ``near`` and ``low`` hold the lists of all part positions one after the other, ``outer``
    one bound for each; rows without them are compared with all entries.
    """
    known = "near" in state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _floats(batch.column(2), n).astype(np.int64).reshape(n, PARTS, -1)
            if known:
                near = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(n, PARTS, -1).copy()
                low, outer = _floats(batch.column(4), n).reshape(near.shape), _floats(batch.column(5), n)
            parts, error, needed = [], np.zeros(n, np.int64), np.zeros(n, np.int64)
            for p in range(PARTS):
                part = PartBounds(near[:, p], low[:, p].astype(float), outer[:, p].astype(float)) if known else PartBounds.unknown(n, listed)
                found, considered = part.assign(x[:, p], books[p], moved[p])
                error += found
                needed = np.maximum(needed, considered)
                parts.append(part.shortened(listed))
            below = lambda bounds: np.stack(bounds, axis=1).reshape(n, -1).astype(np.float32) * np.float32(1 - SLACK)
            lists = np.stack([p.near for p in parts], axis=1).reshape(n, -1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array([row.tobytes() for row in lists], pa.binary()),
                    pa.array(list(below([p.low for p in parts])), pa.list_(pa.float32())),
                    pa.array(list(below([p.outer for p in parts])), pa.list_(pa.float32())),
                    pa.array(error),
                    pa.array(needed),
                ],
                ["vec_id", "label", "vector", "near", "low", "outer", "error", "needed"],
            )

    kinds = {name: state.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    columns = ["vec_id", "label", "vector", *(["near", "low", "outer"] if known else [])]
    return state.select(columns).mapInArrow(
        run,
        f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>, near binary, low array<float>, "
        "outer array<float>, error long, needed long",
    )


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's parts averaged and rounded down; entries without parts stay as they are."""
    _, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((PARTS, entries), np.int64), np.zeros((PARTS, entries, width), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _floats(batch.column(0), n).astype(np.int64).reshape(n, PARTS, width)
            near = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, PARTS, -1)[:, :, 0]
            for p in range(PARTS):
                order = near[:, p].argsort(kind="stable")
                used, starts, n_used = np.unique(near[order, p], return_index=True, return_counts=True)
                counts[p, used] += n_used
                sums[p, used] += np.add.reduceat(x[order, p], starts, axis=0)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    partial = state.select("vector", "near").mapInArrow(run, "part long, entry long, n long, total array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]))
    means = books.copy()
    for part, entry, n, total in totals.collect():
        means[part, entry] = np.array(total) // n
    return means


def encode_vectors(vectors: DataFrame, column: str = "embedding", rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks by part, entry and position.

    The table has ``vec_id``, ``label``, ``code`` (one byte per part) and ``error``, the squared
    distance between the vector and what its code stands for. Components are scaled to whole
    numbers. Left out are null and empty vectors, those with a null, non-finite or huge
    component, and those of another length than the vector of lowest id. Codebooks start from
    the vectors of lowest id, so an input of few vectors has few entries; rows that share an id
    are taken in the order of their components. Equal vectors get equal codes.
    """
    spark = vectors.sparkSession
    whole = whole_numbers(vectors, column)
    width = whole.agg(F.min_by(F.size("vector"), "vec_id")).first()[0]
    whole = whole.filter(F.size("vector") == (width or 0))
    seeds = [row[0] for row in whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()]
    if not seeds:
        empty = whole.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, 0), np.int64)
    books = np.array(seeds, np.int64).reshape(len(seeds), PARTS, -1).transpose(1, 0, 2)
    moved, listed = np.zeros(books.shape[:2]), min(LISTED, len(seeds))
    state, folder = whole, None
    for _ in range(rounds):
        before = folder
        state, folder = written(_assigned(state, books, moved, listed), "vector-bounds")
        if before:
            discard(spark, before)
        means = _means(state, books)
        moved = np.sqrt(((means - books) ** 2).sum(2)) * (1 + SLACK)
        needed = state.agg(F.percentile_approx("needed", COVERED)).first()[0]
        books, listed = means, min(listed, max(MIN_LISTED, needed))
    final = _assigned(state, books, moved, listed)
    size = F.length("near") / PARTS
    first = [F.substring("near", (size * p + 1).cast("int"), F.lit(1)) for p in range(PARTS)]
    codes, _ = written(final.select("vec_id", "label", F.concat(*first).alias("code"), "error"), "vector-codes")
    if folder:
        discard(spark, folder)
    return codes, books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed error of all vectors with the same label; nulls go together."""
    totals = codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("__label"))).drop("__label")
