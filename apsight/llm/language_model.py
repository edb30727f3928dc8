"""Score documents by a hierarchical Pitman-Yor language model of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apsight.llm.restaurants import CONCENTRATION, SpellingModel, seat, spelled
from apsight.llm.text import chunks, saved, whole_text, words

# Words of context in the longest n-grams.
CONTEXT = 2
# Gibbs sweeps over all restaurants, and the independent samples that each sweep draws anew.
SWEEPS, SAMPLES = 3, 3
PACKED = (
    "chunk long, doc_ids array<long>, lengths array<int>, training array<boolean>, used binary, "
    "words array<binary>, keys array<long>, trained array<long>"
)


def _pack(docs: DataFrame, training: Column) -> DataFrame:
    """Documents as word numbers, in chunks of a few megabytes with a dictionary each.

    The end of a text is a token too: the word without characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 20
        for number, batch in enumerate(chunks(batches)):
            known: dict[bytes, int] = {}
            used = [np.array([known.setdefault(w, len(known)) for w in (*words(t), b"")], "<u4") for t in batch["text"].to_pylist()]
            lengths, ids = [len(u) for u in used], np.concatenate(used)
            train = np.array(batch["training"].to_pylist(), bool)
            trained = np.bincount(ids[np.repeat(train, lengths)], minlength=len(known)).astype(np.int64)
            keys = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in known), "<i8")
            columns = [base + number], [batch["doc_ids"].to_pylist()], [lengths], [train], [ids.tobytes()], [list(known)], [keys], [trained]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary()]
            kinds += [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["chunk", "doc_ids", "lengths", "training", "used", "words", "keys", "trained"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").alias("doc_ids"), whole_text().alias("text"), training.alias("training")).mapInArrow(run, PACKED)


def _keys(context: int) -> list[str]:
    """Columns of an n-gram: the word ``w0``, then those before it, nearest first."""
    return [f"w{back}" for back in range(context + 1)]


def _each(*names: str) -> list[str]:
    return [f"{name}{s}" for name in names for s in range(SAMPLES)]


def _tokens(packed: DataFrame) -> DataFrame:
    """One row per token with the words before it; 0 stands for those before a text's start."""
    names = ["row", "doc_id", "training", *_keys(CONTEXT)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for i in range(batch.num_rows):
                lengths = batch["lengths"][i].values.to_numpy()
                word = batch["keys"][i].values.to_numpy()[np.frombuffer(batch["used"][i].as_py(), "<u4")]
                document = np.repeat(np.arange(len(lengths)), lengths)
                place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                grams = [np.where(place >= back, np.roll(word, back), 0) for back in range(CONTEXT + 1)]
                row = (batch["chunk"][i].as_py() << 20) + document
                columns = [pa.array(row), *(batch[c][i].values.take(pa.array(document)) for c in ("doc_ids", "training")), *map(pa.array, grams)]
                whole = pa.RecordBatch.from_arrays(columns, names)
                yield from (whole.slice(at, 1 << 16) for at in range(0, len(word), 1 << 16))

    kinds = ["long", "long", "boolean", *["long"] * (CONTEXT + 1)]
    columns = packed.select("chunk", "doc_ids", "lengths", "training", "used", "keys")
    return columns.mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def _spelling(lexicon: DataFrame) -> SpellingModel:
    """Fit the spelling tree; each table of the restaurant of all words is one customer there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, starts = spelled(batch["word"].to_pylist())
            tables = np.repeat(batch["tables"].to_numpy(), np.diff(np.append(starts, len(keys))))
            found, place = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(place, tables).round().astype(np.int64))], ["key", "n"])

    trained = lexicon.filter("tables > 0").select("word", "tables")
    counts = trained.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    return SpellingModel(counts["key"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def _spell(lexicon: DataFrame) -> DataFrame:
    """Each word's ``w0``, ``seen`` and ``spelling``, the logarithm of its letters' probability."""
    known = lexicon.filter("tables > 0").limit(1).count()
    model = lexicon.sparkSession.sparkContext.broadcast(_spelling(lexicon) if known else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = batch["word"].to_pylist()
            if model.value is None:
                spelling = -np.log(256) * np.array([len(w) + 1 for w in found])
            else:
                samples = model.value.words(found)
                spelling = np.logaddexp.reduce(samples, axis=1) - np.log(samples.shape[1])
            yield pa.RecordBatch.from_arrays([batch["w0"], batch["seen"], pa.array(spelling)], ["w0", "seen", "spelling"])

    return saved(lexicon.select("word", "w0", "seen").mapInArrow(run, "w0 long, seen long, spelling double"), "spelled")


def _discount(level: DataFrame) -> float:
    """The usual estimate from the numbers of dishes ordered once and twice."""
    once, twice = level.agg(*[F.sum((F.col("guests") == n).cast("long")) for n in (1, 2)]).first()
    return float(np.clip((once or 0) / max(1, (once or 0) + 2 * (twice or 0)), 0.05, 0.95))


def _meet(rows: DataFrame, other: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    return rows.join(other, on, how) if on else rows.crossJoin(other)


def _serve(rows: DataFrame, above: DataFrame, context: int, d: float) -> DataFrame:
    """Add each dish's probability ``p`` and weight of a new table ``fresh``, for all samples.

    ``rows`` has customers ``n`` and tables ``t`` of every dish, and ``others``: dishes of the
    restaurant that are not among the rows and have one customer each. ``above`` has the
    parents' probabilities ``a``.
    """
    where = _keys(context)[1:]
    sums = [F.sum(c).alias(f"all_{c}") for c in _each("n", "t")]
    rooms = rows.groupBy(*where).agg(*sums, F.max("others").alias("more"))
    met = _meet(rows, rooms, where).join(above, _keys(max(context - 1, 0)))
    out = []
    for s in range(SAMPLES):
        guests, weight = (F.col(f"all_{c}{s}") + F.col("more") for c in "nt")
        weight, parent = CONCENTRATION + d * weight, F.col(f"a{s}")
        own = F.col(f"n{s}") - d * F.col(f"t{s}") + weight * parent
        out += [(own / (CONCENTRATION + guests)).alias(f"p{s}"), (weight * parent).alias(f"fresh{s}")]
    return met.select("*", *out)


def _parents(served: DataFrame, context: int, *more: str) -> DataFrame:
    return served.select(*_keys(context), *[F.col(f"p{s}").alias(f"a{s}") for s in range(SAMPLES)], *more)


def _seat(rows: DataFrame, d: float, sweep: int) -> DataFrame:
    """Seat all customers ``n`` anew, which gives the tables ``t``."""
    kept = [c for c in rows.columns if not c.startswith("fresh")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng((sweep, TaskContext.get().partitionId()))
        for batch in batches:
            tables = [pa.array(seat(batch[f"n{s}"].to_numpy(), batch[f"fresh{s}"].to_numpy(), d, draw)) for s in range(SAMPLES)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *tables], [*kept, *_each("t")])

    schema = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} double" for c in _each("t")]
    return rows.mapInArrow(run, ", ".join(schema))


def _sample(levels: list[DataFrame], discounts: list[float], base: DataFrame) -> list[DataFrame]:
    """Seatings of all n-grams seen twice or more, for every level of context.

    N-grams seen once have one table wherever they sit, so only their number counts here.
    A sweep seats the longest contexts first; their tables are customers of the restaurant
    of the context without its farthest word. Then probabilities are passed back down.
    """
    state = []
    for context, level in enumerate(levels):
        where = _keys(context)[1:]
        single = level.filter("seen = 1").groupBy(*where).agg(F.count(F.lit(1)).alias("others"))
        often = _meet(level.filter("seen > 1"), single, where, "left").fillna(0, ["others"])
        first = [F.col("guests").cast("double").alias(c) for c in _each("n")] + [F.lit(1.0).alias(c) for c in _each("t")]
        state.append(saved(often.select(*_keys(context), "guests", "single", "others", *first), "seated"))
    for sweep in range(SWEEPS):
        above = base
        for context, d in enumerate(discounts):
            served = saved(_serve(state[context], above, context, d).select(*state[context].columns, *_each("p", "fresh")), "served")
            state[context], above = served.drop(*_each("p", "t")), _parents(served, context)
        for context in range(CONTEXT, -1, -1):
            rows = state[context]
            if context < CONTEXT:
                sent = state[context + 1].groupBy(*_keys(context)).agg(*[F.sum(f"t{s}").alias(f"sent{s}") for s in range(SAMPLES)])
                rows = rows.drop(*_each("n")).join(sent, _keys(context), "left")
                guests = {f"n{s}": F.col("single") + F.coalesce(f"sent{s}", F.lit(0.0)) for s in range(SAMPLES)}
                rows = rows.withColumns(guests).drop(*_each("sent"))
            state[context] = saved(_seat(rows, discounts[context], sweep), "seated")
    return state


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all whole texts, learned from the rows where ``training`` holds.

    Every context of up to ``CONTEXT`` words has a restaurant, whose parent is that of the
    context without its farthest word. The last parent serves all words; words it does not
    know, and its new tables, come from a tree of restaurants for the next character given
    those before it, so every text has a probability. Seatings are sampled by Gibbs sweeps,
    and a word's probability is the mean over ``SAMPLES`` independent samples.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``,
    ``base_score`` (an add-0.1 unigram model), ``spelled_score`` and ``train_tokens``;
    perplexity is ``pow(10, -score / n_tokens)``. ``score`` and ``base_score`` share their
    outcomes: each known word, and any unknown word as one. ``spelled_score`` also tells
    unknown words apart, by their letters, and so is lower.

    A null or empty text is one token, its end. Without training rows every token is
    unknown, and ``score`` is 0. An empty table gives no rows.
    """
    packed = saved(_pack(docs, training), "packed")
    used = packed.select(F.explode(F.arrays_zip("words", "keys", "trained")).alias("w"))
    lexicon = used.groupBy(F.col("w.words").alias("word"), F.col("w.keys").alias("w0")).agg(F.sum("w.trained").alias("seen"))
    lexicon = saved(lexicon, "lexicon")
    total, distinct = lexicon.agg(F.sum("seen"), F.sum(F.sign("seen"))).first()
    total, distinct = total or 0, int(distinct or 0)

    tokens = _tokens(packed)
    seen = tokens.groupBy(*_keys(CONTEXT)).agg(F.sum(F.col("training").cast("long")).alias("seen"))
    levels = [saved(seen.select("*", F.col("seen").alias("guests"), F.lit(0).cast("long").alias("single")), "grams")]
    for context in range(CONTEXT - 1, -1, -1):
        count = lambda test: F.sum(F.expr(test).cast("long"))
        sums = F.sum("seen").alias("seen"), count("seen > 0").alias("guests"), count("seen = 1").alias("single")
        levels.insert(0, saved(levels[0].groupBy(*_keys(context)).agg(*sums), "grams"))
    discounts = [_discount(level) for level in levels]

    alike = lambda value: [value.alias(f"a{s}") for s in range(SAMPLES)]
    spelling = _spell(lexicon.withColumn("tables", F.least("seen", F.lit(1)).cast("double")))
    state = _sample(levels, discounts, spelling.select("w0", *alike(F.exp("spelling"))))
    tables = state[0].select("w0", (sum(F.col(c) for c in _each("t")) / SAMPLES).alias("tables"))
    spelling = _spell(lexicon.join(tables, "w0", "left").withColumn("tables", F.coalesce(F.round("tables"), F.least("seen", F.lit(1)).cast("double"))))

    # Of all words that the spelling tree can make, this share is known.
    share = spelling.filter("seen > 0").agg(F.sum(F.exp("spelling"))).first()[0] or 0.0
    unknown, known = max(1 - share, 1e-12), F.col("seen") > 0
    letters = F.when(known, 0.0).otherwise(F.col("spelling") / float(np.log(10)) - float(np.log10(unknown)))
    base = F.log10((F.col("seen") + 0.1) / (total + 0.1 * (distinct + 1)))
    word = [known.cast("long").alias("known"), base.alias("base"), letters.alias("letters")]
    above = spelling.select("w0", *alike(F.when(known, F.exp("spelling")).otherwise(unknown)), *word)
    for context, d in enumerate(discounts):
        rare = levels[context].filter("seen < 2").select(*_keys(context), *[F.col("seen").cast("double").alias(c) for c in _each("n", "t")])
        rows = rare.unionByName(state[context].select(*rare.columns)).withColumn("others", F.lit(0))
        served = _serve(rows, above, context, d)
        above = _parents(served, context, "known", "base", "letters")
        if context < CONTEXT:
            above = saved(above, "probabilities")
    chance = F.log10(sum(F.col(c) for c in _each("a")) / SAMPLES)
    answers = saved(above.select(*_keys(CONTEXT), "known", "base", "letters", chance.alias("chance")), "answers")
    scored = tokens.drop("training").join(answers, _keys(CONTEXT)).groupBy("row", "doc_id")
    scored = scored.agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.sum("base").alias("base_score"),
        F.sum("chance").alias("score"),
        F.sum(F.col("chance") + F.col("letters")).alias("spelled_score"),
    )
    return scored.drop("row").withColumn("train_tokens", F.lit(total).cast("long"))
