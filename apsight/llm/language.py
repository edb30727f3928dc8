"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.llm.text import chunks, saved, whole_text

# Labelled documents to learn from, per language at most about this many.
TRAIN_PER_LANGUAGE = 4000
SLOT_BITS = 15
ORDERS = 3
SLOTS = ORDERS << SLOT_BITS
# N-grams weighed at a time.
BLOCK = 1 << 19
TEXT_BYTES = 2 << 20
# Below this score the nearest codeword hardly beats the next one.
AMBIGUOUS = 0.02
UNKNOWN = "und"
_MIX = np.uint32(0x9E3779B1)
RESULT = "doc_id long, lang_pred string, score double, ambiguous boolean"


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to 7 languages get the exhaustive code: every way to split them in two is one bit,
    so any two codewords differ in over half of the bits. More get the rows of a Hadamard
    matrix, of which any two differ in exactly half.
    """
    if n <= 7:
        splits = np.arange(max(1, (1 << max(n - 1, 0)) - 1))
        bits = [np.ones(len(splits), int), *((splits >> i & 1) for i in range(n - 1))]
        return 2 * np.array(bits[:n]).reshape(n, len(splits)) - 1
    matrix = np.ones((1, 1), int)
    while len(matrix) < n + 1:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    # The first column is the same for all.
    return matrix[:n, 1:]


def ngram_slots(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed slots of all byte n-grams, order by order, and where each text begins.

    Texts are read in lower case with each run of other characters than letters as one
    space, and a space around them.
    """
    data = [_letters(t) for t in texts]
    raw = np.frombuffer(b"".join(data) + b" " * ORDERS, np.uint8).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(d) for d in data])[:-1])).astype(np.int64)
    n = len(raw) - ORDERS
    key = np.zeros(n, np.uint32)
    for order in range(ORDERS):
        key = (key << np.uint32(8)) | raw[order : order + n]
        yield (key * _MIX >> np.uint32(32 - SLOT_BITS)) + np.uint32(order << SLOT_BITS), starts


_OTHERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    return f" {_OTHERS.sub(' ', text.lower())} ".encode()


@dataclass
class LanguageModel:
    """Weights of the binary classifiers: one row per n-gram slot, one column per code bit."""

    languages: list[str]
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's nearest codeword and its score, 0 (a tie) to 1."""
        margins = np.zeros((len(texts), self.weights.shape[1]))
        for slots, starts in ngram_slots(texts):
            for low in range(0, len(slots), BLOCK):
                first, after = np.searchsorted(starts, (low, low + BLOCK - 1), "right")
                begin = np.concatenate(([0], starts[first:after] - low))
                found = self.weights[slots[low : low + BLOCK]]
                margins[first - 1 : after] += np.add.reduceat(found, begin, axis=0)
            lengths = np.diff(np.append(starts, len(slots)))
        margins /= lengths[:, None]
        code = codewords(len(self.languages))
        # Logistic loss of each bit under each codeword, weighted by how far the bit can be trusted.
        loss = np.logaddexp(0, -margins[:, None, :] * code[None]) @ self.trust
        order = np.argsort(loss, axis=1, kind="stable")
        best = np.take_along_axis(loss, order[:, :1], 1)[:, 0]
        if len(self.languages) == 1:
            return order[:, 0], np.ones(len(texts))
        second = np.take_along_axis(loss, order[:, 1:2], 1)[:, 0]
        return order[:, 0], np.clip((second - best) / np.maximum(second, 1e-12), 0, 1)


def train_language_model(labelled: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel | None:
    """Learn the code bits' classifiers from documents with ``text`` and ``lang``.

    About ``per_language`` documents of each language are used, chosen by a hash of their
    id; a smaller language is used whole. Workers count n-grams; the driver gets one count
    per language and slot. Each bit's classifier weighs a slot by the log ratio of its
    frequency in the languages on either side. None if no row has a label.
    """
    labelled = labelled.select("doc_id", "lang", whole_text().alias("text")).filter("lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in chunks(batches, TEXT_BYTES):
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for lang in set(langs):
                own = [t for t, x in zip(texts, langs) if x == lang]
                found = sum(np.bincount(slots, minlength=SLOTS) for slots, _ in ngram_slots(own))
                total[lang] = total.get(lang, 0) + found
        for lang, counts in total.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])

    counted = labelled.filter(chosen).mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), SLOTS), 0.5)
    counts[np.searchsorted(languages, counted["lang"].to_numpy(str)), counted["slot"].to_numpy(int)] += counted["n"].to_numpy()
    # Every language and every order counts the same, however many documents it has.
    counts = counts.reshape(len(languages), ORDERS, -1)
    frequency = (counts / counts.sum(axis=2, keepdims=True)).reshape(len(languages), -1)
    code = codewords(len(languages))
    weights, trust = np.zeros((SLOTS, code.shape[1]), np.float32), np.ones(code.shape[1])
    for bit, side in enumerate(code.T):
        if len(set(side)) == 2:
            weights[:, bit] = np.log(frequency[side > 0].mean(axis=0)) - np.log(frequency[side < 0].mean(axis=0))
            # A bit is trusted as far as it tells apart the languages nearest to its border.
            trust[bit] = max(1e-3, np.min(frequency @ weights[:, bit] * side))
    return LanguageModel(languages, weights, trust / trust.sum())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (how clearly the nearest codeword beats the
    next, 0 to 1) and ``ambiguous``. Null texts and texts without a letter are ``und`` with
    score 0 and not ambiguous, and so is everything where no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, TEXT_BYTES):
            known = np.array(batch["letters"].to_pylist(), bool) & (model is not None)
            names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if known.any():
                found, scores[known] = model.predict([t for t, k in zip(batch["text"].to_pylist(), known) if k])
                names[known] = np.array(model.languages, object)[found]
            columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(known & (scores < AMBIGUOUS))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    read = docs.select("doc_id", whole_text().alias("text"), whole_text().rlike(r"\p{L}").alias("letters"))
    return read.mapInArrow(run, RESULT)


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Drop texts without a letter, and documents between two languages; columns stay as they are.

    Rows without a doc_id are dropped for want of letters only.
    """
    lettered = docs.filter(whole_text().rlike(r"\p{L}"))
    unclear = identify_languages(lettered, model).filter("ambiguous").select("doc_id").distinct()
    # Few ids, written first so that Spark knows it and need not shuffle the texts.
    return lettered.join(saved(unclear, "unclear"), "doc_id", "left_anti").select(docs.columns)
