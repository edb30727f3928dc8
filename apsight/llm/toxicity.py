"""Toxicity of whole documents: a recurrent network reads every overlapping window of words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.llm.gru import AttentiveGRU
from apsight.llm.text import chunks, whole_text

WINDOW, STRIDE = 48, 32
# The network learns from about this many documents of either label, each of at most
# TRAIN_CHARS characters; longer ones are only scored.
TRAIN_PER_LABEL = 3000
TRAIN_CHARS = 20_000
THRESHOLD = 0.3
SLOT_BITS = 18
GRAMS = (4, 6, 8)
# Documents that a word must be seen in before its own evidence outweighs the average.
PRIOR = 5.0
INPUTS = 3
WINDOWS_AT_ONCE = 2048
_WORDS = re.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_slots(words: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashed slots of whole words and, for each gram length, of the bytes from each position.

    A position whose gram would leave its word has the slot -1. Words carry a space on
    either side, so grams tell beginnings and ends apart. Also returns each word's position.
    """
    data = [f" {w} ".encode() for w in words]
    whole = np.array([zlib.crc32(d) for d in data], np.int64) & ((1 << SLOT_BITS) - 1)
    raw = np.frombuffer(b"".join(data) + bytes(max(GRAMS)), np.uint8).astype(np.uint64)
    lengths = np.array([len(d) for d in data])
    ends = np.cumsum(lengths)
    n, room, key, grams = len(raw) - max(GRAMS), np.repeat(ends, lengths) - np.arange(ends[-1]), 0, []
    for size in range(1, max(GRAMS) + 1):
        key = (key << np.uint64(8) if size > 1 else np.zeros(n, np.uint64)) | raw[size - 1 : size - 1 + n]
        if size in GRAMS:
            slot = ((key + np.uint64(size)) * _MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            grams.append(np.where(room >= size, slot, -1))
    return whole, grams, ends - lengths


class Evidence:
    """How much more often words, and character n-grams, occur in toxic documents (log odds)."""

    def __init__(self):
        self.words, self.grams = np.zeros((2, 1 << SLOT_BITS)), np.zeros((2, 1 << SLOT_BITS))

    def add(self, words: list[str], toxic: int) -> None:
        if words:
            whole, grams, _ = word_slots(words)
            self.words[toxic, np.unique(whole)] += 1
            found = np.unique(np.concatenate(grams))
            self.grams[toxic, found[found >= 0]] += 1

    def odds(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = documents / documents.sum()
        tables = [np.log((c[1] + PRIOR * share[1]) / (c[0] + PRIOR * share[0])) - np.log(share[1] / share[0]) for c in (self.words, self.grams)]
        return tables[0].astype(np.float32), tables[1].astype(np.float32)


def word_vectors(words: list[str], odds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row per word: evidence of the word, and the highest and mean evidence of its characters."""
    if not words:
        return np.zeros((0, INPUTS), np.float32)
    whole, grams, starts = word_slots(words)
    highest, total, seen = np.full(len(words), -9, np.float32), np.zeros(len(words), np.float32), np.zeros(len(words), np.float32)
    for slots in grams:
        valid = slots >= 0
        value = np.where(valid, odds[1][slots], 0)
        highest = np.maximum(highest, np.maximum.reduceat(np.where(valid, value, np.float32(-9)), starts))
        total += np.add.reduceat(value, starts)
        seen += np.add.reduceat(valid.astype(np.float32), starts)
    return np.stack((odds[0][whole], np.where(seen > 0, highest, 0), total / np.maximum(seen, 1)), axis=1)


def windows(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, all overlapping windows as rows of word numbers (-1: none), and their text."""
    known: dict[str, int] = {}
    rows, owner = [], []
    for i, text in enumerate(texts):
        ids = [known.setdefault(w, len(known)) for w in _WORDS.findall(text.lower())]
        count = 1 + max(0, -(-(len(ids) - WINDOW) // STRIDE))
        padded = np.full((count - 1) * STRIDE + WINDOW, -1, np.int32)
        padded[: len(ids)] = ids
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner.append(np.full(count, i))
    return list(known), np.concatenate(rows), np.concatenate(owner)


@dataclass
class ToxicityModel:
    """Word evidence, the network that reads it, and the shift from its sample to all labels."""

    odds: tuple[np.ndarray, np.ndarray]
    network: AttentiveGRU
    shift: float

    def window_logits(self, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        table = np.vstack((vectors, np.zeros((1, INPUTS), np.float32)))
        found = [
            self.network.logits(table[part], (part >= 0).astype(np.float32))
            for part in (rows[at : at + WINDOWS_AT_ONCE] for at in range(0, len(rows), WINDOWS_AT_ONCE))
        ]
        return np.concatenate(found) + self.shift

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic: that of its most toxic window."""
        words, rows, owner = windows(texts)
        logits = self.window_logits(word_vectors(words, self.odds), rows)
        highest = np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(len(texts))))
        return 1 / (1 + np.exp(-highest.astype(np.float64)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = TRAIN_PER_LABEL, rounds: int = 4, epochs: int = 6) -> ToxicityModel | None:
    """Learn from the documents that ``labels`` calls ``toxic`` or not (1 or 0; others are left out).

    Only a bounded sample reaches the driver: about ``per_label`` documents of each label,
    chosen by a hash of their id before any text is moved. A toxic document need not be toxic throughout, so each
    round trains on the window of each document that scores highest so far. Evidence for
    a document's words comes from the other half of the sample, so that the network does
    not learn to trust words it has seen only there. None unless both labels occur.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    labelled = texts.filter(F.length("text") <= TRAIN_CHARS).select("doc_id").join(known, "doc_id")
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = F.when(F.col("toxic") == 1, min(1.0, per_label / sizes[1])).otherwise(min(1.0, per_label / sizes[0]))
    chosen = labelled.filter(order < share * (1 << 20)).distinct().collect()
    # About per_label ids of each label.
    picked = docs.sparkSession.createDataFrame(chosen, labelled.schema)
    found = texts.filter(F.length("text") <= TRAIN_CHARS).join(F.broadcast(picked), "doc_id").select("toxic", "text", order.alias("order"))
    sample = sorted(found.collect(), key=lambda r: (r["order"], r["text"]))
    target = np.array([r["toxic"] for r in sample])
    if len(set(target)) < 2:
        return None
    texts, half = [r["text"] for r in sample], np.arange(len(sample)) % 2
    evidence = [Evidence(), Evidence()]
    for text, toxic, side in zip(texts, target, half):
        evidence[side].add(list(set(_WORDS.findall(text.lower()))), toxic)
    documents = [1 + np.bincount(target[half == side], minlength=2) for side in (0, 1)]
    words, rows, owner = windows(texts)
    vectors = np.stack([word_vectors(words, evidence[1 - side].odds(documents[1 - side])) for side in (0, 1)])
    table = np.concatenate((vectors, np.zeros((2, 1, INPUTS), np.float32)), axis=1)
    model = ToxicityModel((), AttentiveGRU(INPUTS), 0.0)
    # At first the window with the strongest evidence stands for its document.
    side = half[owner]
    logits = np.concatenate([table[s, r].max(axis=(1, 2))[None] for s, r in ((0, rows), (1, rows))])[side, np.arange(len(rows))]
    for _ in range(rounds):
        best = np.lexsort((logits, owner))[np.searchsorted(owner, np.arange(len(texts)), "right") - 1]
        chosen = rows[best]
        model.network.fit(table[half[:, None], chosen], (chosen >= 0).astype(np.float32), target, epochs)
        for s in (0, 1):
            logits[side == s] = model.window_logits(vectors[s], rows[side == s])
    whole = Evidence()
    whole.words, whole.grams = evidence[0].words + evidence[1].words, evidence[0].grams + evidence[1].grams
    model.odds = whole.odds(documents[0] + documents[1])
    taken = np.bincount(target, minlength=2)
    model.shift = float(np.log(sizes[1] / sizes[0]) - np.log(taken[1] / taken[0]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    Null, empty and wordless texts are one empty window and get its score. Without a model
    every score is 0. Repeated rows are scored each; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch["text"].to_pylist()
            scores = shared.value.score(texts) if shared.value and texts else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id long, score double")
