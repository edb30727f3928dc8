"""Phrase mining, vector codes and byte-pair ids on small made-up rows, against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apsight.llm.byte_pairs import BytePairs, decode_documents, encode_documents
from apsight.llm.collocations import collocations
from apsight.llm.double_array import DoubleArray
from apsight.llm.vector_codes import PartBounds, distances, encode_vectors, with_label_error

draw = random.Random(11)
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
CODER = BytePairs(RANKS, leaf=8, window=4)


# Phrases


def plain_collocations(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize(("broadcast", "bucket"), [(1000, 2_000_000), (7, 90)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, broadcast, bucket):
    monkeypatch.setattr("apsight.llm.collocations.BUCKET_WORDS", bucket)
    vocabulary = ["Salt", "and", "Pepper", "é", "of", "the", "sea\t", "a.", "b,c", "x y", "\n", "Und"]
    rows = [(" ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 60))), draw.choice(["en", "de", None, "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("  \t ", "fr"), ("so so so so so so", "en"), *rows[:3]]
    docs = spark.createDataFrame([(t, lang, 1, "s") for t, lang in rows], "text string, lang string, n long, word string").repartition(3)
    found = sorted(tuple(r) for r in collocations(docs, per_language=25, min_count=8, broadcast=broadcast).collect())
    assert found and found == plain_collocations(rows, 25, 8)


def test_no_phrases_without_texts(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert collocations(none).collect() == []


def test_double_array_follows_exactly_its_steps():
    steps = sorted({(draw.randint(1, 40), draw.randint(1, 300)) for _ in range(900)} | {(99, 7), (1000, 299)})
    parents, symbols = np.array(steps).T
    trie = DoubleArray(parents, symbols, 5)
    every = np.array([(p, s) for p in [*range(0, 45), 99, 1000, 1001] for s in range(0, 305)])
    target = {step: 5 + i for i, step in enumerate(steps)}
    assert trie.step(*every.T).tolist() == [target.get(tuple(x), 0) for x in every.tolist()]


# Vector codes


def plain_codes(rows: list[tuple], rounds: int) -> tuple[dict, np.ndarray]:
    kept = sorted((i, np.floor(1024 * np.array(v, float)).astype(np.int64).reshape(4, -1)) for i, v in rows)
    x = np.stack([v for _, v in kept])
    books = x[:256].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        exact = ((x[:, :, None] - books) ** 2).sum(3)
        code = exact.argmin(2)
        for p, entry in np.ndindex(books.shape[:2]) if left else ():
            own = x[code[:, p] == entry, p]
            if len(own):
                books[p, entry] = own.sum(0) // len(own)
    return {i: (bytes(c.astype(np.uint8)), int(e)) for (i, _), c, e in zip(kept, code, exact.min(2).sum(1))}, books


@pytest.mark.parametrize(("n", "scale"), [(700, 1.0), (30, 0.002), (300, 90000.0)])
def test_codes_equal_plain_k_means(spark, n, scale):
    noise = np.random.default_rng(n)
    centres = noise.normal(size=(9, 8))
    vectors = [(i, (scale * (centres[i % 9] + 0.1 * noise.normal(size=8)).clip(-1.4, 1.4)).astype(np.float32).tolist()) for i in range(n)]
    vectors[5] = (5, vectors[4][1])
    odd = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 4, [1.0] * 7]
    rows = [(i, v, i % 3 or None, "c") for i, v in vectors] + [(n + i, v, 1, "c") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, books = encode_vectors(table)
    expected, expected_books = plain_codes(vectors, 4)
    found = with_label_error(codes).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected
    assert np.array_equal(books, expected_books)
    for r in found:
        assert r.label_error == sum(x.error for x in found if x.label == r.label)


def test_no_codes_without_vectors(spark):
    codes, books = encode_vectors(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int"))
    assert with_label_error(codes).collect() == [] and books.size == 0


def test_bounds_find_ties_and_skip_settled_rows():
    """Entries that move under a row with a wide outer bound are found from its list alone."""
    noise = np.random.default_rng(3)
    book, x = noise.integers(-4, 5, (40, 2)), noise.integers(-5, 6, (500, 2))
    part = PartBounds.unknown(len(x), 6)
    part.assign(x, book, np.zeros(40))
    settled = 0
    for _ in range(6):
        step = np.where(noise.random((40, 1)) < 0.1, noise.integers(-1, 2, (40, 2)), 0)
        book = book + step
        error, needed = part.assign(x, book, np.sqrt((step**2).sum(1)))
        exact = distances(x, book)
        assert np.array_equal(part.near[:, 0], exact.argmin(1)) and np.array_equal(error, exact.min(1))
        settled += np.count_nonzero(needed < 6)
    assert settled


# Byte pairs


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "the", " ", "  ", "\n", "'s", "'", "'ll", "e", "12", "-", "—", "é", "中文", "。", "🙂", "\x1c", "\xa0", "ing"]), max_size=70).map("".join))
def test_ids_from_the_tree_equal_the_library(text):
    """Parts of eight characters make every border of these short texts one that is joined."""
    ids = CODER.encode(text)
    assert ids.tolist() == CODER.library.encode_ordinary(text)
    assert CODER.decode(ids) == text.encode()


def test_documents_survive_coding(spark):
    texts = [None, "", "a" * 30_001, "-=" * 9_000, " " * 9_000 + "x", "中文" * 5_000, "<|endoftext|> it's", "ok", "ok"]
    docs = spark.createDataFrame([(i or None, t, b"") for i, t in enumerate(texts)], "doc_id int, text string, ids binary")
    found = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    assert sorted(bytes(r.decoded).decode() for r in found) == sorted(t or "" for t in texts)
    by_id = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found}
    assert all(by_id[i or None] == CODER.library.encode_ordinary(t or "") for i, t in enumerate(texts))
    assert decode_documents(encode_documents(docs.limit(0), RANKS), RANKS).collect() == []
