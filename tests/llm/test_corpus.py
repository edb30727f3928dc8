"""The text-corpus operators on small made-up rows, against plain versions of what they compute.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apsight.llm import repeats
from apsight.llm.benchmark_index import BenchmarkIndex
from apsight.llm.components import connected_components
from apsight.llm.decontamination import contaminated, drop_contaminated, find_contamination
from apsight.llm.gru import AttentiveGRU
from apsight.llm.language import codewords, identify_languages, keep_identified, train_language_model
from apsight.llm.language_model import score_documents
from apsight.llm.packing import pack_documents
from apsight.llm.personal_data import find_personal_data, sanitise
from apsight.llm.rans import LANES, STEPS, FrequencyTable, decode_block, encode_block
from apsight.llm.repeats import remove_repeats
from apsight.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from apsight.llm.sketches import compare_with_edits
from apsight.llm.suffixes import repeated_starts
from apsight.llm.token_files import read_token_files, write_token_files
from apsight.llm.toxicity import score_toxicity, train_toxicity_model
from apsight.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans int, unit string"
draw = random.Random(5)
WORDS = {
    "en": ["the", "house", "with", "green", "windows", "stands", "near", "water", "and", "bridge"],
    "fr": ["une", "maison", "avec", "des", "fenêtres", "vertes", "près", "de", "l'eau", "pont"],
}


def prose(lang: str, n: int) -> str:
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", ".", str(draw.randint(0, 99))]) for _ in range(n))


LONG = prose("en", 9000)
PASSAGE = prose("fr", 60)


@pytest.fixture(scope="module")
def rows():
    texts = [prose(lang, draw.randint(3, 120)) for lang in ("en", "fr") * 15]
    texts += [None, "", " \n ", "4711 -- !!", LONG, LONG, texts[0], texts[0] + " end", "A  b   c\n\n d", PASSAGE, "so " + PASSAGE + " it is"]
    found = [(i, t, "en" if i % 2 == 0 else "fr", None, None if t is None else len(t), 0.5, 1, "u") for i, t in enumerate(texts)]
    return [*found, found[3], (None, "no id at all", None, None, 3, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(rows, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    return {r[0]: encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_packing_keeps_all_ids_without_gaps(docs, none, rows, tokenizer, plain_ids):
    found = pack_documents(docs, tokenizer, max_tokens=64).collect()
    own = [r for r in found if r.doc_id == 34]
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(own, key=lambda r: r.piece)])
    assert ids.tolist() == plain_ids[34] + [2]
    assert all(r.length == 64 for r in own if r.piece)
    for number in {r.sequence_id for r in found}:
        parts = sorted((r.offset, r.length) for r in found if r.sequence_id == number)
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 64
    assert sum(r.length for r in found) == sum(len(plain_ids[r[0]]) + 1 for r in rows)
    assert pack_documents(none, tokenizer).count() == 0


def test_token_files_round_trip_in_order(spark, docs, tokenizer, plain_ids):
    folder = run_folder(spark, "test-tokens")
    write_token_files(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer, folder, block_ids=500)
    found, start = {r.doc_id: r for r in read_token_files(spark, folder).collect()}, 0
    for doc_id in sorted(found):
        ids = np.frombuffer(found[doc_id].ids, "<u4").tolist()
        assert ids == plain_ids[doc_id] + [0] and found[doc_id].start == start
        start += len(ids)


def test_token_files_keep_null_and_repeated_ids(spark, docs, none, rows, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    folder = run_folder(spark, "test-tokens")
    write_token_files(docs.unionByName(docs.filter("doc_id IS NULL")), tokenizer, folder, block_ids=500)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    everything = [*rows, rows[-1]]
    expected = [(str(r[0]), encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in everything]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(expected)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found] == [None, None, *sorted(r[0] for r in rows if r[0] is not None)]
    empty = run_folder(spark, "test-tokens")
    write_token_files(none, tokenizer, empty)
    assert read_token_files(spark, empty).count() == 0


def test_blocks_decode_from_any_checkpoint():
    ids = np.random.default_rng(1).geometric(0.01, 3 * STEPS * LANES + 77).astype(np.uint32)
    table = FrequencyTable.from_counts(*np.unique(ids, return_counts=True))
    table.prepare()
    block = encode_block(ids, table)
    assert np.array_equal(decode_block(len(ids), *block, table), ids)
    middle = decode_block(len(ids), *block, table, first=1, last=2)
    assert np.array_equal(middle, ids[STEPS * LANES : 2 * STEPS * LANES])


def test_near_duplicate_groups_match_all_pairs(docs, none, rows):
    prints = {r[0]: simhash(r[1] or "") for r in rows if r[0] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    found = near_duplicate_groups(docs).filter("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.component_id) for r in found} == set(group.items())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i, g in group.items() if i == g)
    assert near_duplicate_groups(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {91: 90}


def test_repeated_starts_match_counting():
    for _ in range(60):
        texts = [bytes(draw.choice(b"ab\0") for _ in range(draw.randint(0, 40))) for _ in range(draw.randint(1, 5))]
        length = draw.randint(2, 9)
        counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = [[counts[t[i : i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]
        assert [x.tolist() for x in repeated_starts(texts, length)] == expected


def without_repeats(rows: list[tuple]) -> list[tuple]:
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    counts = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if counts[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append((str(doc_id), len(t), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return sorted(expected)


def test_repeats_match_a_scan_of_all_windows(docs, none, rows):
    found = [(str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs).collect()]
    assert sorted(found) == without_repeats(rows)
    assert remove_repeats(none).count() == 0


def test_repeats_within_lines_of_one_character(spark):
    unique = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    line = unique(70) + "\n"
    texts = ["-" * 3000, unique(500) + "-" * 250 + unique(300), "=" * 201, "+" * 200, "." * 199, line * 9, unique(40) + line * 4, "xy" * 400 + unique(250)]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found) == without_repeats(rows)


def test_a_long_line_of_one_character_takes_little_room(spark):
    docs = spark.createDataFrame([(b"a", "-" * 1_500_000)], "row binary, text string")
    assert repeats._stretches(docs, 200).agg(F.sum(F.length("bytes"))).first()[0] < 10_000


def test_pieces_of_long_texts_hold_each_window_once():
    text = "".join(draw.choices("abc é", k=2_500_000))
    batch = pa.RecordBatch.from_pydict({"row": [b"a", b"b", b"c"], "text": [text, "short", "x" * 200]})
    windows = {b"a": [], b"c": []}
    for rows, starts, texts in repeats._segments([batch], 200):
        for row, start, piece in zip(rows, starts.tolist(), texts):
            assert piece == (text if row == b"a" else "x" * 200).encode()[start : start + len(piece)]
            windows[row].append((start, start + len(piece) - 199))
    assert windows[b"c"] == [(0, 1)] and len(windows[b"a"]) > 2
    edges = [0, *(b for _, b in windows[b"a"])]
    assert [a for a, _ in windows[b"a"]] == edges[:-1] and edges[-1] == len(text.encode()) - 199


def test_sketches_compare_with_edits(docs, none, rows):
    found = {r.doc_id: r for r in compare_with_edits(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    text = {r[0]: r[1] or "" for r in rows}
    for i, r in found.items():
        after = text[i - 1] if i else text[max(found)]
        cut = len(text[i]) // 3
        assert r.edited == text[i][: len(text[i]) - cut] + after[:cut]
        assert 0 <= r.near_edited <= 1
    assert found[34].sketch == found[35].sketch and found[34].near_next == 0 and found[34].near_edited > 0.5
    assert found[35].near_next == 1
    assert compare_with_edits(none).count() == 0


def test_personal_data_spans_and_clean_text(spark, docs, none):
    secret = [
        (1, "é write to a.b@mail.test or 10.0.0.256, 10.0.0.25"),
        (2, "card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 010-9999."),
        (3, "9" * 20000),
        (4, None),
    ]
    secret += [(10 + i, f"{prose('en', 8)} Zanzibarov x@corp.test {prose('fr', 8)} {i}") for i in range(6)]
    secret += [(30 + i, prose("en", 20)) for i in range(200)] + [(300, "Ask Zanzibarov about it")]
    table = spark.createDataFrame(secret, "doc_id long, text string").withColumn("base", F.lit("own"))
    spans = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in find_personal_data(table.drop("base")).collect()}
    assert spans[1] == [("email", "a.b@mail.test"), ("ip", "10.0.0.25")]
    assert spans[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[3] == spans[4] == []
    assert [s[1] for s in spans[300]] == ["Zanzibarov"]
    clean = {r.doc_id: r for r in sanitise(table).collect()}
    assert clean[1].text == "é write to [EMAIL] or 10.0.0.256, [IP]" and clean[1].base == "own"
    assert "Zanzibarov" not in clean[300].text and clean[4].text is None
    assert sanitise(docs).columns == docs.columns and sanitise(docs).count() == docs.count()
    assert sanitise(none).count() == 0


def test_terms_beside_pooled_values(spark):
    """Made-up mail domains, numbers and names: only evidence from several independent texts counts."""
    fill = lambda i: f"{prose('en', 6)} w{i}x"
    texts = [f"{fill(i)} Quillfeather {fill(i + 50)} box{i}@quill.test {prose('en', 40)}" for i in range(8)]
    spellings = ["+1 555 010 9999", "+1-555-010-9999", "+1 (555) 010-9999", "+1.555.010.9999"]
    texts += [f"{fill(i)} Ombersley {fill(i + 70)} {spellings[i % 4]}" for i in range(8)]
    copy = f"{prose('en', 20)} Nearcopyson {prose('en', 20)} one@copy.test"
    texts += [f"{copy} {i}" for i in range(8)] + [f"{prose('en', 9)} Onceonly once@single.test"] * 5
    texts += [prose("en", 20) for _ in range(300)] + ["Quillfeather and Ombersley met Nearcopyson and Onceonly"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s.kind in ("generalised", "removed")] for r in find_personal_data(table).collect()}
    assert found[len(texts) - 1] == ["Quillfeather", "Ombersley"]
    assert all(found[i] == ["Quillfeather"] for i in range(8)) and all(found[i] == ["Ombersley"] for i in range(8, 16))
    assert not any(found[i] for i in range(16, len(texts) - 1))


def test_languages(docs, none):
    model = train_language_model(docs.filter("doc_id < 20"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == ("fr" if i % 2 else "en") for i in range(20, 30))
    assert [found[i].lang_pred for i in (30, 31, 32, 33)] == ["und"] * 4
    kept = {r.doc_id for r in keep_identified(docs, model).collect()}
    assert set(range(30)) <= kept and not kept & {30, 31, 32, 33}
    assert train_language_model(none) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 8, 20])
def test_codewords_stay_apart(n):
    code = codewords(n)
    assert len(code) == n
    assert all((code[a] != code[b]).sum() * 2 >= code.shape[1] for a in range(n) for b in range(a))


def test_decontamination(spark, docs, none):
    items = spark.createDataFrame([(1, PASSAGE), (2, "Never seen words here. Nor there."), (3, None), (4, "")], "item_id long, text string")
    found = find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(39, 1), (40, 1)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert find_contamination(none, items).count() == find_contamination(docs, items.limit(0)).count() == 0


def test_one_changed_word_does_not_hide_an_item():
    # Made-up items: a long question with a short answer, copied with one word replaced.
    items = [(i, f"{' '.join(f'w{draw.randint(0, 400)}' for _ in range(40))}. {' '.join(f'w{draw.randint(0, 400)}' for _ in range(n))}.") for i, n in enumerate((1, 3, 6, 8, 12))]
    index = BenchmarkIndex(items)
    for item, text in items:
        copy = text.split()
        for at in range(len(copy)):
            edited = " ".join([*copy[:at], "other", *copy[at + 1 :]])
            assert item in {index.ids[i] for i in contaminated(index, f"so it says {edited} and more", 128)}
        question, answer = text.split(". ")
        assert contaminated(index, f"{question}. The answer to this is as follows: {answer}", 128)
    assert not contaminated(index, items[4][1].split(". ")[0], 128)


def test_wand_finds_what_scoring_all_items_finds():
    index = BenchmarkIndex([(i, prose(("en", "fr")[i % 2], draw.randint(1, 40))) for i in range(50)])
    for _ in range(100):
        query = set(draw.sample(range(1, len(index.postings)), draw.randint(1, 30)))
        scores = Counter()
        for term in query:
            for item, impact in zip(index.postings[term].items, index.postings[term].impacts):
                scores[item] += impact
        assert {i for i, _ in index.search(query, 0.4)} == {i for i, s in scores.items() if s >= 0.4}


def test_language_model(docs, none, rows):
    out = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    found = {r.doc_id: r for r in score_documents(docs, out).collect()}
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(w for r in rows if r[0] and r[0] % 5 for w in tokens[r[0]])
    for i, r in found.items():
        base = sum(np.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert r.n_tokens == len(tokens[i]) and r.n_known == sum(counts[w] > 0 for w in tokens[i])
        assert r.base_score == pytest.approx(base) and r.spelled_score <= r.score + 1e-9 <= 0
    assert score_documents(docs, F.lit(False)).count() == len(rows)
    assert score_documents(none, out).count() == 0


def test_language_model_knows_word_order(spark):
    # Made-up sentences: every document repeats the same phrases, and some are scrambled.
    phrases = ["the green house stands near water", "old bridge with seven windows", "and nobody knows who built it"]
    texts = [" ".join(draw.choice(phrases) for _ in range(8)) for _ in range(60)]
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts[40:]]
    table = spark.createDataFrame([*enumerate(texts), *enumerate(mixed, 100)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_documents(table, F.col("doc_id") < 40).collect()}
    for i in range(40, 60):
        assert found[i].base_score == pytest.approx(found[i + 60].base_score)
        assert found[i].score > found[i + 60].score + 20


def test_gradients_match_differences():
    network, random_ = AttentiveGRU(3), np.random.default_rng(0)
    network.params = {k: v.astype(np.float64) for k, v in network.params.items()}
    x, mask, target = random_.normal(size=(4, 5, 3)), np.ones((4, 5)), np.array([0, 1, 1, 0.0])
    mask[0, 3:] = 0

    def loss():
        logit = network.logits(x, mask)
        return np.mean(np.logaddexp(0, logit) - target * logit)

    found = network.gradients(x, mask, target)
    for name, value in network.params.items():
        at, step = tuple(n - 1 for n in value.shape), 1e-3
        value[at] += step
        high = loss()
        value[at] -= 2 * step
        low = loss()
        value[at] += step
        assert found[name][at] == pytest.approx((high - low) / (2 * step), abs=1e-5)


def test_toxicity_learns_from_labels(spark, docs, none):
    rude = lambda i: f"{prose('en', 70)} blockhead {prose('en', 70)}" if i % 4 == 0 else prose("en", 140)
    labelled = spark.createDataFrame([(i, rude(i), int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, toxic int")
    # The texts' table has a column named like the labels' too.
    model = train_toxicity_model(labelled.filter("doc_id < 300"), labelled)
    scores = {r.doc_id: r.score for r in score_toxicity(labelled, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    assert train_toxicity_model(labelled, labelled.filter("toxic = 0")) is None and score_toxicity(none, model).count() == 0


def test_few_texts_are_cut_into_pieces_at_a_time(tokenizer, monkeypatch):
    from apsight.llm import tokens

    texts = [f"word{i} of  text {i}.\nNext" for i in range(40)] + ["", "x" * 300]
    coder = tokens.WordEncoder(tokenizer)
    whole = coder._ids(texts)
    together = []
    learn = coder._learn
    monkeypatch.setattr(tokens, "CUT_TOGETHER", 100)
    monkeypatch.setattr(coder, "_learn", lambda pieces: (together.append(sum(map(len, pieces))), learn(pieces)))
    assert coder.encode(texts) == whole
    assert len(together) > 5 and max(together) < 500
