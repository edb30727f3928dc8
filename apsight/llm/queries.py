"""Ready-made jobs over a dataset folder: each operator with its production parameters.

Every job is a function of (spark, folder) that reads the folder's tables whole and
returns one row per document or piece, with checksums in place of long payloads.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.llm.byte_pairs import decode_documents, encode_documents
from apsight.llm.collocations import collocations
from apsight.llm.decontamination import find_contamination
from apsight.llm.language import identify_languages, train_language_model
from apsight.llm.language_model import score_documents
from apsight.llm.packing import pack_documents
from apsight.llm.personal_data import PATTERNS, find_personal_data
from apsight.llm.repeats import remove_repeats
from apsight.llm.simhash import near_duplicate_groups
from apsight.llm.token_files import read_token_files, write_token_files
from apsight.llm.sketches import compare_with_edits
from apsight.llm.text import held_out
from apsight.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from apsight.llm.vector_codes import encode_vectors, with_label_error
from apsight.session import run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def _benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    placed = pack_documents(_documents(spark, folder), tokenizer_file())
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, written to compressed blocks and read back from them."""
    target = run_folder(spark, "token-files")
    write_token_files(_documents(spark, folder), tokenizer_file(), target)
    found = read_token_files(spark, target)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from the labelled documents not held out."""
    docs = _documents(spark, folder)
    out = held_out(5, 0)
    model = train_language_model(docs.filter(~out))
    found = identify_languages(docs, model)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents not held out."""
    docs, out = _documents(spark, folder), held_out(4, 2)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = train_toxicity_model(docs.filter(~out), labels)
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", out.alias("held_out"), "score", predicted.alias("predicted"))


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sketch, compared with an edited copy and with the next document."""
    found = compare_with_edits(_documents(spark, folder))
    digits = lambda name: F.array_join(F.col(name).cast("array<string>"), " ")
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        digits("sketch").alias("fingerprint"),
        digits("edited_sketch").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and places of pattern matches and of telling terms."""
    found = find_personal_data(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a training document, with how much of it is there."""
    return find_contamination(_documents(spark, folder), _benchmark(spark, folder))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of the documents not held out."""
    out = held_out(10, 0)
    scored = score_documents(_documents(spark, folder), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelled_score")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    found = remove_repeats(_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    spans = F.size("removed").cast("long")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def telling_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return collocations(_documents(spark, folder))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's four-byte code, with its error and that of all vectors of its label."""
    codes, books = encode_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.hex("code")).alias("code")
    return with_label_error(codes).select("vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids by the ranks in the folder that TOKENIZER_DIR names, and the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = decode_documents(encode_documents(_documents(spark, folder), ranks), ranks)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
