"""Write a corpus as compressed token-id blocks in document order, and read them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apsight.llm.rans import FrequencyTable, decode_block, encode_block
from apsight.llm.text import chunks, whole_text
from apsight.llm.tokens import encoder

END_ID = 0
# Ids per block; a longer document makes a longer block.
BLOCK_IDS = 1 << 19
TOKENISED = "doc_id long, n_tokens long, packed binary"
BLOCKS = (
    "part int, block int, start_in_part long, n_tokens long, doc_ids array<long>, lengths binary, "
    "words binary, states binary, positions binary, crc32 long"
)
DOCUMENTS = "doc_id long, part int, start_in_part long, n_tokens long, ids binary"


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    arrays = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _tokenise(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, press = encoder(tokenizer).encode, zstandard.ZstdCompressor(1).compress
        end = end_id.to_bytes(4, "little")
        for batch in chunks(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                found = np.frombuffer(ids + end, "<u4")
                # Ids that fit are kept in two bytes; the first byte says which.
                small = not (found >> 16).any()
                rows.append((doc_id, len(found), press(bytes([small]) + found.astype("<u2" if small else "<u4").tobytes())))
            if rows:
                yield _record(rows, TOKENISED)
        encoder(tokenizer).forget()

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, TOKENISED)


def _unpack(packed: bytes, expand=None) -> np.ndarray:
    raw = (expand or zstandard.ZstdDecompressor()).decompress(packed)
    return np.frombuffer(raw, "<u2" if raw[0] else "<u4", offset=1)


def _count_ids(tokenised: DataFrame) -> FrequencyTable:
    """Count every id of the corpus; the driver gets one row per distinct id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, expand = np.zeros(0, np.int64), zstandard.ZstdDecompressor()
        for batch in chunks(batches):
            found = np.bincount(np.concatenate([_unpack(p, expand) for p in batch["packed"].to_pylist()]))
            if len(found) > len(total):
                total = np.concatenate((total, np.zeros(len(found) - len(total), np.int64)))
            total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = tokenised.select("packed").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return FrequencyTable.from_counts(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode all documents in ascending ``doc_id`` order into ``folder``.

    ``folder/blocks`` holds one row per independent block of whole documents: their ids
    and lengths, the compressed words, lane states and word positions at each checkpoint,
    and a checksum of the token ids. ``folder/table`` holds the shared frequency table,
    counted over the whole corpus. ``folder/tokens`` holds the tokenised texts between the
    two passes. Spark commits all three, so a lost executor costs only its own tasks.

    Null and empty texts hold the end id alone; documents without an id come first, and
    documents with equal ids stay next to each other, both in no fixed order; an empty table
    gives an empty folder that reads as no rows.
    """
    spark = docs.sparkSession
    _tokenise(docs, tokenizer, end_id).write.mode("overwrite").option("compression", "none").parquet(f"{folder}/tokens")
    tokenised = spark.read.parquet(f"{folder}/tokens")
    table = _count_ids(tokenised)
    rows = [(table.symbols.astype("<u4").tobytes(), table.frequency.astype("<u8").tobytes())]
    spark.createDataFrame(rows, "symbols binary, frequency binary").write.mode("overwrite").parquet(f"{folder}/table")
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, expand = shared.value, TaskContext.get().partitionId(), zstandard.ZstdDecompressor()
        table.prepare()
        waiting, doc_ids, size, block, start = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(waiting).astype(np.uint32)
            lengths = np.array([len(x) for x in waiting], "<u4").tobytes()
            check = zlib.crc32(ids.astype("<u4").tobytes())
            row = (part, block, start, len(ids), doc_ids, lengths, *encode_block(ids, table), check)
            return _record([row], BLOCKS)

        for batch in chunks(batches):
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["packed"].to_pylist()):
                waiting.append(_unpack(packed, expand))
                doc_ids.append(doc_id)
                size += len(waiting[-1])
                if size >= block_ids:
                    yield close()
                    block, start = block + 1, start + size
                    waiting, doc_ids, size = [], [], 0
        if waiting:
            yield close()

    ordered = tokenised.select("doc_id", "packed").repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"))
    ordered.mapInArrow(run, BLOCKS).write.mode("overwrite").option("compression", "none").parquet(f"{folder}/blocks")
    shared.unpersist()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every document written by :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). A block whose checksum differs raises an error.
    """
    symbols, frequency = spark.read.parquet(f"{folder}/table").first()
    shared = spark.sparkContext.broadcast(
        FrequencyTable(np.frombuffer(symbols, "<u4"), np.frombuffer(frequency, "<u8").astype(np.uint64))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        table.prepare()
        for batch in chunks(batches):
            for row in batch.to_pylist():
                ids = decode_block(row["n_tokens"], row["words"], row["states"], row["positions"], table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(np.frombuffer(row["lengths"], "<u4"), dtype=np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                yield _record(
                    [
                        (d, row["part"], row["start_in_part"] + a, b - a, ids[a:b].tobytes())
                        for d, a, b in zip(row["doc_ids"], starts.tolist(), ends.tolist())
                    ],
                    DOCUMENTS,
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per written part: parts are in document order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(run, DOCUMENTS).join(F.broadcast(parts), "part")
    return found.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
