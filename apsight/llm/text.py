"""Small helpers shared by the corpus operators: bounded input pieces, words and written tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.session import written

# Text bytes that one worker turns into Python objects at a time.
CHUNK_BYTES = 8 << 20


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``size`` bytes, of one row at least."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            rest = batch.slice(at)
            rows = max(1, int(rest.num_rows * size / max(size, rest.nbytes)))
            yield rest.slice(0, rows)
            at += rows


def held_out(parts: int, remainder: int) -> Column:
    """True where crc32 of doc_id's decimal digits, modulo ``parts``, is ``remainder``."""
    share = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder
    return F.coalesce(share, F.lit(False))


def saved(df: DataFrame, name: str) -> DataFrame:
    """A table written once to the shared work folder and read back."""
    return written(df, name)[0]


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`written` returned, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
