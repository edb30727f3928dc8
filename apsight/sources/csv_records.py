"""CSV files with a header line, read in splits although records may span lines.

A line break inside quotes doesn't end a record. Whether a line starts inside quotes depends on
the number of quotes before it in the file, so these are first counted per split; after that,
every split puts its own records together. Only pieces of records that cross from one split
into the next are joined afterwards, at most two of each split.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Quotes inside values are doubled, spaces are kept, and an empty field is null.
DIALECT = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": "", "multiLine": "true",
}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The files' lines in order within each split."""
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    return spark.read.option("lineSep", "\n").text(path).select("value", *where)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below the header lines as one text, ``record``, without its line end."""
    lines = _lines(spark, path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    per_split = lines.groupBy("file", "start").agg(F.sum(quotes).alias("n"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    opened = per_split.withColumn("before", F.sum("n").over(before)).filter("before % 2 = 1")
    # One entry for each split of the files that starts inside a record.
    inside = {(r["file"], r["start"]) for r in opened.collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces, is_tail = None, [], False

        def table(records: list, part: int | None = None) -> pa.RecordBatch:
            n, (file, start) = len(records), split
            place = [pa.array([x] * n, t) for x, t in ((file, pa.string()), (start, pa.int64()), (part, pa.int32()))]
            return pa.RecordBatch.from_arrays([pa.array(records, pa.string()), *place], ["record", "file", "start", "part"])

        for batch in batches:
            odd = pc.bit_wise_and(pc.count_substring(batch.column(0), '"'), 1).to_pylist()
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), odd)
            whole = []
            for line, file, start, changes in rows:
                if (file, start) != split:
                    if split and whole:
                        yield table(whole)
                    if pieces:
                        # The record goes on in the next split.
                        yield table(["\n".join(pieces)], 0 if is_tail else 2)
                    split, whole, pieces = (file, start), [], []
                    is_open = is_tail = split in inside
                    if start == 0:
                        # The file's header.
                        continue
                is_open ^= bool(changes)
                if is_open or pieces or is_tail:
                    pieces.append(line)
                    if is_open:
                        continue
                    line, pieces = "\n".join(pieces), []
                    if is_tail:
                        is_tail = False
                        yield table([line], 1)
                        continue
                whole.append(line)
            if whole:
                yield table(whole)
        if pieces:
            yield table(["\n".join(pieces)], 0 if is_tail else 2)

    found = lines.mapInArrow(run, "record string, file string, start long, part int")
    crossing = found.filter("part is not null")
    # Part 2 begins a record, 0 is a split in the middle of one, and 1 ends it.
    order = Window.partitionBy("file").orderBy("start", "part")
    crossing = crossing.withColumn("number", F.sum((F.col("part") == 2).cast("int")).over(order))
    ordered = F.array_sort(F.collect_list(F.struct("start", "part", "record")))
    joined = crossing.groupBy("file", "number").agg(F.array_join(F.transform(ordered, lambda p: p["record"]), "\n").alias("record"))
    records = found.filter("part is null").select("record").unionByName(joined.select("record"))
    # Files with Windows line ends leave a carriage return behind the record.
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).filter("record != ''")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of headed CSV files as text, named by the header line.

    ``path`` is a file, or a folder of files with the same header. Values keep commas, quotes,
    backslashes, line breaks and surrounding spaces; empty fields are null.
    """
    first = _lines(spark, path).filter("start = 0").first()
    if first is None:
        raise ValueError(f"{path} has no header line")
    names = next(csv.reader([first["value"].removeprefix("\ufeff").rstrip("\r")]))
    schema = ", ".join("`{}` string".format(name.replace("`", "``")) for name in names)
    return read_records(spark, path).select(F.from_csv("record", schema, DIALECT).alias("r")).select("r.*")
