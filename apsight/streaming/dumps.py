"""Dump files as a stream: declared schemas, validation, exactly-once sinks.

Each input is a file source with its layout's declared schema.  Valid rows
and quarantined rows go to two file sinks, each with its own checkpoint; the
file sink commits every batch in its log, so a query stopped at any point and
restarted from its checkpoint neither loses nor repeats rows.  Repeated input
rows are data and stay repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.sources.dumps import ALIGNED_COLUMNS, CURRENT_LAYOUT, LEGACY_LAYOUT, validate_coordinates


@dataclass(frozen=True)
class StreamInput:
    """Files of one snapshot arriving under ``path`` (a folder or glob) in one layout."""

    snapshot: int
    path: str
    legacy: bool = False


def read_stream(spark: SparkSession, inputs: list[StreamInput], files_per_trigger: int | None = None) -> DataFrame:
    """Union of the file streams, aligned to the current layout, with a snapshot column.

    A batch takes all files that have arrived, or ``files_per_trigger`` of each input.
    """
    parts, limit = [], {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    for inp in inputs:
        schema = LEGACY_LAYOUT if inp.legacy else CURRENT_LAYOUT
        df = spark.readStream.schema(schema).options(**limit).parquet(inp.path)
        if inp.legacy:
            df = df.withColumnRenamed("data_source", "data")
        parts.append(df.select(F.lit(inp.snapshot).cast("int").alias("snapshot"), *ALIGNED_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def start_ingest(
    spark: SparkSession,
    inputs: list[StreamInput],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
):
    """Start the two sink queries (observations and quarantine); returns both handles."""
    valid, quarantine = validate_coordinates(read_stream(spark, inputs, files_per_trigger))
    queries = []
    for name, df in (("table", valid), ("quarantine", quarantine)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{output}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .partitionBy("snapshot")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        queries.append(writer.start())
    return queries


def read_ingested(spark: SparkSession, output: str, name: str = "table") -> DataFrame:
    """Read a sink back as a batch table (only committed files are visible)."""
    df = spark.read.parquet(f"{output}/{name}")
    cols = ["snapshot", "id", "bssid", "lat", "lon", "updated", "data"] if name == "table" else [
        "snapshot", "id", "lat", "lon", "reason"
    ]
    return df.select(F.col("snapshot").cast("int").alias("snapshot"), *cols[1:])
