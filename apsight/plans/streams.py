"""Streaming jobs run to completion over a dataset's dump files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.plans.inputs import Dataset
from apsight.session import shared_root
from apsight.streaming.counts import read_latest_counts, start_counts
from apsight.streaming.dumps import StreamInput, read_ingested, start_ingest


def stream_inputs(ds: Dataset) -> list[StreamInput]:
    """One file stream per snapshot: files named ``ap_dump_<year>*.parquet`` as they arrive."""
    return [
        StreamInput(d.snapshot, f"{ds.folder.rstrip('/')}/ap_dump_{d.snapshot}*.parquet", d.legacy)
        for d in ds.dumps()
    ]


def _files(ds: Dataset) -> DataFrame:
    """Name, size and time of every dump file; their contents are not read."""
    paths = [i.path for i in stream_inputs(ds)]
    return ds.spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")


@contextmanager
def _progress(ds: Dataset, name: str) -> Iterator[str]:
    """The folder with a job's output and progress for one dataset, kept between sessions.

    Streams read each file once, by its name. The files taken are therefore noted after every
    run, and if one of them has been replaced or removed since, the job starts in a new folder.
    """
    dataset = hashlib.sha256(ds.folder.rstrip("/").encode()).hexdigest()[:16]
    base = f"{shared_root(ds.spark)}/apsight/streams/{name}-{dataset}"
    present = _files(ds)
    try:
        taken = ds.spark.read.parquet(f"{base}/taken")
    except AnalysisException:
        # The job's first run.
        run, attempt = 0, 0
    else:
        run, attempt = taken.agg(F.max("run"), F.max("attempt")).first()
        last = taken.filter(F.col("run") == run).select(present.columns)
        attempt += not last.exceptAll(present).isEmpty()
    yield f"{base}/attempt-{attempt}"
    present.withColumn("attempt", F.lit(attempt)).write.parquet(f"{base}/taken/run={run + 1}")


def dump_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dump files into the validated observation table and read it back.

    Another call takes only the files that have arrived since, or all if one was replaced.
    """
    ds = Dataset(spark, folder)
    with _progress(ds, "ingest") as base:
        for q in start_ingest(spark, stream_inputs(ds), f"{base}/out", f"{base}/checkpoint"):
            q.awaitTermination()
    return read_ingested(spark, f"{base}/out")


def stream_block_vendor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dumps through georeferencing and keep distinct-network counts per block and vendor.

    Another call takes only the files that have arrived since, or all if one was replaced.
    """
    ds = Dataset(spark, folder)
    with _progress(ds, "counts") as base:
        q = start_counts(spark, stream_inputs(ds), ds.lookup(), ds.layer(), f"{base}/out", f"{base}/checkpoint")
        q.awaitTermination()
    return read_latest_counts(spark, f"{base}/out")
