"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (registry lookups, census blocks, per-snapshot totals) are
# broadcast only when a count proves them below these bounds; above them the
# join falls back to a shuffle join that adaptive execution can re-plan.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives the session.

    On a cluster it must be set to a folder that all executors share. A local session
    without one gets a temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="apsight-"))
    return spark.conf.get("spark.checkpoint.dir")


def work_dir(spark: SparkSession) -> str:
    """This session's own folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/apsight/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for moves whose parts must not be put together."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a table once to the shared work folder and read it back, which cuts its lineage.

    Returns the table and its folder.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def bounded_broadcast(
    dim: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
    row_bytes: F.Column | None = None,
) -> DataFrame:
    """Mark ``dim`` for broadcast only when a count proves it small enough.

    ``row_bytes`` estimates the payload of one row (for example the number of
    ring points times 16); without it only the row count is checked.  Above
    either bound the frame is returned unchanged, so the join shuffles.
    """
    if row_bytes is None:
        fits = dim.count() <= max_rows
    else:
        stats = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
        fits = stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes
    return F.broadcast(dim) if fits else dim


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is provably small."""
    return facts.join(bounded_broadcast(dim, max_rows=max_rows), on, how)
