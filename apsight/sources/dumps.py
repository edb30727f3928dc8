"""Yearly access-point dumps: declared layouts, stacking, validation and storage.

Two layouts exist.  The legacy one (first dump) is
``id, data_source, bssid, lat, lon, range, created, updated``; the current one
is ``id, bssid, lat, lon, updated, data``.  Every reader declares its schema,
so columns are matched by name and nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from apsight.functions.coords import in_box, is_decimal_text
from apsight.settings import CITY_BOX, BoundingBox
from apsight.sources.csv_records import read_csv

LEGACY_LAYOUT = StructType(
    [
        StructField("id", LongType()),
        StructField("data_source", StringType()),
        StructField("bssid", StringType()),
        StructField("lat", StringType()),
        StructField("lon", StringType()),
        StructField("range", StringType()),
        StructField("created", StringType()),
        StructField("updated", StringType()),
    ]
)

CURRENT_LAYOUT = StructType(
    [
        StructField("id", LongType()),
        StructField("bssid", StringType()),
        StructField("lat", StringType()),
        StructField("lon", StringType()),
        StructField("updated", StringType()),
        StructField("data", StringType()),
    ]
)

# Column order shared by all dumps once aligned.
ALIGNED_COLUMNS = ("id", "bssid", "lat", "lon", "updated", "data")


@dataclass(frozen=True)
class Dump:
    """One yearly dump: its snapshot value, file path and layout."""

    snapshot: int
    path: str
    legacy: bool = False

    @property
    def schema(self) -> StructType:
        return LEGACY_LAYOUT if self.legacy else CURRENT_LAYOUT


def dumps_in(
    directory: str,
    snapshots: tuple[int, ...] = (2017, 2018, 2019),
    legacy: tuple[int, ...] = (2017,),
    pattern: str = "ap_dump_{snapshot}.parquet",
) -> list[Dump]:
    """Describe the dumps stored as ``<directory>/ap_dump_<year>.parquet``."""
    return [
        Dump(s, f"{directory.rstrip('/')}/{pattern.format(snapshot=s)}", s in legacy)
        for s in snapshots
    ]


def read_dump(spark: SparkSession, dump: Dump) -> DataFrame:
    """Read one dump with its declared layout, values untouched.

    Paths that end in ``.csv`` or ``.csv.gz`` are read as CSV; columns are found by the header
    line, in any order, and empty fields are null.
    """
    if dump.path.endswith((".csv", ".csv.gz")):
        table = read_csv(spark, dump.path)
        return table.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in dump.schema])
    return spark.read.schema(dump.schema).parquet(dump.path)


def harmonize_schema(legacy: DataFrame) -> DataFrame:
    """Align a legacy dump to the current layout.

    ``data_source`` becomes ``data``, ``range`` and ``created`` are dropped and
    the columns are ordered so the dump can be stacked by position.
    """
    return legacy.withColumnRenamed("data_source", "data").select(*ALIGNED_COLUMNS)


def read_aligned(spark: SparkSession, dump: Dump) -> DataFrame:
    """A dump in the current layout (legacy dumps harmonised)."""
    df = read_dump(spark, dump)
    return harmonize_schema(df) if dump.legacy else df.select(*ALIGNED_COLUMNS)


def scan_snapshots(spark: SparkSession, dumps: list[Dump]) -> DataFrame:
    """All dumps stacked by name as text, with an integer ``snapshot`` column."""
    parts = [
        read_aligned(spark, d).select(F.lit(d.snapshot).cast("int").alias("snapshot"), *ALIGNED_COLUMNS)
        for d in dumps
    ]
    return reduce(DataFrame.unionByName, parts)


def pad_missing_columns(spark: SparkSession, dumps: list[Dump]) -> DataFrame:
    """Stack the raw layouts by name; a column a dump lacks is null on its rows."""
    parts = [
        read_dump(spark, d).withColumn("snapshot", F.lit(d.snapshot).cast("int")) for d in dumps
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    order = ["snapshot", "id", "bssid", "lat", "lon", "updated", "data", "data_source", "range", "created"]
    return stacked.select(*order)


def drop_provenance(df: DataFrame) -> DataFrame:
    """Drop the provenance columns ``updated`` and ``data``."""
    return df.drop("updated", "data")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication (nulls equal), planned as partial + final hash aggregates."""
    return df.distinct()


def union_snapshots(spark: SparkSession, dumps: list[Dump]) -> DataFrame:
    """Pool the dumps by position, deduplicate whole rows, then drop provenance.

    Deduplication runs before the drop, so records differing only in
    ``updated`` or ``data`` stay several times, and no snapshot is kept.
    """
    pooled = reduce(DataFrame.union, [read_aligned(spark, d) for d in dumps])
    return drop_provenance(distinct_rows(pooled))


def validate_coordinates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split text-coordinate rows into typed valid rows and a quarantine.

    A coordinate is valid when its trimmed text is a decimal number.  Valid
    rows get ``lat``/``lon`` as doubles.  Quarantined rows keep the original
    text and a ``reason`` of ``lat``, ``lon`` or ``both``.
    """
    lat_ok = is_decimal_text(F.col("lat"))
    lon_ok = is_decimal_text(F.col("lon"))
    flagged = df.withColumn("_lat_ok", lat_ok).withColumn("_lon_ok", lon_ok)
    valid = (
        flagged.filter(F.col("_lat_ok") & F.col("_lon_ok"))
        # The rows are checked already, so later steps on the numbers don't match the text again.
        .withColumn("lat", F.trim("lat").try_cast("double"))
        .withColumn("lon", F.trim("lon").try_cast("double"))
        .drop("_lat_ok", "_lon_ok")
    )
    reason = (
        F.when(~F.col("_lat_ok") & ~F.col("_lon_ok"), "both")
        .when(~F.col("_lat_ok"), "lat")
        .otherwise("lon")
    )
    quarantine = flagged.filter(~(F.col("_lat_ok") & F.col("_lon_ok"))).select(
        *[c for c in ("snapshot", "id") if c in df.columns], "lat", "lon", reason.alias("reason")
    )
    return valid, quarantine


def snapshot_ingest(spark: SparkSession, dumps: list[Dump]) -> tuple[DataFrame, DataFrame]:
    """Typed observations of all dumps plus the quarantine of unusable coordinates.

    Repeated rows stay repeated; identifiers and text keep their values.
    """
    return validate_coordinates(scan_snapshots(spark, dumps))


def write_observations(observations: DataFrame, path: str) -> None:
    """Store observations partitioned by snapshot.

    Dynamic partition overwrite replaces only the snapshots present in the
    input, so re-ingesting a dump swaps its partition and never adds copies.
    """
    (
        observations.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(path)
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored observation table back in its canonical column order."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("snapshot").cast("int").alias("snapshot"), "id", "bssid", "lat", "lon", "updated", "data"
    )


def bbox_filter(observations: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Keep observations inside the box, all edges included."""
    return observations.filter(in_box(F.col("lat"), F.col("lon"), box))
