"""Ingest jobs: dumps, registry and census blocks, up to georeferenced rows.

Each job takes a session and a dataset folder and returns a DataFrame.  Jobs
that write (the observation table, the vendor CSV) do so under a fresh folder
of the shared work folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.functions.coords import in_box, is_decimal_text, parse_decimal
from apsight.functions.geometry import make_point as point_of
from apsight.functions.geometry import point_wkt as wkt_of
from apsight.operators.neighbors import nearest_edge_join
from apsight.operators.spatial import point_in_polygon_join as pip_join
from apsight.operators.vendors import normalized_vendor_join as norm_join
from apsight.operators.vendors import split_mac, vendor_join as exact_join
from apsight.plans.georeference import GEOREFERENCE_COLUMNS, georeference as georef_rows
from apsight.operators.preview import preview as top_rows
from apsight.plans.inputs import Dataset
from apsight.session import join_dimension, run_folder
from apsight.settings import CENTRE_BOX, CITY_BOX, BoundingBox
from apsight.sources import blocks as blk
from apsight.sources import by_place
from apsight.sources import dumps as dmp
from apsight.sources import registry as reg


def scan_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The three dumps stacked by column name as text, with the snapshot year."""
    return dmp.scan_snapshots(spark, Dataset(spark, folder).dumps())


def harmonize_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The 2017 dump aligned to the later layout."""
    legacy = [d for d in Dataset(spark, folder).dumps() if d.legacy][0]
    return dmp.harmonize_schema(dmp.read_dump(spark, legacy))


def pad_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layouts stacked by name, missing columns null."""
    return dmp.pad_missing_columns(spark, Dataset(spark, folder).dumps())


def drop_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked dumps without ``updated`` and ``data``."""
    return dmp.drop_provenance(scan_snapshots(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 2019 dump with whole-row duplicates removed."""
    d2019 = Dataset(spark, folder).dumps((2019,))[0]
    return dmp.distinct_rows(dmp.read_dump(spark, d2019))


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The dumps pooled by position, deduplicated, without provenance columns."""
    return dmp.union_snapshots(spark, Dataset(spark, folder).dumps())


def snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated observations written partitioned by snapshot and read back.

    Each dump is written separately with dynamic partition overwrite, so a
    rerun of one dump replaces its partition; the quarantine of unusable
    coordinates is written beside the table.
    """
    ds = Dataset(spark, folder)
    target = run_folder(spark, "observations")
    for dump in ds.dumps():
        valid, quarantine = dmp.snapshot_ingest(spark, [dump])
        dmp.write_observations(valid, f"{target}/table")
        quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "snapshot"
        ).parquet(f"{target}/quarantine")
    return dmp.read_observations(spark, f"{target}/table")


def stored_box_query(spark: SparkSession, folder: str, box: BoundingBox = CENTRE_BOX) -> DataFrame:
    """Valid observations in a small part of the city, read from a table stored by place."""
    path = run_folder(spark, "observations-by-place")
    observations, _ = dmp.snapshot_ingest(spark, Dataset(spark, folder).dumps())
    by_place.store_by_place(observations, path)
    return by_place.read_box(spark.read.schema(observations.schema).parquet(path), box)


def snapshot_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows rejected for unusable coordinates, with their original texts and the reason."""
    _, quarantine = dmp.snapshot_ingest(spark, Dataset(spark, folder).dumps())
    return quarantine.select("snapshot", "id", "lat", "lon", "reason")


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty distinct rows of the pooled dumps, in full."""
    columns = ["id", "bssid", "lat", "lon", "updated", "data"]
    return top_rows(scan_snapshots(spark, folder).select(*columns).distinct(), columns)


def bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations inside the city box, edges included."""
    observations, _ = dmp.snapshot_ingest(spark, Dataset(spark, folder).dumps())
    return dmp.bbox_filter(observations, CITY_BOX)


def _in_box(spark: SparkSession, folder: str) -> DataFrame:
    return bbox_filter(spark, folder)


def mac_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor prefix of every dump row: the MAC text without its last six characters."""
    rows = split_mac(scan_snapshots(spark, folder))
    return rows.select("snapshot", "id", "bssid", "oui")


def mac_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Device part of every dump row: characters seven onward, length minus six."""
    rows = split_mac(scan_snapshots(spark, folder))
    return rows.select("snapshot", "id", "bssid", "nic")


def make_point(spark: SparkSession, folder: str) -> DataFrame:
    """In-box observations with one labelled point column instead of lat and lon."""
    rows = _in_box(spark, folder)
    return rows.select("snapshot", "id", "bssid", point_of(F.col("lon"), F.col("lat")))


def point_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """In-box observations with their point as six-decimal WKT text."""
    rows = _in_box(spark, folder)
    return rows.select("snapshot", "id", "lat", "lon", wkt_of(F.col("lon"), F.col("lat")).alias("wkt"))


def scan_vendor_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry lines carrying an assignment marker."""
    return reg.scan_vendor_registry(Dataset(spark, folder).registry_lines())


def registry_line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment lines split into prefix and vendor name."""
    return reg.registry_line_split(scan_vendor_registry(spark, folder))


def registry_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One row per prefix, from its latest listing in the file."""
    return reg.registry_last_wins(registry_line_split(spark, folder))


def vendor_registry_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prefix-to-vendor lookup and write it as a headerless CSV."""
    return reg.vendor_registry_build(Dataset(spark, folder).registry_lines(), run_folder(spark, "vendors_csv"))


def sink_vendor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup CSV (twice, in overwrite mode) and read it back."""
    path = run_folder(spark, "vendors_csv")
    lookup = Dataset(spark, folder).lookup()
    reg.sink_vendor_csv(lookup, path)
    reg.sink_vendor_csv(lookup, path)
    return reg.scan_vendor_csv(spark, path)


def scan_vendor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the lookup CSV written from the registry."""
    path = run_folder(spark, "vendors_csv")
    reg.sink_vendor_csv(Dataset(spark, folder).lookup(), path)
    return reg.scan_vendor_csv(spark, path)


def scan_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """The census-block layer with its declared schema."""
    return Dataset(spark, folder).blocks()


def polygon_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Block id, raw commune name, zone, block code and rings."""
    return blk.polygon_attributes(Dataset(spark, folder).blocks())


def census_block_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with closed rings and bounding boxes, ready for the spatial join."""
    layer, _ = blk.census_block_layer(Dataset(spark, folder).blocks())
    return layer.select(
        "block_id", "commune", "commune_code", "zone", "block", "rings", "min_x", "max_x", "min_y", "max_y"
    )


def blocks_without_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks without a polygon, which no point can match."""
    _, rejected = blk.census_block_layer(Dataset(spark, folder).blocks())
    return rejected


def vendor_join(spark: SparkSession, folder: str) -> DataFrame:
    """In-box observations with their registered vendor; unknown prefixes dropped."""
    rows = split_mac(_in_box(spark, folder))
    out = exact_join(rows, Dataset(spark, folder).lookup())
    return out.select("snapshot", "id", "bssid", "lat", "lon", "oui", "nic", "vendor")


def normalized_vendor_join(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor join on normalised MAC text."""
    out = norm_join(_in_box(spark, folder), Dataset(spark, folder).lookup())
    return out.select("snapshot", "id", "bssid", "lat", "lon", "norm_bssid", "oui", "nic", "vendor")


def point_in_polygon_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-box observation paired with every block that strictly contains it."""
    ds = Dataset(spark, folder)
    pts = _in_box(spark, folder).withColumn("point", point_of(F.col("lon"), F.col("lat")))
    out = pip_join(pts, ds.layer(), "point", "inner", attributes=("block_id",))
    return out.select("snapshot", "id", "bssid", "lat", "lon", "block_id")


def georeference(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor and census block attached to every valid in-city observation."""
    return georef_rows(Dataset(spark, folder)).select(*GEOREFERENCE_COLUMNS)


def _lost(spark: SparkSession, folder: str) -> DataFrame:
    """In-box rows that don't georeference, with their vendor if known and the reason.

    Rows of unknown vendors have no point and so match no block; one anti-join leaves them and
    the points outside every block.
    """
    ds = Dataset(spark, folder)
    rows = join_dimension(split_mac(_in_box(spark, folder)), ds.lookup().select("oui", "vendor"), "oui", "left")
    point = F.when(F.col("vendor").isNotNull(), point_of(F.col("lon"), F.col("lat")))
    lost = pip_join(rows.withColumn("point", point), ds.layer(), "point", "left_anti")
    reason = F.when(F.col("vendor").isNull(), "unknown_vendor").otherwise("outside_blocks")
    return lost.select("snapshot", "id", "bssid", "lat", "lon", "vendor", reason.alias("reason"))


def unmatched_observations(spark: SparkSession, folder: str) -> DataFrame:
    """In-box observations lost by the joins, with the reason."""
    return _lost(spark, folder).drop("vendor")


def nearest_block_join(spark: SparkSession, folder: str, reach: float = 50.0) -> DataFrame:
    """Observations outside every block, with the block whose edge is nearest, up to ``reach`` metres away."""
    outside = _lost(spark, folder).filter(F.col("reason") == "outside_blocks")
    found = nearest_edge_join(outside, Dataset(spark, folder).layer(), reach)
    return found.select("snapshot", "id", "bssid", "lat", "lon", "vendor", "block_id", "distance_m")


def _raw_counts(spark: SparkSession, dump: dmp.Dump) -> DataFrame:
    """One row for a dump: its rows, distinct rows, and those that fail each check of their coordinates.

    Repeats are judged on all columns of the dump's own layout.
    """
    raw = dmp.read_dump(spark, dump)
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    usable = is_decimal_text(F.col("lat")) & is_decimal_text(F.col("lon"))
    inside = in_box(parse_decimal(F.col("lat")), parse_decimal(F.col("lon")), CITY_BOX)
    count = lambda these: F.sum(F.when(these, F.col("n")))
    return distinct.agg(
        F.lit(dump.snapshot).alias("snapshot"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("_n_distinct"),
        count(~usable).alias("n_invalid_coord"),
        count(usable & ~inside).alias("n_outside_box"),
        count(inside).alias("_n_in_box"),
    ).filter("n_rows > 0")


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump: raw rows, repeats, and how many rows stop at each stage.

    Each dump is read twice: for its own rows, and for those that the joins lose.
    """
    lost = _lost(spark, folder).groupBy("snapshot").agg(
        F.count_if(F.col("reason") == "unknown_vendor").alias("n_unknown_vendor"),
        F.count_if(F.col("reason") == "outside_blocks").alias("n_outside_blocks"),
    )
    counted = reduce(DataFrame.union, [_raw_counts(spark, d) for d in Dataset(spark, folder).dumps()])
    out = counted.join(lost, "snapshot", "left")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "snapshot",
        zero("n_rows").alias("n_rows"),
        (zero("n_rows") - zero("_n_distinct")).alias("n_repeated"),
        zero("n_invalid_coord").alias("n_invalid_coord"),
        zero("n_outside_box").alias("n_outside_box"),
        zero("n_unknown_vendor").alias("n_unknown_vendor"),
        zero("n_outside_blocks").alias("n_outside_blocks"),
        (zero("_n_in_box") - zero("n_unknown_vendor") - zero("n_outside_blocks")).alias("n_matched"),
    )
