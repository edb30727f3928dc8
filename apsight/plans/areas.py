"""Area jobs: each takes a session and a dataset folder and returns a DataFrame.

Jobs that compare two dumps take them as ``before`` and ``after``.  They georeference the dumps they need and reduce them with the operators of
:mod:`apsight.operators.areas` and :mod:`apsight.operators.area_features`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.operators import area_features as feat
from apsight.operators import areas as ops
from apsight.operators import overlap, regions, shares
from apsight.operators.neighbors import nearest_areas
from apsight.plans.georeference import georeference
from apsight.plans.inputs import Dataset
from apsight.session import run_folder
from apsight.settings import AFTER, BEFORE, CITY_BOX, TRACKED_VENDORS
from apsight.sources.dumps import bbox_filter, snapshot_ingest
from apsight.sources.geojson import with_multipolygon, write_features

DUMP_PAIRS = ((2017, 2018), (2018, 2019), (2017, 2019))
TRACKED = [v.name for v in TRACKED_VENDORS]


def area_vendor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct networks of each vendor per census block and snapshot."""
    out = ops.area_vendor_count(georeference(Dataset(spark, folder)))
    return out.select("snapshot", "block_id", "commune_code", "zone", "block", "vendor", "n_networks")


def area_vendor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's share of a block's distinct networks, per snapshot."""
    out = ops.area_vendor_share(georeference(Dataset(spark, folder)))
    return out.select(
        "snapshot", "block_id", "commune_code", "zone", "block", "vendor", "n_networks", "n_area", "share"
    )


def area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor counts and shares at city, commune, zone and block level."""
    return ops.area_rollup(georeference(Dataset(spark, folder)))


def area_count_change(spark: SparkSession, folder: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Signed change of each vendor's network count per block between two dumps."""
    ds = Dataset(spark, folder)
    return ops.area_count_change(georeference(ds, (before, after)), before, after)


def area_share_change(spark: SparkSession, folder: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Change of each vendor's share of networks per census zone between two dumps."""
    ds = Dataset(spark, folder)
    return ops.area_share_change(georeference(ds, (before, after)), before, after)


def commune_vendor_change(
    spark: SparkSession,
    folder: str,
    before: int = BEFORE,
    after: int = AFTER,
    vendors: tuple[str, ...] = tuple(v.name for v in TRACKED_VENDORS),
) -> DataFrame:
    """Per commune and listed vendor: how counts and shares changed between two dumps."""
    ds = Dataset(spark, folder)
    names = ops.commune_names(ds.layer())
    return ops.commune_vendor_change(georeference(ds, (before, after)), before, after, vendors, names)


def top_vendors_per_commune(spark: SparkSession, folder: str) -> DataFrame:
    """The five vendors with most distinct networks per commune and snapshot."""
    return ops.top_vendors_per_area(georeference(Dataset(spark, folder)), ["commune_code"], 5)


def approx_distinct_networks_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct networks per commune and snapshot (HyperLogLog++)."""
    return ops.approx_distinct_networks(georeference(Dataset(spark, folder)), ["commune_code"])


def area_size_mix_features(spark: SparkSession, folder: str) -> DataFrame:
    """Size and vendor-mix features per block and snapshot, Cisco as focus."""
    return feat.area_size_mix_features(georeference(Dataset(spark, folder)))


def area_turnover_features(spark: SparkSession, folder: str, before: int = 2017, after: int = 2018) -> DataFrame:
    """Device turnover per block between two dumps."""
    ds = Dataset(spark, folder)
    return feat.area_turnover_features(georeference(ds, (before, after)), before, after)


def area_position_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of network positions per block and snapshot."""
    return feat.area_position_features(georeference(Dataset(spark, folder)))


def area_parent_features(spark: SparkSession, folder: str) -> DataFrame:
    """Block versus commune: size share and Cisco share relative to the parent."""
    return feat.area_parent_features(georeference(Dataset(spark, folder)))


def area_label(spark: SparkSession, folder: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Per block: does Cisco's network count change between two dumps?"""
    ds = Dataset(spark, folder)
    return feat.area_label(georeference(ds, (before, after)), before, after)


def moved_access_points(spark: SparkSession, folder: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Devices georeferenced in both dumps whose set of containing blocks changed."""
    ds = Dataset(spark, folder)
    return ops.moved_devices(georeference(ds, (before, after)), before, after)


def area_level_change(spark: SparkSession, folder: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Count and share change of each vendor between two dumps, at city, commune, zone and block level."""
    ds = Dataset(spark, folder)
    return ops.area_level_change(georeference(ds, (before, after)), before, after)


def vendor_change_between_dumps(
    spark: SparkSession, folder: str, pairs: tuple[tuple[int, int], ...] = DUMP_PAIRS
) -> DataFrame:
    """Every vendor's count and share change between pairs of dumps, at every area level in one table."""
    snapshots = tuple(sorted({s for pair in pairs for s in pair}))
    return ops.vendor_changes(georeference(Dataset(spark, folder), snapshots), list(pairs))


def area_neighbor_features(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Networks and Cisco share in the ``k`` blocks nearest to each block, per snapshot."""
    ds = Dataset(spark, folder)
    return feat.area_neighbor_features(georeference(ds), nearest_areas(ds.layer(), k))


def mobile_access_points(spark: SparkSession, folder: str, span: float = 1000.0) -> DataFrame:
    """Networks that move more than ``span`` metres within a dump, such as routers on buses."""
    observations, _ = snapshot_ingest(spark, Dataset(spark, folder).dumps())
    return ops.mobile_networks(bbox_filter(observations, CITY_BOX), span)


def network_overlap_estimates(
    spark: SparkSession, folder: str, pairs: tuple[tuple[int, int], ...] = DUMP_PAIRS
) -> DataFrame:
    """Estimated networks kept, new and gone between dumps per area, from stored summaries of the blocks."""
    path = run_folder(spark, "network-summaries")
    overlap.network_summaries(georeference(Dataset(spark, folder))).write.parquet(path)
    return overlap.overlap_estimates(spark.read.parquet(path), list(pairs))


def significant_vendor_changes(spark: SparkSession, folder: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Changes of vendors' shares per census zone, tested against chance."""
    return shares.significant_changes(georeference(Dataset(spark, folder), (before, after)), before, after)


def smoothed_vendor_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked vendors' shares per block and dump, drawn towards those of the surrounding areas."""
    return shares.smoothed_shares(georeference(Dataset(spark, folder)), TRACKED)


def vendor_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Connected regions of blocks where a tracked vendor is unusually strong, per dump."""
    ds = Dataset(spark, folder)
    # Read for the shares and again for the regions' networks.
    georef = georeference(ds).select("snapshot", "vendor", "commune_code", "zone", "block_id", "bssid").distinct()
    return regions.vendor_regions(georef.checkpoint(eager=True), ds.layer(), TRACKED)


def block_map_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every census block with the change in Cisco's network count from 2018 to 2019, as GeoJSON.

    The features are written to ``target``, a new folder, or else to this session's work folder.
    """
    ds = Dataset(spark, folder)
    counts = feat.area_label(georeference(ds, (BEFORE, AFTER)), BEFORE, AFTER).drop("label")
    blocks = with_multipolygon(ds.layer()).select("block_id", "commune", "geometry").join(counts, "block_id", "left")
    before, after = [F.coalesce(F.col(f"count_{year}"), F.lit(0)) for year in (BEFORE, AFTER)]
    blocks = blocks.select(
        "block_id", "commune", before.alias(f"count_{BEFORE}"), after.alias(f"count_{AFTER}"), (after - before).alias("count_change"), "geometry"
    ).checkpoint()
    write_features(blocks, target or run_folder(spark, "block-map"))
    return blocks.withColumn("geometry", F.to_json("geometry"))
