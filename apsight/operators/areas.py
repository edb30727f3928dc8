"""Area-level vendor counts, shares, roll-ups and changes between snapshots.

A *network* is a distinct ``bssid`` (exact text): repeated rows and repeated
sightings of a device count once per area and snapshot.  Because each prefix
has one vendor, vendors partition an area's networks, so an area's total is
the sum of its per-vendor distinct counts; totals are therefore window sums
over already-aggregated rows, never a second pass over the facts.

Input rows are georeferenced observations with ``snapshot``, ``bssid``,
``vendor``, ``block_id``, ``commune_code`` and ``zone``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apsight.functions.geometry import great_circle
from apsight.session import shuffle_partitions
from apsight.settings import AFTER, BEFORE, TRACKED_VENDORS

# Area hierarchy from coarse to fine: each level adds its key to the parent's.
LEVELS = (
    ("city", ()),
    ("commune", ("commune_code",)),
    ("zone", ("commune_code", "zone")),
    ("block", ("commune_code", "zone", "block_id")),
)


def area_vendor_count(georef: DataFrame) -> DataFrame:
    """Distinct networks per (snapshot, block, vendor), with the block's codes.

    The count is planned as a partial aggregate on (keys, bssid) before the
    shuffle, so a device seen thousands of times is one row per block early on.
    """
    return georef.groupBy("snapshot", "block_id", "commune_code", "zone", "block", "vendor").agg(
        F.count_distinct("bssid").alias("n_networks")
    )


def with_area_share(counts: DataFrame, area: list[str], n: str = "n_networks") -> DataFrame:
    """Add ``n_area`` (the area's distinct networks) and ``share = n / n_area``."""
    w = Window.partitionBy(*area)
    return counts.withColumn("n_area", F.sum(n).over(w)).withColumn(
        "share", F.try_divide(F.col(n).cast("double"), F.col("n_area").cast("double"))
    )


def area_vendor_share(georef: DataFrame) -> DataFrame:
    """Each vendor's share of the block's distinct networks, per snapshot."""
    return with_area_share(area_vendor_count(georef), ["snapshot", "block_id"])


def area_rollup(georef: DataFrame) -> DataFrame:
    """Counts and shares at city, commune, zone and block level.

    Every grouping set carries snapshot and vendor; a device in several blocks counts once at
    each coarser level. Each device's blocks are put in order of their areas, and it counts for
    a level in the first of its blocks there. So the facts are grouped by block once, and the
    coarser levels are sums over that small table.
    """
    keys = ["commune_code", "zone", "block_id"]
    networks = georef.select("snapshot", "vendor", *keys, "bssid").distinct()
    blocks = Window.partitionBy("snapshot", "vendor", "bssid").orderBy(*keys)

    def first(*area: str) -> F.Column:
        here = F.struct(F.lit(True), *area)
        return ~here.eqNullSafe(F.lag(here).over(blocks)) & F.col("bssid").isNotNull()

    firsts = {f"_n_{level}": first(*area) for level, area in LEVELS[:-1]} | {"_n_block": F.col("bssid").isNotNull()}
    # Few networks share both block and vendor, so counting before the move would save little. The number of
    # partitions is given, since small parts put together would take much memory once they are unpacked and counted.
    placed = networks.withColumns(firsts).drop("bssid").repartition(shuffle_partitions(georef), "snapshot", "vendor", *keys)
    counts = placed.groupBy("snapshot", "vendor", *keys).agg(*[F.count_if(c).alias(c) for c in firsts])
    sets = [[F.col("snapshot"), F.col("vendor"), *[F.col(k) for k in lk]] for _, lk in LEVELS]
    grouped = counts.groupingSets(sets, "snapshot", "vendor", *keys).agg(
        *[F.sum(c).alias(c) for c in firsts],
        F.grouping("commune_code").alias("_g_commune"),
        F.grouping("zone").alias("_g_zone"),
        F.grouping("block_id").alias("_g_block"),
    )
    level = (
        F.when(F.col("_g_commune") == 1, "city")
        .when(F.col("_g_zone") == 1, "commune")
        .when(F.col("_g_block") == 1, "zone")
        .otherwise("block")
    )
    n = F.coalesce(*[F.when(F.col("level") == name, F.col(f"_n_{name}")) for name, _ in LEVELS])
    grouped = grouped.withColumn("level", level).withColumn("n_networks", n)
    out = with_area_share(grouped, ["level", "snapshot", "commune_code", "zone", "block_id"])
    return out.select(
        "level", "snapshot", "commune_code", "zone", "block_id", "vendor", "n_networks", "n_area", "share"
    )


def _pivot_snapshots(counts: DataFrame, keys: list[str], before: int, after: int) -> DataFrame:
    """Put the before/after counts of each key side by side (0 when absent)."""
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("snapshot") == before, F.col("n_networks"))), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum(F.when(F.col("snapshot") == after, F.col("n_networks"))), F.lit(0)).alias("n_after"),
    )


def area_count_change(georef: DataFrame, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Signed change of each vendor's network count per block between two snapshots."""
    counts = (
        georef.filter(F.col("snapshot").isin(before, after))
        .groupBy("snapshot", "block_id", "vendor")
        .agg(F.count_distinct("bssid").alias("n_networks"))
    )
    pivoted = _pivot_snapshots(counts, ["block_id", "vendor"], before, after)
    return pivoted.withColumn("change", F.col("n_after") - F.col("n_before")).select(
        "block_id", "vendor", F.col("n_before").cast("long"), F.col("n_after").cast("long"),
        F.col("change").cast("long"),
    )


def area_share_change(georef: DataFrame, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Change of each vendor's share of networks per census zone between two snapshots.

    A share is 0 when the vendor is absent from a zone that has networks, and
    null when the zone has none in that snapshot.
    """
    zone = ["commune_code", "zone"]
    counts = (
        georef.filter(F.col("snapshot").isin(before, after))
        .groupBy("snapshot", *zone, "vendor")
        .agg(F.count_distinct("bssid").alias("n_networks"))
    )
    pivoted = _pivot_snapshots(counts, [*zone, "vendor"], before, after)
    w = Window.partitionBy(*zone)
    out = pivoted.withColumn("total_before", F.sum("n_before").over(w)).withColumn(
        "total_after", F.sum("n_after").over(w)
    )
    share_before = F.when(F.col("total_before") > 0, F.col("n_before") / F.col("total_before"))
    share_after = F.when(F.col("total_after") > 0, F.col("n_after") / F.col("total_after"))
    return out.select(
        *zone, "vendor",
        F.col("n_before").cast("long"), F.col("n_after").cast("long"),
        F.col("total_before").cast("long"), F.col("total_after").cast("long"),
        share_before.alias("share_before"), share_after.alias("share_after"),
        (share_after - share_before).alias("share_change"),
    )


def commune_names(layer: DataFrame) -> DataFrame:
    """One trimmed name per commune code, from the block layer (a dimension)."""
    return layer.groupBy("commune_code").agg(F.max("commune").alias("commune"))


def commune_vendor_change(
    georef: DataFrame,
    before: int = BEFORE,
    after: int = AFTER,
    vendors: tuple[str, ...] = tuple(v.name for v in TRACKED_VENDORS),
    names: DataFrame | None = None,
) -> DataFrame:
    """Per commune and tracked vendor: network counts, shares and their change.

    One row per commune seen in either snapshot times each tracked vendor.
    The facts are reduced to per-(commune, snapshot, vendor) distinct counts;
    everything after that works on a table of communes x vendors.  ``names``
    maps commune codes to names (see :func:`commune_names`); without it the
    names are read from the rows.
    """
    counts = (
        georef.filter(F.col("snapshot").isin(before, after))
        .groupBy("commune_code", "snapshot", "vendor")
        .agg(F.count_distinct("bssid").alias("n"))
    )
    # The commune name is an attribute of the code; taking it from the block
    # dimension keeps string aggregates off the fact rows.
    if names is None:
        names = commune_names(georef.select("commune_code", "commune").distinct())

    def total(snap: int, vendor: str | None = None) -> F.Column:
        cond = F.col("snapshot") == snap
        if vendor is not None:
            cond = cond & (F.col("vendor") == F.lit(vendor))
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    per_commune = counts.groupBy("commune_code").agg(
        total(before).alias("total_before"),
        total(after).alias("total_after"),
        F.array(
            *[
                F.struct(
                    F.lit(v).alias("vendor"),
                    total(before, v).alias("count_before"),
                    total(after, v).alias("count_after"),
                )
                for v in vendors
            ]
        ).alias("_v"),
    )
    rows = per_commune.join(names, "commune_code", "left").select(
        "commune_code", "commune", "total_before", "total_after", F.inline("_v")
    )
    share_b = F.try_divide(F.col("count_before").cast("double"), F.col("total_before").cast("double"))
    share_a = F.try_divide(F.col("count_after").cast("double"), F.col("total_after").cast("double"))
    return rows.select(
        "commune_code", "commune", "vendor",
        F.col("count_before").alias(f"count_{before}"),
        F.col("count_after").alias(f"count_{after}"),
        F.col("total_before").alias(f"total_{before}"),
        F.col("total_after").alias(f"total_{after}"),
        share_b.alias(f"share_{before}"),
        share_a.alias(f"share_{after}"),
        (F.col("count_after") - F.col("count_before")).alias("count_change"),
        (share_a - share_b).alias("share_change"),
    )


def top_vendors_per_area(georef: DataFrame, area: list[str], k: int = 5) -> DataFrame:
    """The ``k`` vendors with most distinct networks per (snapshot, area).

    Ties go to the vendor name in ascending code-point order; ranks have no
    gaps.  Windows run over aggregated (area, vendor) rows, never over facts.
    """
    counts = georef.groupBy("snapshot", *area, "vendor").agg(F.count_distinct("bssid").alias("n_networks"))
    part = Window.partitionBy("snapshot", *area)
    ranked = counts.withColumn("_total", F.sum("n_networks").over(part)).withColumn(
        "rank", F.row_number().over(part.orderBy(F.desc("n_networks"), F.asc("vendor")))
    )
    return ranked.filter(F.col("rank") <= k).select(
        "snapshot", *area, F.col("rank").cast("int"), "vendor", "n_networks",
        (F.col("n_networks") / F.col("_total")).alias("share"),
    )


def approx_distinct_networks(georef: DataFrame, area: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct networks per (snapshot, area).

    Sketches merge map-side, so repeated rows and hot devices cost nothing
    extra; ``rsd`` is the relative standard error of the estimate.
    """
    return georef.groupBy("snapshot", *area).agg(
        F.approx_count_distinct("bssid", rsd).cast("double").alias("approx_networks")
    )


def moved_devices(georef: DataFrame, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Devices present in both snapshots whose sorted set of blocks differs.

    Rows are first reduced to distinct (bssid, snapshot, block) triples, so a
    mobile device contributes one entry per block it touched, bounded by the
    number of blocks, before its arrays are built.
    """
    # The vendor follows from the MAC prefix, so it is a grouping key, not an aggregate.
    triples = (
        georef.filter(F.col("snapshot").isin(before, after))
        .select("bssid", "vendor", "snapshot", "block_id")
        .distinct()
    )
    per_device = triples.groupBy("bssid", "vendor").agg(
        F.array_sort(F.collect_set(F.when(F.col("snapshot") == before, F.col("block_id")))).alias(f"blocks_{before}"),
        F.array_sort(F.collect_set(F.when(F.col("snapshot") == after, F.col("block_id")))).alias(f"blocks_{after}"),
    )
    return per_device.filter(
        (F.size(f"blocks_{before}") > 0)
        & (F.size(f"blocks_{after}") > 0)
        & (F.col(f"blocks_{before}") != F.col(f"blocks_{after}"))
    )


def level_changes(rollup: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Count and share change of each vendor between pairs of snapshots of an area roll-up.

    All pairs come from one table with a count per snapshot, so the roll-up is read and moved once.
    Area totals are window sums over the (area, vendor) rows.  Shares are null where the area
    has no network in that snapshot, and 0 where only the vendor is absent.
    """
    area = ["level", "commune_code", "zone", "block_id"]
    snapshots = sorted({s for pair in pairs for s in pair})
    # Null where the vendor has no row in that snapshot.
    counts = [F.sum(F.when(F.col("snapshot") == s, F.col("n_networks"))).alias(f"_n_{s}") for s in snapshots]
    placed = rollup.filter(F.col("snapshot").isin(*snapshots)).repartition(shuffle_partitions(rollup), *area)
    w = Window.partitionBy(*area)
    counted = placed.groupBy(*area, "vendor").agg(*counts).withColumns({f"_total_{s}": F.sum(f"_n_{s}").over(w) for s in snapshots})
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    changes = [
        F.when(
            F.coalesce(f"_n_{before}", f"_n_{after}").isNotNull(),
            F.struct(
                F.lit(before).alias("before"), F.lit(after).alias("after"),
                count(f"_n_{before}").alias("n_before"), count(f"_n_{after}").alias("n_after"),
                count(f"_total_{before}").alias("total_before"), count(f"_total_{after}").alias("total_after"),
            ),
        )
        for before, after in pairs
    ]
    out = counted.select(*area, "vendor", F.inline(F.array_compact(F.array(*changes))))
    share_before = F.when(F.col("total_before") > 0, F.col("n_before") / F.col("total_before"))
    share_after = F.when(F.col("total_after") > 0, F.col("n_after") / F.col("total_after"))
    return out.select(
        "before", "after", *area, "vendor", "n_before", "n_after", "total_before", "total_after",
        (F.col("n_after") - F.col("n_before")).alias("count_change"),
        share_before.alias("share_before"), share_after.alias("share_after"),
        (share_after - share_before).alias("share_change"),
    )


def area_level_change(georef: DataFrame, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Count and share change of each vendor between two snapshots at every area level."""
    changes = level_changes(area_rollup(georef.filter(F.col("snapshot").isin(before, after))), [(before, after)])
    columns = ["level", "commune_code", "zone", "block_id", "vendor", "n_before", "n_after", "total_before", "total_after"]
    return changes.select(*columns, "share_before", "share_after", "count_change", "share_change")


def vendor_changes(georef: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """The changes of :func:`level_changes` for several pairs of snapshots, from one roll-up."""
    return level_changes(area_rollup(georef), pairs)


def mobile_networks(observations: DataFrame, span: float = 1000.0) -> DataFrame:
    """Networks whose positions in one snapshot span more than ``span`` metres.

    ``span_m`` is the great-circle distance between the corners of the network's extent.  Rows
    are first reduced to distinct positions, so repeated sightings cost little.
    """
    spots = observations.filter("bssid is not null").groupBy("snapshot", "bssid", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    extent = spots.groupBy("snapshot", "bssid").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        great_circle(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon")).alias("span_m"),
    )
    return extent.filter(F.col("span_m") > span)
