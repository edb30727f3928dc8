"""Networks kept, new and gone between snapshots, estimated from small stored summaries.

A summary is a theta sketch of a block's networks: the smallest hashes, a few thousand at most.
Summaries merge to those of larger areas and can be intersected, so any two snapshots are
compared at any area level without reading observations again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.operators.areas import LEVELS

# Up to 2**12 networks a summary is exact; beyond that, an estimate is off by about 1.6 % of the area's networks.
LOG_ENTRIES = 12


def network_summaries(georef: DataFrame) -> DataFrame:
    """One ``summary`` of the distinct networks per snapshot and block."""
    return georef.groupBy("snapshot", "commune_code", "zone", "block_id").agg(
        F.theta_sketch_agg("bssid", LOG_ENTRIES).alias("summary")
    )


def overlap_estimates(summaries: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Estimated networks before, after, in both, new and gone, per pair of snapshots and area.

    Areas are the city, communes, zones and blocks; those without a network in either snapshot
    have no row.
    """
    keys = ["commune_code", "zone", "block_id"]
    found = None
    for name, level in LEVELS:
        absent = [F.lit(None).cast(summaries.schema[k].dataType).alias(k) for k in keys if k not in level]
        merged = summaries.groupBy("snapshot", *level).agg(F.theta_union_agg("summary", LOG_ENTRIES).alias("summary"))
        merged = merged.select("*", *absent).select("snapshot", F.lit(name).alias("level"), *keys, "summary")
        found = merged if found is None else found.unionByName(merged)
    roles = F.array(*[
        F.struct(F.lit(b).alias("before"), F.lit(a).alias("after"), F.lit(s).alias("of"))
        for b, a in pairs for s in (b, a)
    ])
    dealt = found.select("*", F.explode(F.filter(roles, lambda r: r["of"] == F.col("snapshot"))).alias("pair"))
    side = lambda s: F.any_value(F.when(F.col("snapshot") == F.col(f"pair.{s}"), F.col("summary")), True)
    both = dealt.groupBy("pair.before", "pair.after", "level", *keys).agg(side("before").alias("b"), side("after").alias("a"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    some = lambda value, other: F.coalesce(value, other, F.lit(0.0))
    b, a = F.col("b"), F.col("a")
    return both.select(
        "before", "after", "level", *keys,
        some(size(b), F.lit(0.0)).alias("n_before"),
        some(size(a), F.lit(0.0)).alias("n_after"),
        some(size(F.theta_intersection(b, a)), F.lit(0.0)).alias("n_kept"),
        some(size(F.theta_difference(a, b)), size(a)).alias("n_new"),
        some(size(F.theta_difference(b, a)), size(b)).alias("n_gone"),
    )
