"""Vendor shares that chance doesn't distort: smoothed for small blocks, and tested for change."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apsight.operators.areas import LEVELS, area_rollup
from apsight.operators.encoding import global_row_number

# Distinct p-values that are put in order in one task.
RANKED_TOGETHER = 1_000_000


def smoothed_shares(georef: DataFrame, vendors: list[str]) -> DataFrame:
    """Each vendor's share per block, drawn towards its zone, commune and city.

    One weight per snapshot, vendor and level says how much areas differ beyond what chance
    explains; at 0 an area takes the share of the area above it, at 1 it keeps its own. Large
    areas hardly move.
    """
    rollup = area_rollup(georef).checkpoint(eager=True)
    group = ["snapshot", "vendor"]
    sizes = rollup.select("level", "snapshot", "commune_code", "zone", "block_id", F.col("n_area")).distinct()
    sizes = sizes.withColumn("vendor", F.explode(F.array(*map(F.lit, vendors))))
    above, above_keys = None, ()
    for level, keys in LEVELS:
        area = sizes.filter(F.col("level") == level).select(*group, *keys, "n_area")
        own = rollup.filter(F.col("level") == level).select(*group, *keys, "n_networks")
        rows = area.join(own, [*group, *keys], "left").fillna(0, ["n_networks"])
        n, total, m = F.col("n_networks"), F.col("n_area"), F.col("m")
        if above is None:
            above = rows.select(*group, (n / total).alias("smoothed"))
            continue
        rows = rows.join(above.withColumnRenamed("smoothed", "m"), [*group, *above_keys])
        spread = F.sum(total * F.pow(n / total - m, F.lit(2.0)) - m * (1 - m))
        chance = F.sum(m * (1 - m) * (total - 1))
        weights = rows.groupBy(*group).agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(spread, chance), F.lit(0.0)))).alias("r"))
        r = F.col("r")
        # One weight per snapshot and vendor.
        rows = rows.join(F.broadcast(weights), group).withColumn("smoothed", (r * n + (1 - r) * m) / (r * total + 1 - r))
        # The levels below read this one twice.
        rows = rows.checkpoint(eager=True)
        above, above_keys = rows.select(*group, *keys, "smoothed"), keys
    return rows.select(
        "snapshot", "block_id", "vendor", "n_networks", "n_area", (n / total).alias("share"),
        m.alias("zone_share"), F.col("smoothed").alias("smoothed_share"),
    )


def chance_of_split(new: int, drawn: int, total_new: int, total_gone: int) -> float:
    """Two-sided chance of ``new`` new networks among ``drawn`` of ``total_new`` new and ``total_gone`` gone ones."""
    low, high = max(0, drawn - total_gone), min(drawn, total_new)
    k = np.arange(low, high, dtype=float)
    # Each count's chance relative to the one before it.
    steps = np.log(total_new - k) + np.log(drawn - k) - np.log(k + 1) - np.log(total_gone - drawn + k + 1)
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    weight = np.exp(weight - weight.max())
    at = new - low
    return float(min(1.0, 2 * min(weight[: at + 1].sum(), weight[at:].sum()) / weight.sum()))


def adjusted_chances(rows: DataFrame) -> DataFrame:
    """Add ``adjusted_p``: ``p_value`` corrected for the number of rows (Benjamini and Hochberg).

    The values are ranked across the cluster; no task holds all of them.
    """
    ranked = global_row_number(rows.select("p_value"), ["p_value"], "place")
    total = rows.count()
    levels = ranked.groupBy("p_value").agg((F.max("place") + 1).alias("k"))
    levels = levels.withColumn("limit", F.col("p_value") * total / F.col("k")).withColumn("part", F.floor(F.col("k") / RANKED_TOGETHER))
    levels = levels.checkpoint(eager=True)
    parts = levels.groupBy("part").agg(F.min("limit").alias("limit"))
    # One row for each million of ranks.
    later = parts.withColumn("later", F.min("limit").over(Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)))
    inside = F.min("limit").over(Window.partitionBy("part").orderBy(F.desc("p_value")))
    found = levels.withColumn("inside", inside).join(F.broadcast(later.select("part", "later")), "part")
    return rows.join(found.select("p_value", F.least("inside", "later").alias("adjusted_p")), "p_value")


def significant_changes(georef: DataFrame, before: int, after: int, level: float = 0.05) -> DataFrame:
    """Vendors whose share of a zone's new networks differs from that of its gone ones by more than chance.

    Networks in the zone in both snapshots don't count. False alarms are limited to ``level``
    of all rows marked significant.
    """
    zone = ["commune_code", "zone"]
    seen = georef.filter(F.col("snapshot").isin(before, after)).groupBy(*zone, "vendor", "bssid").agg(
        F.max(F.col("snapshot") == before).alias("early"), F.max(F.col("snapshot") == after).alias("late")
    )
    counts = seen.filter("early != late").groupBy(*zone, "vendor").agg(F.count_if("early").alias("n_gone"), F.count_if("late").alias("n_new"))
    whole = Window.partitionBy(*zone)
    counts = counts.withColumns({f"total_{c}": F.sum(f"n_{c}").over(whole) for c in ("gone", "new")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_gone, n_new, total_gone, total_new = [c.to_pylist() for c in batch.columns[3:]]
            p = [chance_of_split(b, a + b, d, c) for a, b, c, d in zip(n_gone, n_new, total_gone, total_new)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*batch.schema.names, "p_value"])

    columns = [*zone, "vendor", "n_gone", "n_new", "total_gone", "total_new"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.select(columns).schema)
    tested = counts.select(columns).mapInArrow(run, f"{schema}, p_value double").checkpoint(eager=True)
    return adjusted_chances(tested).select(*columns, "p_value", "adjusted_p", (F.col("adjusted_p") <= level).alias("significant"))
