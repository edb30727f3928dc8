"""Bring rows with equal keys together in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(rows: DataFrame, key: str, name: str, most: int) -> DataFrame:
    """Add ``unit``, so that any two rows with equal ``key`` share some unit.

    Keys of one row are dropped. A key of more than ``most`` rows is dealt in parts by a
    hash of ``name``, and each pair of parts is one unit, so no unit passes ``2 * most`` rows
    by much and none is left out.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    parts = F.ceil(F.col("__n") / most)
    own = F.pmod(F.xxhash64(name), parts)
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other))
    met = rows.join(counts, key).select(*rows.columns, F.explode(pairs).alias("__pair"))
    return met.withColumn("unit", F.xxhash64(key, "__pair")).drop("__pair")
