"""Vendor attachment by MAC prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.functions.mac import is_full_mac, mac_prefix, mac_suffix, normalize_mac
from apsight.session import join_dimension


def split_mac(observations: DataFrame) -> DataFrame:
    """Add ``oui`` (prefix) and ``nic`` (device part) derived from ``bssid`` as stored."""
    return observations.withColumn("oui", mac_prefix(F.col("bssid"))).withColumn(
        "nic", mac_suffix(F.col("bssid"))
    )


def vendor_join(observations: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the registered vendor by exact, case-sensitive equality of ``oui``.

    The lookup has one row per prefix, so each observation yields at most one
    row; with ``how='inner'`` unknown prefixes (and null MACs) drop out.  The
    lookup is a dimension (its size does not grow with the dumps) and is
    broadcast once a count has proved it small.
    """
    return join_dimension(observations, lookup.select("oui", "vendor"), "oui", how)


def normalized_vendor_join(observations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Vendor join on normalised MAC text, recovering lower-case and separated MACs.

    Only MACs that normalise to exactly 12 hexadecimal digits join; ``oui`` and
    ``nic`` are the first and last six digits.
    """
    norm = normalize_mac(F.col("bssid"))
    keyed = (
        observations.withColumn("norm_bssid", norm)
        .filter(is_full_mac(F.col("norm_bssid")))
        .withColumn("oui", F.substring("norm_bssid", 1, 6))
        .withColumn("nic", F.substring("norm_bssid", 7, 6))
    )
    return join_dimension(keyed, lookup.select("oui", "vendor"), "oui", "inner")
