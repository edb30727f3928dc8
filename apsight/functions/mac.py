"""MAC address text: vendor prefix, device part and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mac_prefix(bssid: Column) -> Column:
    """All but the last six characters of the MAC text.

    Text of six characters or fewer gives an empty string; null stays null.
    Case and separators are kept, so only bare 12-digit MACs split cleanly.
    """
    return F.substring(bssid, F.lit(1), F.length(bssid) - 6)


def mac_suffix(bssid: Column) -> Column:
    """``length - 6`` characters of the MAC text starting at the seventh."""
    return F.substring(bssid, F.lit(7), F.length(bssid) - 6)


def normalize_mac(bssid: Column) -> Column:
    """Remove ``:``, ``-``, ``.`` and spaces and upper-case the letters."""
    return F.upper(F.regexp_replace(bssid, r"[:\-. ]", ""))


def is_full_mac(normalized: Column) -> Column:
    """True when the normalised text is exactly 12 hexadecimal digits."""
    return F.coalesce(normalized.rlike(r"^[0-9A-F]{12}\z"), F.lit(False))
