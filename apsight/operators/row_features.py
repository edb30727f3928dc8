"""Row-level tracked-vendor features and the two-snapshot row comparison.

These operators keep the historical per-row feature definitions so results
stay comparable with earlier row-level tables: one 0/1 flag per tracked vendor, a per-row
"proportion" of one over the number of tracked rows, year-tagged column names
and the row-level difference table.  Totals are aggregates joined back by
key or used as scalar subqueries, so no step needs the rows on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apsight.session import join_dimension
from apsight.settings import TRACKED_VENDORS, TrackedVendor

# Columns of the per-year feature tables before the flags.
ROW_KEY_COLUMNS = ("id", "oui", "nic", "vendor", "block_id", "commune", "zone", "block", "wkt")


def q_col(v: TrackedVendor, year: int | None = None) -> str:
    return f"q_{v.stem}" if year is None else f"q{year}_{v.tagged_stem}"


def p_col(v: TrackedVendor, year: int | None = None) -> str:
    return f"p_{v.stem}" if year is None else f"p{year}_{v.stem}"


def difq_col(v: TrackedVendor) -> str:
    return f"difq_{v.stem}"


def difp_col(v: TrackedVendor) -> str:
    return f"difp_{v.stem}"


def flag(vendor: Column, v: TrackedVendor) -> Column:
    """1 when the vendor name equals the tracked name exactly, else 0 (null names give 0)."""
    return F.when(vendor == F.lit(v.name), F.lit(1)).otherwise(F.lit(0)).cast("long")


def vendor_flags(rows: DataFrame, vendors=TRACKED_VENDORS) -> DataFrame:
    """Add ``q_<vendor>`` 0/1 columns by exact, case- and punctuation-sensitive match."""
    return rows.withColumns({q_col(v): flag(F.col("vendor"), v) for v in vendors})


def _sum_flags(vendors=TRACKED_VENDORS, year: int | None = None) -> Column:
    total = None
    for v in vendors:
        term = F.coalesce(F.sum(q_col(v, year)), F.lit(0))
        total = term if total is None else total + term
    return total.cast("long")


def tracked_total(flagged: DataFrame, vendors=TRACKED_VENDORS) -> DataFrame:
    """Per snapshot, the number of rows of each tracked vendor and their sum."""
    sums = {
        "ARRIS_Group": "n_arris",
        "Cisco_Systems_Inc": "n_cisco",
        "Technicolor": "n_technicolor",
    }
    aggs = [F.coalesce(F.sum(q_col(v)), F.lit(0)).cast("long").alias(sums.get(v.stem, f"n_{v.stem}")) for v in vendors]
    out = flagged.groupBy("snapshot").agg(*aggs)
    names = [sums.get(v.stem, f"n_{v.stem}") for v in vendors]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("n_tracked", total.cast("long"))


def share(flag_col: Column, total: Column) -> Column:
    """``1 / total`` on a flagged row (null when the total is 0), 0.0 elsewhere."""
    return F.when(flag_col == 1, F.try_divide(F.lit(1.0), total.cast("double"))).otherwise(F.lit(0.0))


def row_vendor_share(flagged: DataFrame, vendors=TRACKED_VENDORS) -> DataFrame:
    """Add ``p_<vendor>``: one over the row's snapshot total of tracked rows.

    Totals are one row per snapshot, joined back on the snapshot key (a
    dimension bounded by the number of dumps, so it is broadcast).
    """
    totals = tracked_total(flagged, vendors).select("snapshot", F.col("n_tracked").alias("_n"))
    joined = join_dimension(flagged, totals, "snapshot", "left")
    return joined.withColumns({p_col(v): share(F.col(q_col(v)), F.col("_n")) for v in vendors}).drop("_n")


def tag_snapshot_columns(df: DataFrame, year: int, vendors=TRACKED_VENDORS) -> DataFrame:
    """Rename flag and share columns to their year-tagged names (matched case-insensitively)."""
    lower = {c.lower(): c for c in df.columns}
    mapping = {}
    for v in vendors:
        for old, new in ((q_col(v), q_col(v, year)), (p_col(v), p_col(v, year))):
            if old.lower() in lower:
                mapping[lower[old.lower()]] = new
    return df.withColumnsRenamed(mapping)


def snapshot_features(georef_year: DataFrame, year: int, vendors=TRACKED_VENDORS) -> DataFrame:
    """The per-year row feature table.

    Flags, then shares over the year's tracked rows counted *before*
    deduplication (so repeated rows inflate the total), then whole-row
    deduplication and year-tagged names.  The total is a scalar subquery.
    """
    rows = vendor_flags(georef_year.select(*ROW_KEY_COLUMNS), vendors)
    total = rows.agg(_sum_flags(vendors)).scalar()
    # Flags and shares follow from the vendor, so rows equal in the key columns are equal in all.
    rows = vendor_flags(georef_year.select(*ROW_KEY_COLUMNS).distinct(), vendors)
    shared = rows.withColumns({p_col(v): share(F.col(q_col(v)), total) for v in vendors})
    return tag_snapshot_columns(shared, year, vendors)


def snapshot_except(after: DataFrame, before: DataFrame) -> DataFrame:
    """Distinct rows of ``after`` with no equal row in ``before``, compared by position.

    Nulls count as equal, as in EXCEPT DISTINCT. Both tables are grouped together by the full row,
    which moves each once and sorts neither, as the join behind ``subtract`` would.
    """
    both = after.withColumn("_before", F.lit(False)).union(before.withColumn("_before", F.lit(True)))
    found = both.groupBy(*after.columns).agg(F.max("_before").alias("_before"))
    return found.filter(~F.col("_before")).drop("_before")


def union_by_name(new_rows: DataFrame, before: DataFrame, after_year: int, before_year: int) -> DataFrame:
    """Stack new ``after`` rows and all ``before`` rows by name, with a ``side`` column.

    Each side's missing year columns are null.
    """
    left = new_rows.withColumn("side", F.lit(after_year).cast("int"))
    right = before.withColumn("side", F.lit(before_year).cast("int"))
    stacked = left.unionByName(right, allowMissingColumns=True)
    return stacked


def fill_nulls(df: DataFrame) -> DataFrame:
    """Replace null numbers by 0, leaving text columns null."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float", "short")]
    return df.na.fill(0, subset=numeric)


def difference_columns(
    stacked: DataFrame,
    before_year: int,
    after_year: int,
    as_coded: bool = True,
    vendors=TRACKED_VENDORS,
) -> DataFrame:
    """Rebase shares, carry the after-year flags forward and take differences.

    ``M_before`` sums the before flags over the stacked rows; ``M_after`` sums
    the after flags *before* they are recomputed from the vendor name on every
    row (so before-side rows count as still present).  Shares are one over
    those totals on flagged rows.  ``difq = q_after - q_before``; ``difp`` is
    ``p_after - q_before`` in its historical form, or
    ``p_after - p_before`` with ``as_coded=False``.
    """
    # Two numbers, read once: as subqueries they would be summed again by every job that reads the result.
    sums = stacked.agg(_sum_flags(vendors, before_year), _sum_flags(vendors, after_year)).first()
    m_before, m_after = map(F.lit, sums)
    out = stacked.withColumns({p_col(v, before_year): share(F.col(q_col(v, before_year)), m_before) for v in vendors})
    out = out.withColumns({q_col(v, after_year): flag(F.col("vendor"), v) for v in vendors})
    out = out.withColumns({p_col(v, after_year): share(F.col(q_col(v, after_year)), m_after) for v in vendors})
    out = out.withColumns(
        {difq_col(v): (F.col(q_col(v, after_year)) - F.col(q_col(v, before_year))).cast("double") for v in vendors}
    )
    subtrahend = (lambda v: F.col(q_col(v, before_year))) if as_coded else (lambda v: F.col(p_col(v, before_year)))
    out = out.withColumns(
        {difp_col(v): (F.col(p_col(v, after_year)) - subtrahend(v)).cast("double") for v in vendors}
    )
    return out


def difference_table_columns(before_year: int, after_year: int, vendors=TRACKED_VENDORS) -> list[str]:
    """Column order of the row-level difference table."""
    cols = ["side", *ROW_KEY_COLUMNS]
    for year in (after_year, before_year):
        cols += [q_col(v, year) for v in vendors] + [p_col(v, year) for v in vendors]
    cols += [difq_col(v) for v in vendors] + [difp_col(v) for v in vendors]
    return cols
