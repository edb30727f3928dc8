"""Feature encoding: min-max scaling, frequency indexing, rounding and assembly.

Scaling statistics for any number of columns come from one aggregate job;
only those statistics reach the driver.  Category indexes are computed with a
distributed global sort, so a domain with one value per row (point text) is
indexed in full without collecting its labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apsight.functions.rounding import round_half_up
from apsight.session import join_dimension

# Bits of monotonically_increasing_id() that hold the row position within a partition.
_POSITION_BITS = 33


def fit_min_max(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column (nulls ignored), from a single aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min__{c}"), F.max(F.col(c).cast("double")).alias(f"max__{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min__{c}"], row[f"max__{c}"]) for c in columns}


def scale_expr(col: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - min) / (max - min)``, or 0.5 for a constant column; nulls stay null."""
    x = col.cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def minmax_scale(
    df: DataFrame,
    columns: list[str],
    suffix: str = "_Scaled",
    stats: dict[str, tuple[float | None, float | None]] | None = None,
) -> DataFrame:
    """Add ``<col><suffix>`` scaled to [0, 1] for each column.

    ``stats`` lets callers fit on one table (training rows) and apply to
    another; by default the statistics come from ``df`` itself.
    """
    stats = stats or fit_min_max(df, columns)
    return df.withColumns({f"{c}{suffix}": scale_expr(F.col(c), *stats[c]) for c in columns})


def round_columns(df: DataFrame, columns: list[str], digits: int = 4) -> DataFrame:
    """Round each column to ``digits`` decimals, halves up."""
    return df.withColumns({c: round_half_up(F.col(c), digits) for c in columns})


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving them to one task.

    The rows are range-partitioned and sorted across the cluster, each row's
    position within its partition is read from ``monotonically_increasing_id``
    and the partition offsets (one row per partition) are added.  The sorted
    table is checkpointed so offsets and positions come from the same sort.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    with_part = ordered.withColumn("_part", part).withColumn("_pos", pos)
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    # One row per partition of the sort: a bounded table, broadcast.
    numbered = with_part.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos")).drop("_part", "_pos", "_offset", "_mid")


def frequency_index(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Map each distinct value of ``column`` to its rank by falling frequency.

    Ties go to the ascending code-point order of the text, so ``b, a, z, z, B``
    gives z = 0, B = 1, a = 2, b = 3.  The ranking is a distributed global
    numbering (:func:`global_row_number`), so a domain with one value per row
    is indexed in full without collecting its labels.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.desc("n"), F.asc("value")], "_rank")
    return ranked.select(F.col("value").alias(column), F.col("_rank").cast("double").alias(index_col))


def frequency_indexes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency indexes of several text columns from one scan and one sort.

    Returns ``(column, value, index)``.  The (column, value) pairs are counted
    together and numbered in (column, falling count, value) order; each
    column's numbers are then rebased to start at 0.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_p")
    ).select("_p.column", "_p.value").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.asc("column"), F.desc("n"), F.asc("value")], "_g")
    # One row per indexed column: bounded, broadcast.
    starts = ranked.groupBy("column").agg(F.min("_g").alias("_start"))
    return ranked.join(F.broadcast(starts), "column").select(
        "column", "value", (F.col("_g") - F.col("_start")).cast("double").alias("index")
    )


def index_categories(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a frequency index for each ``{column: index_column}``.

    Null values get a null index.  Each value-to-index table is joined back on
    the value; small domains are broadcast after a size check, large ones
    shuffle.
    """
    mapping = frequency_indexes(df, list(columns))
    out = df
    for column, index_col in columns.items():
        one = mapping.filter(F.col("column") == F.lit(column)).select(
            F.col("value").alias(column), F.col("index").alias(index_col)
        )
        out = join_dimension(out, one, column, "left")
    return out


def assemble_array(columns: list[str]) -> Column:
    """The listed columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def no_nulls(columns: list[str]) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
