"""The vendor registry: assignment lines, prefix/name split, last-wins resolution, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REGISTRY_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line", StringType())])
LOOKUP_SCHEMA = StructType([StructField("oui", StringType()), StructField("vendor", StringType())])

# The marker that separates a bare hexadecimal prefix from its vendor name.
ASSIGNMENT_MARKER = "(base 16)"
# Characters stripped from both halves of an assignment line.
STRIP_CHARS = " \t\r\n"

# CSV dialect shared by the writer and the reader: RFC 4180 quoting, inner
# quotes doubled, no header and no whitespace trimming.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# The writer quotes empty strings and leaves nulls unquoted and empty; the
# reader maps only that unquoted empty field to null, so "" reads back as "".
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Registry lines as ``(line_no, line)``, one row per text line in file order."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_registry_text(spark: SparkSession, path: str) -> DataFrame:
    """Registry lines from the raw text file(s), numbered from 1 in file order.

    Lines are split on line feeds only, so a carriage return stays part of its
    line.  The order key is (file, split start, position in split), which
    follows the file no matter how it is split; the numbering is distributed.
    """
    from apsight.operators.encoding import global_row_number

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_in_split"),
    )
    numbered = global_row_number(raw, ["_file", "_start", "_in_split"], "_n")
    return numbered.select((F.col("_n") + 1).alias("line_no"), "line")


def scan_vendor_registry(lines: DataFrame) -> DataFrame:
    """Keep lines that carry an assignment: they contain the exact ``(base 16)`` marker."""
    return lines.filter(F.col("line").contains(ASSIGNMENT_MARKER)).select("line_no", "line")


def registry_line_split(assignments: DataFrame) -> DataFrame:
    """Split each assignment line at its first marker into ``oui`` and ``vendor``.

    Both halves lose leading and trailing spaces, tabs, carriage returns and
    line feeds; nothing else changes.
    """
    line = F.col("line")
    at = F.instr(line, ASSIGNMENT_MARKER)
    before = F.substring_index(line, ASSIGNMENT_MARKER, 1)
    after = F.substring(line, at + F.lit(len(ASSIGNMENT_MARKER)), F.length(line))
    strip = F.lit(STRIP_CHARS)
    return assignments.select(
        "line_no", F.btrim(before, strip).alias("oui"), F.btrim(after, strip).alias("vendor")
    )


def registry_last_wins(split_lines: DataFrame) -> DataFrame:
    """One row per prefix: the listing with the greatest ``line_no`` wins.

    A max-by aggregate combines partially on each partition, so the result
    depends only on line numbers, not on how the file is split.
    """
    latest = F.max_by(F.struct("vendor", "line_no"), F.col("line_no"))
    return (
        split_lines.groupBy("oui")
        .agg(latest.alias("_w"))
        .select("oui", F.col("_w.vendor").alias("vendor"), F.col("_w.line_no").alias("line_no"))
    )


def vendor_lookup(lines: DataFrame) -> DataFrame:
    """The prefix-to-vendor lookup ``(oui, vendor)`` built from raw registry lines."""
    return registry_last_wins(registry_line_split(scan_vendor_registry(lines))).select("oui", "vendor")


def sink_vendor_csv(lookup: DataFrame, path: str) -> None:
    """Write the lookup as a headerless two-column CSV folder, replacing any previous one."""
    lookup.select("oui", "vendor").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def scan_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV written by :func:`sink_vendor_csv` with declared columns."""
    return spark.read.schema(LOOKUP_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def vendor_registry_build(lines: DataFrame, path: str) -> DataFrame:
    """Build the lookup from registry lines, write it as CSV and return the lookup."""
    lookup = vendor_lookup(lines)
    sink_vendor_csv(lookup, path)
    return lookup
