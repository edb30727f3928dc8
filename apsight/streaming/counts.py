"""Running distinct-network counts per (snapshot, block, vendor) over a dump stream.

The stream is validated, clipped to the box, joined to the static vendor
lookup and to the static block layer (grid equi-join plus the exact test),
then deduplicated on (snapshot, block, vendor, bssid) in the state store, so
re-delivered rows and repeated sightings never raise a count.  Every batch
writes the counts that it changed into a folder named by the batch id, which
makes replays after a restart idempotent.  Counts only grow, so the highest
count of a key is its present one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.functions.geometry import make_point
from apsight.operators.spatial import point_in_polygon_join
from apsight.operators.vendors import split_mac, vendor_join
from apsight.settings import CITY_BOX, BoundingBox
from apsight.sources.dumps import bbox_filter, validate_coordinates
from apsight.streaming.dumps import StreamInput, read_stream


def block_vendor_count_stream(
    spark: SparkSession,
    inputs: list[StreamInput],
    lookup: DataFrame,
    layer: DataFrame,
    box: BoundingBox = CITY_BOX,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The streaming aggregate of distinct networks per (snapshot, block_id, vendor)."""
    valid, _ = validate_coordinates(read_stream(spark, inputs, files_per_trigger))
    rows = vendor_join(split_mac(bbox_filter(valid, box)), lookup)
    rows = rows.withColumn("point", make_point(F.col("lon"), F.col("lat")))
    placed = point_in_polygon_join(rows, layer, "point", "inner", attributes=("block_id",))
    networks = placed.select("snapshot", "block_id", "vendor", "bssid").dropDuplicates(
        ["snapshot", "block_id", "vendor", "bssid"]
    )
    return networks.groupBy("snapshot", "block_id", "vendor").agg(F.count(F.lit(1)).alias("n_networks"))


def start_counts(
    spark: SparkSession,
    inputs: list[StreamInput],
    lookup: DataFrame,
    layer: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
):
    """Start the counting query; each batch writes its changed counts to ``output/batch=<id>``."""
    counts = block_vendor_count_stream(spark, inputs, lookup, layer, files_per_trigger=files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The present count of every (snapshot, block, vendor)."""
    written = spark.read.schema("snapshot int, block_id long, vendor string, n_networks long").parquet(output)
    return written.groupBy("snapshot", "block_id", "vendor").agg(F.max("n_networks").alias("n_networks"))
