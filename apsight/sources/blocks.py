"""The census-block polygon layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from apsight.functions.geometry import close_rings, rings_extent
from apsight.settings import DEFAULT_CRS

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RINGS_TYPE = ArrayType(ArrayType(POINT_TYPE))

BLOCKS_SCHEMA = StructType(
    [
        StructField("manzent", LongType()),
        StructField("region", LongType()),
        StructField("des_regi", StringType()),
        StructField("provincia", LongType()),
        StructField("des_prov", StringType()),
        StructField("comuna", LongType()),
        StructField("des_comu", StringType()),
        StructField("cod_dis", LongType()),
        StructField("cod_zon", LongType()),
        StructField("cod_ent", LongType()),
        StructField("rings", RINGS_TYPE),
    ]
)


def scan_polygons(spark: SparkSession, path: str) -> DataFrame:
    """Read the block layer with its declared schema; values and ring order unchanged."""
    return spark.read.schema(BLOCKS_SCHEMA).parquet(path)


def polygon_attributes(blocks: DataFrame) -> DataFrame:
    """Keep the attributes the jobs use: block id, raw commune name, zone, block and rings."""
    return blocks.select(
        F.col("manzent").alias("block_id"),
        F.col("des_comu").alias("commune"),
        F.col("cod_zon").alias("zone"),
        F.col("cod_ent").alias("block"),
        "rings",
    )


def census_block_layer(blocks: DataFrame, crs: str = DEFAULT_CRS) -> tuple[DataFrame, DataFrame]:
    """Blocks ready for the spatial join, and the blocks without geometry.

    Rings are closed (the first point is appended where the last differs), the
    commune name is trimmed, and the bounding box of all ring points is added.
    The rings column carries the coordinate-system label of the layer.
    """
    has_geometry = F.col("rings").isNotNull() & (F.size("rings") >= 1)
    closed = close_rings(F.col("rings"))
    layer = (
        blocks.filter(has_geometry)
        .select(
            F.col("manzent").alias("block_id"),
            F.trim(F.col("des_comu")).alias("commune"),
            F.col("comuna").alias("commune_code"),
            F.col("cod_zon").alias("zone"),
            F.col("cod_ent").alias("block"),
            closed.alias("rings", metadata={"crs": crs}),
        )
    )
    extent = rings_extent(F.col("rings"))
    layer = layer.select("*", *[e.alias(k) for k, e in extent.items()])
    rejected = blocks.filter(~F.coalesce(has_geometry, F.lit(False))).select(
        F.col("manzent").alias("block_id"),
        F.col("comuna").alias("commune_code"),
        F.col("cod_zon").alias("zone"),
        F.col("cod_ent").alias("block"),
    )
    return layer, rejected
