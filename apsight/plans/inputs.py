"""Where a dataset's tables live, and the shared derived inputs of every dataflow."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from apsight.session import work_dir
from apsight.sources.blocks import census_block_layer, scan_polygons
from apsight.sources.dumps import Dump, dumps_in
from apsight.sources.registry import read_registry, vendor_lookup


@dataclass
class Dataset:
    """The tables of one dataset folder: yearly dumps, registry lines and blocks.

    Tables are ``<folder>/<name>.parquet``: ``ap_dump_<year>``, ``oui_registry``
    and ``census_blocks``.  ``dump_names`` is the dumps' file name where it differs,
    such as ``ap_dump_{snapshot}.csv``.
    """

    spark: SparkSession
    folder: str
    snapshots: tuple[int, ...] = (2017, 2018, 2019)
    legacy: tuple[int, ...] = (2017,)
    dump_names: str = "ap_dump_{snapshot}.parquet"
    # Georeferenced rows of the two compared snapshots, once a job has made them.
    placed_pair: DataFrame | None = field(default=None, repr=False)
    _layer: DataFrame | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        # Jobs cut long lineages with checkpoints.
        work_dir(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def dumps(self, snapshots: tuple[int, ...] | None = None) -> list[Dump]:
        return dumps_in(self.folder, snapshots or self.snapshots, self.legacy, self.dump_names)

    def registry_lines(self) -> DataFrame:
        return read_registry(self.spark, self.path("oui_registry"))

    def lookup(self) -> DataFrame:
        return vendor_lookup(self.registry_lines())

    def blocks(self) -> DataFrame:
        return scan_polygons(self.spark, self.path("census_blocks"))

    def layer(self) -> DataFrame:
        if self._layer is None:
            self._layer = census_block_layer(self.blocks())[0]
        return self._layer
