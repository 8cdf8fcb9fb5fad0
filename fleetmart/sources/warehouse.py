"""Layered table storage: bronze, silver and gold folders of Parquet tables that readers always find complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetmart.session import run_folder

LAYERS = ("bronze", "silver", "gold")
_RECORD = "number long, layer string, name string, folder string"


class Warehouse:
    """Tables stored in versions, as ``<root>/<layer>/<name>/<version>``.

    ``write`` stores a query result as a new version and returns a fresh scan
    of it, so later steps read the stored table and the lineage of the query
    that built it is cut. Readers do not see it until ``publish`` records it.
    The record is one appended file, however many tables it names: a run that
    is stopped before it leaves every table as it was, and afterwards all of
    them are new at once. Readers keep the versions they started with. Older
    versions can be left to the storage's retention rule.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[tuple[str, str], str] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A warehouse in a new folder under the session's shared folder."""
        return cls(spark, run_folder(spark, purpose))

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store ``df`` as the next version of a table, not yet visible to readers."""
        folder = f"{self.path(layer, name)}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(folder)
        self._written[layer, name] = folder
        return self.spark.read.schema(df.schema).parquet(folder)

    def publish(self) -> None:
        """Make everything written since the last call current, all tables at once."""
        if not self._written:
            return
        number = max((number for number, _ in self._recorded().values()), default=0) + 1
        rows = [(number, layer, name, folder.removeprefix(self.root)) for (layer, name), folder in self._written.items()]
        self.spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self._written.clear()

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write one table and make it current."""
        stored = self.write(df, layer, name)
        self.publish()
        return stored

    def _recorded(self) -> dict[tuple[str, str], tuple[int, str]]:
        try:
            record = self.spark.read.schema(_RECORD).parquet(f"{self.root}/versions")
        except AnalysisException:
            return {}
        newest = record.groupBy("layer", "name").agg(F.max(F.struct("number", "folder")).alias("last"))
        return {(row["layer"], row["name"]): tuple(row["last"]) for row in newest.collect()}

    def current(self) -> dict[tuple[str, str], str]:
        """Folder of the current version of every published table, by layer and name."""
        return {table: f"{self.root}{folder}" for table, (_, folder) in self._recorded().items()}

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version; a table that only grows has no versions and is read as it stands."""
        return self.spark.read.parquet(self.current().get((layer, name), self.path(layer, name)))

    def read_if_present(self, layer: str, name: str) -> DataFrame | None:
        """The current version, or None when there is none."""
        try:
            return self.read(layer, name)
        except AnalysisException:
            return None
