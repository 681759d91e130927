"""Publish the processed sales and their summaries together.

Each publication is a folder of its own.  Readers follow a mark that is written
when the folder is complete, so they see the whole of one publication or the
whole of the one before, wherever a run stops.  The next run starts the stopped
publication anew.  The last few publications are kept for readers that have
begun on them; their folders are then used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.sources import sinks

DATASETS = ("sales", *sinks.SUMMARY_NAMES)
_MARK = "publication long, slot int"


class SalesZone:
    """The zone under ``root``, which keeps the last ``keep`` publications."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        if keep < 2:
            raise ValueError("the publication that readers are on can't be written over")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep

    def _mark(self, publication: int, slot: int) -> None:
        mark = self.spark.createDataFrame([(publication, slot)], _MARK).coalesce(1)
        mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{self.root}/published")

    def _folder(self, publication: int) -> str:
        return f"{self.root}/publication-{publication % self.keep}"

    def latest(self) -> int:
        """The number of the publication that readers get; 0 if there is none yet."""
        marks = self.spark.read.schema(_MARK).parquet(f"{self.root}/published")
        return marks.agg(F.coalesce(F.max("publication"), F.lit(0))).first()[0]

    def prepare(self) -> None:
        """Make an empty zone ready; one in use stays as it is."""
        self._mark(0, -1)

    def write_sales(self, valid: DataFrame) -> None:
        """First part of the next publication; readers don't see it yet."""
        sinks.write_processed(valid, f"{self._folder(self.latest() + 1)}/sales")

    def write_summaries(self, schema) -> None:
        """Second part: the summaries of the sales just written."""
        folder = self._folder(self.latest() + 1)
        sinks.write_summaries(self.spark.read.schema(schema).parquet(f"{folder}/sales"), folder)

    def publish(self, valid: DataFrame) -> int:
        """Publish ``valid`` sales with their summaries; returns the publication's number.  No sales change nothing."""
        if not valid.isEmpty():
            self.write_sales(valid)
            self.write_summaries(valid.schema)
            self._mark(self.latest() + 1, (self.latest() + 1) % self.keep)
        return self.latest()

    def read(self, dataset: str, publication: int | None = None) -> DataFrame | None:
        """A dataset of the latest publication, or of one that is still kept; None before the first."""
        number = self.latest() if publication is None else publication
        return self.spark.read.parquet(f"{self._folder(number)}/{dataset}") if number else None

    def row_counts(self) -> list[tuple[str, int]]:
        """What readers find in each dataset, all of the same publication."""
        number = self.latest()
        return [(name, self.read(name, number).count() if number else 0) for name in DATASETS]
