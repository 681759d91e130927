"""State that a stream keeps between its micro-batches, in a bounded number of files.

A batch adds its rows under its own number.  Every so many batches, all rows
of the batches before are combined into one table, split by a hash of the key,
so that a batch reads only the parts that its own keys lie in.  Two such
tables take turns: the older one is written anew, and a mark, written last,
makes it the current one.  The batches' own rows reuse a ring of folders.

A batch always sees the state as it was before it, also when it runs again
after a failure, even one in the middle of combining.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BatchLog:
    """Rows of ``schema`` under ``root``; ``combine`` turns several rows of a ``key`` into what they say together."""

    root: str
    schema: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = 64
    merge_every: int = 32

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def prepare(self, spark: SparkSession) -> None:
        """Make what is not there yet.  One row of no batch, in a folder of its own, shows readers how the table is divided."""
        recent = [(None,) * (self.schema.count(",") + 1) + (-1, -1)]
        self._replace(spark.createDataFrame(recent, f"{self.schema}, batch long, slot int"), "recent", "slot")
        self._replace(spark.createDataFrame([(-1, -1)], "last long, side int"), "marks", "side")

    def _merged(self, spark: SparkSession) -> tuple[int, int]:
        """The current side, and the last batch that it holds."""
        marks = spark.read.schema("last long, side int").parquet(f"{self.root}/marks").collect()
        return max(((mark["side"], mark["last"]) for mark in marks), key=lambda m: m[1])

    def _rows(self, spark: SparkSession, side: int, last: int, before: int | None, buckets: list[int] | None) -> DataFrame:
        recent = spark.read.schema(f"{self.schema}, batch long, slot int").parquet(f"{self.root}/recent").filter(F.col("batch") > last)
        rows = recent if before is None else recent.filter(F.col("batch") < before)
        rows = rows.drop("batch", "slot")
        if last >= 0:
            merged = spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.root}/merged-{side}")
            merged = merged if buckets is None else merged.filter(F.col("bucket").isin(buckets))
            rows = rows.union(merged.drop("bucket"))
        return rows

    def before(self, spark: SparkSession, batch_id: int, keys: DataFrame) -> DataFrame:
        """The combined rows that earlier batches have for ``keys``; combines those batches if it is time to."""
        side, last = self._merged(spark)
        if batch_id - 1 - last >= self.merge_every:
            rows = self.combine(self._rows(spark, side, last, batch_id, None)).withColumn("bucket", self._bucket())
            side, last = int(side == 0), batch_id - 1
            overwrite = rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
            overwrite.partitionBy("bucket").parquet(f"{self.root}/merged-{side}")
            self._replace(spark.createDataFrame([(last, side)], "last long, side int"), "marks", "side")
        keys = keys.select(self.key).distinct()
        buckets = [row[0] for row in keys.select(self._bucket()).distinct().collect()]
        return self.combine(self._rows(spark, side, last, batch_id, buckets).join(keys, self.key, "left_semi"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Keep the batch's rows, in place of those it may have added before."""
        slot = batch_id % (2 * self.merge_every)
        numbered = rows.withColumns({"batch": F.lit(batch_id).cast("long"), "slot": F.lit(slot)})
        self._replace(numbered.hint("rebalance"), "recent", "slot")

    def _replace(self, rows: DataFrame, path: str, part: str) -> None:
        write = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy(part).parquet(f"{self.root}/{path}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The combined rows of all batches."""
        return self.combine(self._rows(spark, *self._merged(spark), None, None))
