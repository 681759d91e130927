"""Keep a table of current sales as records stream in, each correction replacing what it corrects.

The table lies in day folders.  An index knows the days that a sale has been
in, so a batch reads and writes only the days of its own records and those
where earlier versions of them lie.  Each day has two sides: a batch writes the
whole day to the one not in use, and the list of days, written last, switches
all of them over.  A reader never sees half a batch, and a batch that runs
again finds the days as they were before it.

The newest version of a sale stays in the table even if it is invalid, unseen by
readers: an older one may still arrive, and must not come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.operators.enrich import deduplicate_sales, newest_versions
from lakeledger.schema import PARTITION_COLUMNS
from lakeledger.streaming.state import BatchLog

_SALE = (
    "sale_id string, customer_id string, product_name string, quantity int, unit_price decimal(10,2), total_amount decimal(12,2), "
    "region string, payment_method string, sale_date date, sale_timestamp timestamp_ntz, year int, month int, day int, landed_at timestamp"
)
_SALE_COLUMNS = [column.split()[0] for column in _SALE.split(", ")]


def _day() -> F.Column:
    """A name for the day folder of a row; a missing part stays missing."""
    return F.concat_ws("-", *[F.coalesce(F.col(part).cast("string"), F.lit("none")) for part in PARTITION_COLUMNS])


def _latest_side(days: DataFrame) -> DataFrame:
    return days.groupBy("day_name").agg(F.max_by("side", "since").alias("side"), F.max("since").alias("since"))


class CurrentSales:
    """The table under ``root``, and the ``foreachBatch`` handler that merges raw sale records into it."""

    def __init__(self, root: str, merge_every: int = 32):
        self.root = root.rstrip("/")
        self.index = BatchLog(f"{self.root}/_index", "sale_id string, day_name string", "sale_id", lambda rows: rows.distinct(), merge_every=merge_every)
        self.days = BatchLog(f"{self.root}/_days", "day_name string, side int, since long", "day_name", _latest_side, buckets=1, merge_every=merge_every)

    def prepare(self, spark: SparkSession) -> None:
        self.index.prepare(spark)
        self.days.prepare(spark)
        self._write(spark.createDataFrame([(None,) * len(_SALE_COLUMNS) + (-1, -1)], f"{_SALE}, since long, side int"))

    def _write(self, rows: DataFrame) -> None:
        """Replace the sides of the days that ``rows`` are in."""
        write = rows.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy(*PARTITION_COLUMNS, "side").parquet(f"{self.root}/sales")

    def _versions(self, spark: SparkSession, days: DataFrame) -> DataFrame:
        """The newest version of every sale in the given ``days``."""
        folders = [f"{day['day_name']}/{day['side']}" for day in days.collect()]
        stored = spark.read.schema(f"{_SALE}, since long, side int").parquet(f"{self.root}/sales")
        # The first condition is on folder names alone: no other folder is read.  A side may hold rows of older batches.
        stored = stored.filter(F.concat_ws("/", _day(), "side").isin(folders)).withColumn("day_name", _day())
        return stored.join(F.broadcast(days), ["day_name", "side", "since"], "left_semi").select(*_SALE_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = deduplicate_sales(batch).persist()
        homes = self.index.before(spark, batch_id, updates)
        placed = updates.select("sale_id", _day().alias("day_name"))
        touched = homes.select("day_name").union(placed.select("day_name")).distinct().persist()
        try:
            if touched.isEmpty():
                return
            old = self.days.before(spark, batch_id, touched)
            merged = newest_versions(self._versions(spark, old).unionByName(updates))
            idle = touched.join(old, "day_name", "left").select("day_name", (1 - F.coalesce("side", F.lit(1))).alias("side"))
            idle = idle.withColumn("since", F.lit(batch_id).cast("long"))
            self._write(merged.withColumn("day_name", _day()).join(F.broadcast(idle), "day_name").select(*_SALE_COLUMNS, "since", "side"))
            self.index.add(placed.join(homes, ["sale_id", "day_name"], "left_anti"), batch_id)
            self.days.add(idle, batch_id)
        finally:
            updates.unpersist()
            touched.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current version of every sale, if it is valid."""
        return self._versions(spark, self.days.read(spark)).filter("total_amount > 0")


def merge_sales_updates(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of raw sale records into the table under ``root``; returns the running query.

    The table ends up with the newest valid version of every sale, however the
    stream is cut into batches.  By default the query takes in what is there
    and stops; a restart with the same ``checkpoint`` goes on after the last
    whole batch.
    """
    table = CurrentSales(root)
    table.prepare(records.sparkSession)
    stream = records.writeStream.foreachBatch(table).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()
