"""Stream landing-zone lines into the processed zone, exactly once per file.

Input is a stream of landing-zone lines (``file_path, line_no, line,
landed_at``) in landing order, for example Parquet files of lines dropped
into a folder or a message topic.  Each ``.json`` path is processed once,
at its first delivery: the lines that landed from its first ``line_no = 1``
up to (not including) its next one.  Later deliveries of a path are
ignored; corrections go through the batch job.

Every micro-batch is handled by ``foreachBatch``:

* a register of the paths seen so far tells, with the first lines of the
  batch, when each path's first delivery began and ended; the register keeps a
  bounded number of files (:mod:`lakeledger.streaming.state`);
* the batch's accepted lines are parsed, validated and enriched;
* valid rows go to the processed output, invalid rows (malformed lines with
  their text) to the quarantine, per-landing-day counts to their table, and
  what the batch says of its paths to the register.

All outputs are partitioned by ``batch_id`` and written with dynamic
partition overwrite, so a batch that Spark replays after a failure replaces
its own earlier output instead of adding to it.  Spark commits the batch to
the checkpoint only after the handler returns, so a restart resumes after
the last batch whose writes all succeeded.

Optionally the daily summary is kept current: after each batch, only the
day folders the batch touched are recomputed from the processed output
(a partition-pruned read) and rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeledger.functions import blank_line, utc_date
from lakeledger.operators.enrich import enrich_sales, invalid_rows, valid_rows
from lakeledger.operators.reports import daily_summary
from lakeledger.schema import PARTITION_COLUMNS, PROCESSED_COLUMNS, RAW_LINE_SCHEMA, SALE_FIELDS
from lakeledger.sources.raw_zone import CORRUPT_COLUMN, JSON_LINE_SCHEMA, JSON_OPTIONS, parse_json_lines, sale_field
from lakeledger.streaming.state import BatchLog

# What the register knows of a path: when it first landed, when its first two
# deliveries began, how many it had, and the records of the first one.
REGISTER = "file_path string, first_landed_at timestamp, starts array<timestamp>, deliveries long, records long, valid_records long"
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("landed_date", T.DateType()),
        T.StructField("raw_records", T.LongType()),
        T.StructField("valid_records", T.LongType()),
        T.StructField("invalid_records", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing-zone lines from Parquet files dropped into ``landing_dir``."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the folders that ``df`` has rows of; few tasks write to each, so that a folder gets few files."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path, compression="snappy")
    )


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Create an empty table folder so later reads with an explicit schema find it."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def _read_folders(spark: SparkSession, root: str, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Only the named partition folders of the table under ``root``; no other is listed."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", root).parquet(*[f"{root}/{folder}" for folder in folders])


def _day_folder(day: tuple[int | None, ...]) -> str:
    return "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}" for name, part in zip(PARTITION_COLUMNS, day))


def _combined(rows: DataFrame) -> DataFrame:
    """What several batches say of each path, as one row."""
    starts = F.array_sort(F.array_distinct(F.flatten(F.collect_list("starts"))))
    return rows.groupBy("file_path").agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.slice(starts, 1, 2).alias("starts"),
        *[F.sum(name).alias(name) for name in ("deliveries", "records", "valid_records")],
    )


def file_register(out_root: str) -> BatchLog:
    """The register of processed files under ``out_root``."""
    return BatchLog(f"{out_root.rstrip('/')}/_files", REGISTER, "file_path", _combined)


def first_deliveries(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The non-blank ``lines`` of their path's first delivery, whose ``starts`` and those of the next one are ``known``."""
    begun, ended = F.get("starts", F.lit(0)), F.get("starts", F.lit(1))
    inside = (F.col("landed_at") >= begun) & (ended.isNull() | (F.col("landed_at") < ended))
    found = lines.join(known.select("file_path", "starts"), "file_path").filter(inside & ~blank_line("line"))
    return found.select("file_path", "line_no", "line", "landed_at")


class SalesBatchWriter:
    """The ``foreachBatch`` handler that writes one micro-batch of lines."""

    def __init__(self, out_root: str, keep_daily_summary: bool = False):
        self.out_root = out_root.rstrip("/")
        self.keep_daily_summary = keep_daily_summary

    @property
    def processed_path(self) -> str:
        return f"{self.out_root}/processed"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_root}/invalid_records"

    @property
    def counts_path(self) -> str:
        return f"{self.out_root}/landing_day_counts"

    @property
    def summary_path(self) -> str:
        return f"{self.out_root}/daily_summary"

    def prepare(self, spark: SparkSession) -> None:
        file_register(self.out_root).prepare(spark)
        _ensure_table(spark, self.counts_path, COUNT_SCHEMA, ["batch_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = batch.filter(F.col("file_path").endswith(".json"))
            opens = F.when(F.col("line_no") == 1, F.col("landed_at"))
            none = F.lit(0).cast("long")
            seen = lines.groupBy("file_path").agg(
                F.min("landed_at").alias("first_landed_at"),
                F.collect_set(opens).alias("starts"),
                F.count(opens).alias("deliveries"),
                none.alias("records"),
                none.alias("valid_records"),
            )
            register = file_register(self.out_root)
            known = _combined(register.before(batch.sparkSession, batch_id, seen).unionByName(seen))
            # One row per record, with its path, tells what each path's first delivery held.
            enriched = self.write_records(parse_json_lines(first_deliveries(lines, known)), batch_id)
            valid = F.col("is_valid").cast("long")
            held = enriched.select(F.col("source_path").alias("file_path"), F.lit(1).cast("long").alias("records"), valid.alias("valid_records"))
            held = held.groupBy("file_path").agg(F.sum("records").alias("records"), F.sum("valid_records").alias("valid_records"))
            register.add(seen.drop("records", "valid_records").join(held, "file_path", "left"), batch_id)
            enriched.unpersist()
        finally:
            batch.unpersist()

    def write_records(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Enrich one batch of raw records and write every output for ``batch_id``; returns the enriched records, held in memory.

        ``records`` carries the raw sale fields, ``corrupt_record``,
        ``landed_at`` and ``source_path``.
        """
        run_ts = dt.datetime.now(dt.timezone.utc)
        enriched = (
            enrich_sales(records, run_ts, keep=(CORRUPT_COLUMN, "landed_at", "source_path"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            valid = valid_rows(enriched).select(*PROCESSED_COLUMNS, "batch_id")
            _overwrite_partitions(valid, self.processed_path, [*PARTITION_COLUMNS, "batch_id"])
            invalid = invalid_rows(enriched).select(*PROCESSED_COLUMNS, CORRUPT_COLUMN, "batch_id")
            _overwrite_partitions(invalid, self.quarantine_path, [*PARTITION_COLUMNS, "batch_id"])
            counts = enriched.groupBy(utc_date("landed_at").alias("landed_date")).agg(
                F.count(F.lit(1)).alias("raw_records"),
                F.count_if(F.col("is_valid")).alias("valid_records"),
                F.count_if(~F.col("is_valid")).alias("invalid_records"),
            )
            _overwrite_partitions(
                counts.withColumn("batch_id", F.lit(batch_id).cast("long")), self.counts_path, ["batch_id"]
            )
            if self.keep_daily_summary:
                self.refresh_daily_summary(valid)
        except BaseException:
            enriched.unpersist()
            raise
        return enriched

    def refresh_daily_summary(self, batch_valid: DataFrame) -> None:
        """Recompute and rewrite the summary rows of the day folders this batch touched."""
        touched = [tuple(r) for r in batch_valid.select(*PARTITION_COLUMNS).distinct().collect()]
        if not touched:
            return
        spark = batch_valid.sparkSession
        days = _read_folders(spark, self.processed_path, [_day_folder(day) for day in touched])
        _overwrite_partitions(daily_summary(days), self.summary_path, PARTITION_COLUMNS)


class FileBatchWriter(SalesBatchWriter):
    """The ``foreachBatch`` handler for a stream of records parsed from landed JSON files.

    Spark's file source hands each new path over once, so no register is
    needed: a later rewrite of the same path is not read again.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_records(batch, batch_id).unpersist()


def read_json_file_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw records from JSON Lines files landing under ``raw_root``'s day folders.

    Only ``*.json`` files are read, with a declared schema; a malformed line
    keeps its text in ``corrupt_record``.  ``landed_at`` is the file's
    modification time and ``source_path`` its path.
    """
    schema = T.StructType(
        [*JSON_LINE_SCHEMA.fields, *[T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]]
    )
    reader = spark.readStream.schema(schema).options(**JSON_OPTIONS).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.json(raw_root)
    return raw.select(
        *[sale_field(c, F.col(c)).alias(c) for c in SALE_FIELDS],
        F.col(CORRUPT_COLUMN),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_path"),
    )


def ingest_files(
    records: DataFrame,
    out_root: str,
    checkpoint: str,
    keep_daily_summary: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start incremental ingestion of a record stream from ``read_json_file_stream``.

    Outputs, replay safety and triggers are as for ``ingest_incremental``.
    """
    writer = FileBatchWriter(out_root, keep_daily_summary)
    writer.prepare(records.sparkSession)
    stream = records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if processing_time:
        stream = stream.trigger(processingTime=processing_time)
    elif available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def ingest_incremental(
    lines: DataFrame,
    out_root: str,
    checkpoint: str,
    keep_daily_summary: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental ingestion of a line stream; returns the running query.

    ``checkpoint`` holds the stream's progress; a restart with the same
    folder resumes after the last committed batch.  By default the query
    processes everything available and stops; pass ``processing_time`` (such
    as ``"1 minute"``) to keep it running.
    """
    writer = SalesBatchWriter(out_root, keep_daily_summary)
    writer.prepare(lines.sparkSession)
    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if processing_time:
        stream = stream.trigger(processingTime=processing_time)
    elif available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The valid sales ingested so far, with the processed columns."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/processed").select(*PROCESSED_COLUMNS)


def read_file_register(spark: SparkSession, out_root: str) -> DataFrame:
    """The files processed so far: when each first landed, how often it was delivered, and the records of its first delivery."""
    return file_register(out_root).read(spark).select(
        "file_path", "first_landed_at", "deliveries", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "valid_records")]
    )


def read_quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/invalid_records").select(*PROCESSED_COLUMNS, CORRUPT_COLUMN)


def read_daily_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """The incrementally maintained daily summary."""
    df = spark.read.parquet(f"{out_root.rstrip('/')}/daily_summary")
    return df.select(
        "year", "month", "day", "sale_date", "total_orders", "total_sales", "avg_order_value",
        "unique_customers", "products_sold",
    )


def read_landing_day_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Running record counts per UTC landing day, summed over all committed batches."""
    df = spark.read.schema(COUNT_SCHEMA).parquet(f"{out_root.rstrip('/')}/landing_day_counts")
    return (
        df.groupBy("landed_date")
        .agg(
            F.sum("raw_records").cast("bigint").alias("raw_records"),
            F.sum("valid_records").cast("bigint").alias("valid_records"),
            F.sum("invalid_records").cast("bigint").alias("invalid_records"),
        )
        .orderBy("landed_date")
    )
