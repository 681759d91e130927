"""Rewrite many small landed files as few large ones, day folder by day folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions import blank_line
from lakeledger.schema import PARTITION_COLUMNS
from lakeledger.session import new_work_dir
from lakeledger.sources.raw_zone import current_deliveries, folder_of

#: Lines of a folder whose places are worked out by one task, on average.
PART_LINES = 200_000


def number_files(lines: DataFrame, target: int) -> DataFrame:
    """``lines(folder, file_path, line_no, line)`` with ``file``, the number of the new file in its folder that holds the line.

    A line goes by the bytes before it in its folder.  These are summed within
    parts of a folder and then over its parts, so no task has to order a whole
    folder.
    """
    parts = lines.count() // PART_LINES + 1
    row = lines.withColumns({"bytes": F.octet_length("line"), "part": F.pmod(F.xxhash64("file_path", "line_no"), F.lit(parts))})
    within = Window.partitionBy("folder", "part").orderBy("file_path", "line_no", "line").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("folder").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = row.groupBy("folder", "part").agg(F.sum("bytes").alias("all"))
    sums = sums.select("folder", "part", F.coalesce(F.sum("all").over(across), F.lit(0)).alias("earlier"))
    placed = row.withColumn("inside", F.coalesce(F.sum("bytes").over(within), F.lit(0))).join(sums, ["folder", "part"])
    return placed.withColumn("file", F.floor((F.col("inside") + F.col("earlier")) / target)).select(*lines.columns, "bytes", "file")


def compact_raw_zone(lines: DataFrame, root: str, target: int = 128 << 20) -> DataFrame:
    """Write the current JSON lines of a landing-zone line table under ``root``, in files of about ``target`` bytes.

    Superseded deliveries, blank lines and CSV copies are left out; all other
    lines, malformed ones too, keep their text and their day folder.  A folder
    gets no more than one file beyond its bytes over ``target``.  Returns per
    folder the files before and after, and the lines and bytes of the new ones.
    """
    spark = lines.sparkSession
    landed = lines.filter(F.col("file_path").endswith(".json")).withColumn("folder", folder_of("file_path"))
    current = current_deliveries(landed).filter(~blank_line("line")).select("folder", "file_path", "line_no", "line")
    numbered_path = new_work_dir(spark, "numbered-lines")
    number_files(current, target).write.parquet(numbered_path)
    numbered = spark.read.parquet(numbered_path)
    most, size = numbered.agg(F.coalesce(F.max("file"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks = max(most + 1, size // target + 1, spark.sparkContext.defaultParallelism)
    # Files of one folder go to different tasks, each of which writes one file per folder.
    task = F.pmod(F.xxhash64("folder") % tasks + F.col("file"), F.lit(tasks)).cast("int")
    dated = [F.regexp_extract("folder", rf"(?:^|/){part}=([^/]*)/", 1).alias(part) for part in PARTITION_COLUMNS]
    files = numbered.repartitionById(tasks, task).select("line", *dated)
    files.write.partitionBy(*PARTITION_COLUMNS).option("lineSep", "\n").text(root)
    written = read_compacted(spark, root).groupBy(*PARTITION_COLUMNS).agg(
        F.countDistinct("file_path").alias("files_after"), F.count("*").alias("lines"), F.sum(F.octet_length("line")).alias("text_bytes")
    )
    before = landed.groupBy("folder").agg(F.countDistinct("file_path").alias("files_before")).select("folder", "files_before", *dated)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return before.join(written, PARTITION_COLUMNS, "left").select("folder", "files_before", count("files_after"), count("lines"), count("text_bytes"))


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The compacted lines under ``root`` with the ``file_path`` that holds them and the text of their day folder."""
    schema = ", ".join(["line string", *(f"{part} string" for part in PARTITION_COLUMNS)])
    return spark.read.schema(schema).option("lineSep", "\n").text(root).select("line", *PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file_path"))
