"""The warehouse fact table and catalog tables over landed files.

The fact table is a bucketed, sorted Parquet table: grouping or joining on
``sale_date`` then needs no exchange, and each bucket file is sorted by
date and region for efficient range scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.schema import FACT_TABLE_COLUMNS, FACT_TABLE_DDL_COLUMNS, FACT_TEXT_LIMITS


#: Rows that a bucket of the fact table is to hold, which a task sorts in memory, and the fewest buckets.
ROWS_PER_BUCKET, LEAST_BUCKETS = 1_000_000, 8


def buckets_for(rows: int) -> int:
    """How many buckets a table of so many rows gets."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def create_fact_table(spark: SparkSession, name: str, location: str | None = None, buckets: int = 8) -> None:
    """Create the 19-column fact table if it does not exist.

    Text columns carry their declared length limits; the table is bucketed
    on ``sale_date`` and each bucket sorted by ``sale_date, region``.
    """
    cols = ",\n  ".join(f"`{c}` {t}" for c, t in FACT_TABLE_DDL_COLUMNS)
    where = f"\nLOCATION '{location}'" if location else ""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} (
  {cols}
)
USING parquet
CLUSTERED BY (sale_date) SORTED BY (sale_date, region) INTO {int(buckets)} BUCKETS{where}"""
    )


def fits_text_limits():
    """True when every text column is within its declared length (NULL fits)."""
    cond = F.lit(True)
    for col, limit in FACT_TEXT_LIMITS.items():
        cond = cond & F.coalesce(F.length(col) <= limit, F.lit(True))
    return cond


def split_by_text_limits(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the table's text limits, and the over-long rows, which are rejected whole."""
    fits = fits_text_limits()
    return valid.filter(fits), valid.filter(~fits)


def load_fact_table(valid: DataFrame, name: str, buckets: int | None = None) -> DataFrame:
    """Append valid processed sales to the fact table; return the rejected over-long rows.

    Columns are matched by name (``is_valid`` and any other extra column are
    dropped) and a row with a too-long text value is rejected whole, never
    truncated.  With the table's number of ``buckets`` given, the rows of a date
    go to few tasks instead of all: one for every ``ROWS_PER_BUCKET`` rows of
    the largest date.
    """
    ok, rejected = split_by_text_limits(valid)
    if buckets:
        largest = ok.groupBy("sale_date").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
        shares = largest // ROWS_PER_BUCKET + 1
        ok = ok.repartition(buckets * shares, "sale_date", F.pmod(F.xxhash64("sale_id"), F.lit(shares)))
    ok.select(*FACT_TABLE_COLUMNS).write.insertInto(name)
    return rejected


def catalog_dataset(spark: SparkSession, path: str, fmt: str, table: str, options: dict | None = None) -> DataFrame:
    """Expose files under ``path`` as a catalog table, inferring columns and day partitions.

    Spark infers the schema from the files and the ``year=/month=/day=``
    folders become partition columns; the partitions are then registered
    from the folder listing, and calling this again registers folders that
    appeared since.  Give each file format its own root (a CSV copy next to
    a JSON file would be read as JSON).
    """
    opts = {"path": path, **(options or {})}
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("inferSchema", "true")
    opt_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} OPTIONS ({opt_sql})")
    if spark.table(table).columns and _is_partitioned(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(r[0] == "# Partition Information" for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect())


def evolve_table_schema(spark: SparkSession, table: str, fmt: str, path: str | None = None) -> list[str]:
    """Add to a catalog table every column that its files now carry; return the added names.

    The files are inferred again (all of them, so a column seen only in new
    files is found); new columns are appended with ``ALTER TABLE ... ADD
    COLUMNS``, so rows of older files read them as NULL.  Columns that newer
    files no longer send are kept.
    """
    if path is None:
        detail = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        path = next(r[1] for r in detail if r[0] == "Location")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    inferred = reader.load(path).schema
    existing = {f.name.lower() for f in spark.table(table).schema.fields}
    added = [f for f in inferred.fields if f.name.lower() not in existing]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    if _is_partitioned(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return [f.name for f in added]
