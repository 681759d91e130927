"""Storage reports over an object inventory: lifecycle tiers, cost and versions.

An inventory row is one version of one stored object.  Nothing here moves
or deletes objects; the reports say what the lifecycle policy would do and
what the storage costs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions import utc_date
from lakeledger.operators.reports import KB_PER_ROW, as_date

# Lifecycle policy: per zone, the age in days from which each storage class
# applies.  Younger objects stay STANDARD; the highest threshold reached wins.
DEFAULT_POLICY: dict[str, dict[str, int]] = {
    "raw": {"STANDARD_IA": 30, "GLACIER": 90, "DEEP_ARCHIVE": 365},
    "processed": {"STANDARD_IA": 90, "GLACIER": 180},
    "archive": {"GLACIER": 1, "DEEP_ARCHIVE": 91},
    "results": {"EXPIRED": 30},
}

TIB = 2**40


def inventory_from_files(spark: SparkSession, root: str, zone: str, glob: str = "*") -> DataFrame:
    """An object inventory of the files under ``root``, from a metadata-only ``binaryFile`` scan.

    Only path, length and modification time are selected, so file contents
    are never read.  Plain file systems keep no versions: every file is the
    latest version and none is a delete marker.  ``object_key`` is the path
    relative to ``root``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    plain_prefix = F.regexp_replace(F.lit(prefix), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return files.select(
        F.when(F.startswith(key, plain_prefix), F.substring(key, len(prefix) + 1, 1 << 30))
        .otherwise(key)
        .alias("object_key"),
        F.lit(zone).alias("zone"),
        F.lit(None).cast("string").alias("version_id"),
        F.lit(True).alias("is_latest"),
        F.lit(False).alias("is_delete_marker"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp").alias("last_modified"),
        F.lit(None).cast("string").alias("e_tag"),
    )


def distinct_versions(inventory: DataFrame) -> DataFrame:
    """Drop exact repeats from overlapping listings: one row per (zone, key, version)."""
    return inventory.dropDuplicates(["zone", "object_key", "version_id"])


def current_objects(inventory: DataFrame) -> DataFrame:
    """Latest versions that are not delete markers: one per (zone, object_key)."""
    live = inventory.filter(F.col("is_latest") & ~F.col("is_delete_marker"))
    return distinct_versions(live)


def assign_storage_tier(
    inventory: DataFrame, as_of: dt.date | str | None = None, policy: dict[str, dict[str, int]] | None = None
) -> DataFrame:
    """Label each current object with its age in days and its lifecycle storage class."""
    return _tiered(inventory, as_of, policy).drop("version_id")


def _tiered(inventory: DataFrame, as_of: dt.date | str | None, policy: dict[str, dict[str, int]] | None) -> DataFrame:
    policy = DEFAULT_POLICY if policy is None else policy
    age = F.datediff(as_date(as_of), utc_date("last_modified"))
    klass = None
    rules = sorted(
        ((zone, cls, days) for zone, classes in policy.items() for cls, days in classes.items()),
        key=lambda r: -r[2],
    )
    for zone, cls, days in rules:
        cond = (F.col("zone") == zone) & (F.col("age_days") >= days)
        klass = F.when(cond, cls) if klass is None else klass.when(cond, cls)
    klass = F.lit("STANDARD") if klass is None else klass.otherwise("STANDARD")
    return (
        current_objects(inventory)
        .select("zone", "object_key", "version_id", "size_bytes", age.cast("int").alias("age_days"))
        .withColumn("storage_class", klass)
    )


def storage_cost_by_tier(tiered: DataFrame, prices: DataFrame) -> DataFrame:
    """Objects, bytes and monthly cost per zone and storage class (NULL cost when unpriced).

    The join runs after the aggregation, on one row per (zone, class).
    """
    per_class = tiered.groupBy("zone", "storage_class").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )
    return (
        per_class.join(prices.select("storage_class", "usd_per_tb_month"), "storage_class", "left")
        .select(
            "zone",
            "storage_class",
            "objects",
            "bytes",
            (F.col("bytes").cast("double") / F.lit(float(TIB)) * F.col("usd_per_tb_month")).alias("monthly_usd"),
        )
        .orderBy("zone", "storage_class")
    )


def storage_tier_audit(
    inventory: DataFrame,
    stored: DataFrame,
    prices: DataFrame,
    as_of: dt.date | str | None = None,
    policy: dict[str, dict[str, int]] | None = None,
) -> DataFrame:
    """Current objects by the class the policy gives them and the class in ``stored``, with the cost of each.

    ``stored`` names the ``storage_class`` of each object version.  An object
    that it lacks has a NULL stored class, and a class without a price a NULL
    cost.  ``excess_usd`` is what the stored class costs more per month.
    """
    held = distinct_versions(stored).select("zone", "object_key", "version_id", F.col("storage_class").alias("stored_class"))
    per_class = (
        _tiered(inventory, as_of, policy)
        .join(held, ["zone", "object_key", "version_id"], "left")
        .groupBy("zone", F.col("storage_class").alias("policy_class"), "stored_class")
        .agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )
    for name in ("policy", "stored"):
        price = prices.select(F.col("storage_class").alias(f"{name}_class"), F.col("usd_per_tb_month").alias(f"{name}_price"))
        per_class = per_class.join(price, f"{name}_class", "left")
    tib = F.col("bytes").cast("double") / F.lit(float(TIB))
    return (
        per_class.withColumns({"policy_usd": tib * F.col("policy_price"), "stored_usd": tib * F.col("stored_price")})
        .withColumn("excess_usd", F.col("stored_usd") - F.col("policy_usd"))
        .select("zone", "policy_class", "stored_class", "objects", "bytes", "policy_usd", "stored_usd", "excess_usd")
        .orderBy("zone", "policy_class", "stored_class")
    )


def version_bytes_by_zone(inventory: DataFrame) -> DataFrame:
    """Per zone: current objects and bytes, noncurrent versions and bytes, delete markers."""
    v = distinct_versions(inventory)
    current = F.col("is_latest") & ~F.col("is_delete_marker")
    noncurrent = ~F.col("is_latest")

    def _bytes(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("size_bytes"))), F.lit(0)).cast("bigint")

    return (
        v.groupBy("zone")
        .agg(
            F.count_if(current).alias("current_objects"),
            _bytes(current).alias("current_bytes"),
            F.count_if(noncurrent).alias("noncurrent_versions"),
            _bytes(noncurrent).alias("noncurrent_bytes"),
            F.count_if(F.col("is_delete_marker")).alias("delete_markers"),
        )
        .orderBy("zone")
    )


PROCESSED_SALES_KEY = r"^processed/sales/year=([0-9]+)/month=([0-9]+)/"


def partition_storage_actual(
    valid: DataFrame, inventory: DataFrame, kb_per_row: int = KB_PER_ROW, zone: str = "processed"
) -> DataFrame:
    """Per year/month: valid rows and their estimated size next to the bytes actually stored.

    Both sides aggregate to one row per month before the full outer join.
    """
    estimated = valid.groupBy("year", "month").agg(F.count(F.lit(1)).alias("records"))
    objs = current_objects(inventory).filter(
        (F.col("zone") == zone) & F.col("object_key").rlike(PROCESSED_SALES_KEY)
    )
    stored = (
        objs.select(
            F.regexp_extract("object_key", PROCESSED_SALES_KEY, 1).try_cast("int").alias("year"),
            F.regexp_extract("object_key", PROCESSED_SALES_KEY, 2).try_cast("int").alias("month"),
            "size_bytes",
        )
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("stored_bytes"))
    )
    joined = estimated.join(stored, ["year", "month"], "full_outer")
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    return joined.select(
        "year",
        "month",
        records.alias("records"),
        (records * F.lit(kb_per_row).cast("bigint")).alias("estimated_storage_kb"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("stored_bytes", F.lit(0)).cast("bigint").alias("stored_bytes"),
    ).orderBy("year", "month")
