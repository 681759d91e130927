"""Lifecycle tiers at every threshold, costs and version accounting (inventory made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from lakeledger.operators import storage

AS_OF = dt.date(2025, 12, 15)
INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("is_latest", T.BooleanType()),
        T.StructField("is_delete_marker", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("e_tag", T.StringType()),
    ]
)


def _obj(key, zone, age, version="v1", latest=True, marker=False, size=1000):
    ts = dt.datetime.combine(AS_OF - dt.timedelta(days=age), dt.time(12, 0))
    return (key, zone, version, latest, marker, None if marker else size, ts, None)


CASES = [
    ("raw", 29, "STANDARD"), ("raw", 30, "STANDARD_IA"), ("raw", 89, "STANDARD_IA"), ("raw", 90, "GLACIER"),
    ("raw", 364, "GLACIER"), ("raw", 365, "DEEP_ARCHIVE"), ("processed", 89, "STANDARD"),
    ("processed", 90, "STANDARD_IA"), ("processed", 179, "STANDARD_IA"), ("processed", 180, "GLACIER"),
    ("processed", 5000, "GLACIER"), ("archive", 0, "STANDARD"), ("archive", 1, "GLACIER"), ("archive", 90, "GLACIER"),
    ("archive", 91, "DEEP_ARCHIVE"), ("results", 29, "STANDARD"), ("results", 30, "EXPIRED"), ("raw", -3, "STANDARD"),
    ("other", 999, "STANDARD"),
]


@pytest.fixture(scope="module")
def inventory(spark):
    rows = [_obj(f"k{i}", zone, age) for i, (zone, age, _) in enumerate(CASES)]
    rows.append(_obj("k0", "raw", 29))  # an exact repeat from an overlapping listing
    rows.append(_obj("k1", "raw", 400, version="v0", latest=False, size=500))
    rows.append(_obj("gone", "raw", 10, version="v9", marker=True))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def test_tier_thresholds(inventory):
    got = {r["object_key"]: (r["age_days"], r["storage_class"]) for r in storage.assign_storage_tier(inventory, AS_OF).collect()}
    assert len(got) == len(CASES)
    for i, (zone, age, klass) in enumerate(CASES):
        assert got[f"k{i}"] == (age, klass), (zone, age)


def test_cost(spark, inventory):
    prices = spark.createDataFrame([("STANDARD", 22.5), ("GLACIER", 3.8)], "storage_class string, usd_per_tb_month double")
    rows = {(r["zone"], r["storage_class"]): r for r in storage.storage_cost_by_tier(storage.assign_storage_tier(inventory, AS_OF), prices).collect()}
    std = rows[("raw", "STANDARD")]
    assert (std["objects"], std["bytes"]) == (2, 2000)
    assert std["monthly_usd"] == pytest.approx(2000 / 2**40 * 22.5)
    assert rows[("raw", "DEEP_ARCHIVE")]["monthly_usd"] is None


def test_version_bytes(inventory):
    raw = {r["zone"]: r for r in storage.version_bytes_by_zone(inventory).collect()}["raw"]
    assert (raw["current_objects"], raw["current_bytes"]) == (7, 7000)
    assert (raw["noncurrent_versions"], raw["noncurrent_bytes"], raw["delete_markers"]) == (1, 500, 1)


def test_inventory_from_files(spark):
    import os
    import tempfile
    import time

    root = tempfile.mkdtemp(prefix="zone-")
    os.makedirs(os.path.join(root, "a", "b"))
    for name, size, age in (("a/old.bin", 10, 40), ("a/b/new.bin", 25, 2)):
        path = os.path.join(root, name)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)
        stamp = time.mktime(dt.datetime.combine(AS_OF - dt.timedelta(days=age), dt.time(12)).timetuple())
        os.utime(path, (stamp, stamp))
    inv = storage.inventory_from_files(spark, root, "raw")
    got = {r["object_key"]: (r["age_days"], r["storage_class"], r["size_bytes"]) for r in storage.assign_storage_tier(inv, AS_OF).collect()}
    assert got == {"a/old.bin": (40, "STANDARD_IA", 10), "a/b/new.bin": (2, "STANDARD", 25)}
